"""Predict a shipment's delivery from its first report using Spark ML linear models.

Models are trained on shipments delivered before a cutoff and score those first reported at or after
it. To prevent data leakage, no later events are used for training or feature encoding.
"""

from itertools import compress

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwake.functions.sql import alias_expressions
from tailwake.functions.status import is_status_in
from tailwake.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    hours_between,
    utc_date,
)
from tailwake.operators.common.joins import join_per_group
from tailwake.operators.common.sizing import materialize_summary
from tailwake.operators.shipments.journeys import build_journeys
from tailwake.runtime.workspace import (
    cached,
    materialize,
    materialize_with_metrics,
    drop_scratch_tables,
)

HOLDOUT_DAYS = 21
# Target encoding smoothing: each category gets a pseudo-count of this many average shipments.
_PRIOR_SHIPMENTS = 10
_RIDGE_PENALTY = 1e-4

# Features derived from the first report. Weights above 100 kg are treated as data errors.
_NUMERIC_FEATURES = {
    "log_promise": "rint(log1p(greatest(promised_hours, 0)) * 20) / 20",
    "weight_class": "if(weight_kg BETWEEN 0 AND 100, rint(weight_kg / 3), 0)",
}
_CATEGORICAL_FEATURES = {
    "carrier_trait": "coalesce(lower(trim(carrier)), '')",
    "status_trait": "coalesce(lower(trim(status)), '')",
    "weekday_trait": "string(weekday)",
    "promise_trait": "if(promised_hours > 0, 'ahead', 'none ahead')",
}


def predict_late_delivery(
    events: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Return each holdout shipment's probability of missing its initial ETA, and the outcome."""
    with_eta = _build_examples(events, holdout_days).filter(
        "estimated_delivery IS NOT NULL"
    )
    labelled = with_eta.withColumn(
        "is_late", F.expr("delivered_at > estimated_delivery")
    )
    scored = _fit_and_score(
        labelled, "is_late", F.col("is_late").cast("double"), "binomial"
    )
    return scored.withColumnRenamed("prediction", "late_probability")


def predict_transit_time(
    events: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Return each holdout shipment's predicted and actual hours from first report to delivery.

    The model is fitted to log hours because carrier and weekday scale the promised time
    multiplicatively. This also makes it predict the median, which minimises absolute error.
    """
    hours = hours_between("event_ts", "delivered_at")
    labelled = _build_examples(events, holdout_days).withColumn("actual_hours", hours)
    scored = _fit_and_score(
        labelled, "actual_hours", F.log1p("actual_hours"), "gaussian"
    )
    return scored.selectExpr(
        "shipment_id", "actual_hours", "expm1(prediction) AS predicted_hours"
    )


def _build_examples(events: DataFrame, holdout_days: int) -> DataFrame:
    """Build training and holdout examples with `_NUMERIC_FEATURES` and `_CATEGORICAL_FEATURES`.

    Shipments already delivered at their first report are excluded from training, as they need no
    prediction and would bias the model.
    """
    holdout_micros = holdout_days * SECONDS_PER_DAY * MICROS_PER_SECOND
    cutoff = events.agg(
        F.timestamp_micros(F.unix_micros(F.max("event_ts")) - holdout_micros)
    ).scalar()
    return (
        build_journeys(events, ["carrier", "status", "weight_kg", "estimated_delivery"])
        .withColumns(
            {
                "cutoff": cutoff,
                "promised_hours": hours_between("event_ts", "estimated_delivery"),
                "weekday": F.dayofweek(utc_date("event_ts")),
                "is_known": is_status_in("delivered").eqNullSafe(True),
            }
        )
        .filter("event_ts >= cutoff OR (delivered_at < cutoff AND NOT is_known)")
        .selectExpr(
            "*",
            "event_ts < cutoff AS is_training",
            *alias_expressions(_NUMERIC_FEATURES | _CATEGORICAL_FEATURES),
        )
    )


def _fit_and_score(
    examples: DataFrame, outcome_col: str, label: Column, family: str
) -> DataFrame:
    """Fit on the training set and return the holdout outcomes with a ``prediction`` of the label."""
    columns = [
        "shipment_id",
        outcome_col,
        "is_training",
        "is_known",
        *_NUMERIC_FEATURES,
        *_CATEGORICAL_FEATURES,
    ]
    training_label = F.when(F.col("is_training"), F.col("label"))
    examples, label_bounds = materialize_with_metrics(
        examples.select(*columns, label.alias("label")),
        low=F.coalesce(F.min(training_label), F.lit(0.0)),
        high=F.coalesce(F.max(training_label), F.lit(0.0)),
    )
    training = examples.filter("is_training")
    holdout = examples.filter("NOT is_training")

    min_label = F.lit(label_bounds["low"])
    max_label = F.lit(label_bounds["high"])
    model_prediction = min_label
    if label_bounds["low"] < label_bounds["high"]:
        holdout = _with_predictions(holdout, training, family)
        model_prediction = F.least(F.greatest("fitted", min_label), max_label)
    prediction = F.when(F.col("is_known"), F.col("label")).otherwise(model_prediction)
    return holdout.select("shipment_id", outcome_col, prediction.alias("prediction"))


def _with_predictions(df: DataFrame, training: DataFrame, family: str) -> DataFrame:
    """Fit a generalised linear model and add its prediction to ``df`` as ``fitted``.

    Shipments with identical features are aggregated into one weighted row, so the cost per
    iteration does not grow with the data. Categorical features are target-encoded as the smoothed
    mean residual of a numeric-only model. These effects are joined from a lookup table, so there
    is no limit on cardinality.
    """
    aggregated = materialize(
        training.groupBy(*_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES).agg(
            F.expr("avg(label) label"), F.expr("count(*) n")
        )
    )
    effects = materialize_summary(
        aggregated.withColumn(
            "residual",
            F.col("label") - _fit_glm(aggregated, list(_NUMERIC_FEATURES), family),
        )
        .unpivot(["residual", "n"], list(_CATEGORICAL_FEATURES), "kind", "trait")
        .groupBy("kind", "trait")
        .agg(F.expr(f"sum(n * residual) / (sum(n) + {_PRIOR_SHIPMENTS}) AS effect"))
    )
    fitted = _fit_glm(
        _encode_categorical_features(aggregated, effects),
        [*_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES],
        family,
    )
    drop_scratch_tables(aggregated)
    return _encode_categorical_features(df, effects).withColumn("fitted", fitted)


def _encode_categorical_features(df: DataFrame, effects: DataFrame) -> DataFrame:
    """Replace each category with its target-encoded effect, using zero for unseen categories."""
    for feature in _CATEGORICAL_FEATURES:
        lookup = effects.filter(F.col("kind") == feature).selectExpr(
            f"trait AS {feature}", "effect"
        )
        joined = join_per_group(df, lookup, [feature], "left")
        df = joined.withColumn(feature, F.expr("coalesce(round(effect, 9), 0)")).drop(
            "effect"
        )
    return df


def _fit_glm(aggregated: DataFrame, features: list[str], family: str) -> Column:
    """Fit a weighted GLM and return its prediction as a native column expression.

    Constant features are dropped, as their coefficients would depend only on rounding error.
    """
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="n", regParam=_RIDGE_PENALTY, tol=0.01
    )
    with cached(aggregated.select(*features, "label", "n")) as df:
        non_constant_exprs = (f"min({name}) < max({name})" for name in features)
        mean_label, *feature_mask = df.selectExpr(
            "sum(n * label) / sum(n)", *non_constant_exprs
        ).first()
        features = list(compress(features, feature_mask))
        if not features:
            return F.lit(mean_label)
        model = estimator.fit(
            df.withColumn("features", array_to_vector(F.array(*features)))
        )
    terms = (f"{coef}D * {name}" for name, coef in zip(features, model.coefficients))
    linear_predictor = F.expr(" + ".join(terms)) + model.intercept
    return (
        1 / (1 + F.exp(-linear_predictor)) if family == "binomial" else linear_predictor
    )
