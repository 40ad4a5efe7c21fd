"""Test sketch estimates against exact values and predictions against held-out deliveries."""

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tailwake.operators.shipments import prediction, sketches
from tailwake.plans import shipments
from tailwake.plans.common_sql import SCANS_CTE, hours_between, slug
from tailwake.sources.tables import read_table
from tests.awkward import START_TIME, payload, make_report
from tests.support import query, collect_sorted_rows, to_pandas, write_inputs

JOURNEYS_SQL = f"""WITH {SCANS_CTE}
    SELECT shipment_id, event_ts, estimated_delivery,
        (SELECT max(event_ts) - INTERVAL 21 DAY FROM shipment_events) AS cutoff,
        min(event_ts) FILTER (lower(status) = 'delivered')
            OVER (PARTITION BY shipment_id) AS delivered_at,
        {hours_between("event_ts", "delivered_at")} AS actual_hours
    FROM scans QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY event_ts, event_id) = 1
    ORDER BY shipment_id"""


@pytest.mark.parametrize(
    ("tables", "error"), [("awkward_dir", 0), ("medium_dir", 0.03)]
)
def test_approx_entity_counts_are_within_tolerance(spark, request, tables, error):
    data_dir = request.getfixturevalue(tables)
    exact_counts = query(
        data_dir,
        f"""SELECT event_ts::DATE AS event_date, count(*) // 2,
            count(DISTINCT {slug("shipment_id")}),
            count(DISTINCT {slug("order_id")}), count(DISTINCT {slug("place")})
        FROM (SELECT *, unnest([origin, destination]) AS place FROM shipment_events)
        WHERE event_ts IS NOT NULL GROUP BY ROLLUP (event_date) ORDER BY event_date NULLS FIRST""",
    )
    rows = (tuple(row.values()) for row in exact_counts.to_pylist())
    expected = [(*row[:2], *(approx(n, rel=error) for n in row[2:])) for row in rows]
    assert (
        collect_sorted_rows(shipments.approx_entity_counts(spark, data_dir)) == expected
    )


def test_approx_frequent_values_finds_heavy_hitters_in_high_cardinality_column(spark):
    value_sql = """CASE WHEN id % 2 = 0 THEN null WHEN id % 200 = 1 THEN '' WHEN id % 10 = 3 THEN 'hot'
        WHEN id % 410 = 5 THEN 'just under half a percent' ELSE string(id) END"""
    result_df = sketches.approx_frequent_values(
        spark.range(400_000).selectExpr(f"{value_sql} AS x"), ["x"]
    )
    assert collect_sorted_rows(result_df) == [
        ("x", "", approx(2_000, abs=200)),
        ("x", "hot", approx(40_000, abs=200)),
    ]


def test_message_lag_ignores_invalid_messages_and_timestamps(spark, tmp_path):
    lags = np.random.default_rng(10).permutation(np.arange(-100, 1900)) / 4
    payloads = [
        payload(timestamp=(START_TIME - timedelta(seconds=lag)).isoformat())
        for lag in lags
    ]
    payloads += [payload(timestamp="2020-04-31T00:00:00Z"), payload(carrier=None), b"{"]
    rows = [(n, 0, "shipments", value, START_TIME) for n, value in enumerate(payloads)]
    rows.append(
        (9999, 0, "shipments", payload(timestamp=None), START_TIME + timedelta(days=1))
    )
    result_df = shipments.approx_message_lag(
        spark, write_inputs(tmp_path, shipment_messages=rows)
    )
    percentiles = (
        approx(np.sort(lags)[rank - 1], abs=0.5) for rank in (1000, 1900, 1980)
    )
    assert collect_sorted_rows(result_df) == [
        (START_TIME.date(), 2000, *percentiles, lags.max())
    ]


def test_late_delivery_classifier_meets_auc_threshold_on_holdout(spark, medium_dir):
    holdout = query(medium_dir, JOURNEYS_SQL).to_pandas().query("event_ts >= cutoff")
    holdout = holdout.dropna(subset="estimated_delivery")
    scored = to_pandas(shipments.late_delivery_classifier(spark, medium_dir))
    assert list(scored.shipment_id) == list(holdout.shipment_id)
    assert scored.late_probability.between(0, 1).all()

    labeled = scored.dropna()
    delivered = holdout.dropna()
    assert list(labeled.is_late) == list(
        delivered.delivered_at > delivered.estimated_delivery
    )
    on_time, late = (
        group.late_probability.to_numpy() for _, group in labeled.groupby("is_late")
    )
    assert (late[:, None] > on_time).mean() >= 0.85


def test_transit_time_regression_outperforms_median_baseline_on_holdout(
    spark, medium_dir
):
    journeys = query(medium_dir, JOURNEYS_SQL).to_pandas()
    scored = to_pandas(shipments.transit_time_regression(spark, medium_dir))
    actual_hours = journeys.query("event_ts >= cutoff").actual_hours.to_numpy()
    assert scored.actual_hours.to_numpy() == approx(actual_hours, nan_ok=True)
    assert scored.predicted_hours.between(0, math.inf, inclusive="left").all()

    median_hours = journeys.query("delivered_at < cutoff").actual_hours.median()
    mae = (scored.predicted_hours - scored.actual_hours).abs().mean()
    assert mae <= 0.55 * (median_hours - scored.actual_hours).abs().mean()


@pytest.mark.parametrize(
    "predict", [prediction.predict_late_delivery, prediction.predict_transit_time]
)
def test_deliveries_after_cutoff_do_not_leak_into_predictions(
    spark, small_dir, predict
):
    events_df = read_table(spark, small_dir, "shipment_events")
    cutoffs_df = spark.createDataFrame(query(small_dir, JOURNEYS_SQL)).selectExpr(
        "shipment_id", "greatest(event_ts, cutoff) AS known_until"
    )
    status = F.expr("if(event_ts > known_until, 'lost', status)")
    censored_df = events_df.join(cutoffs_df, "shipment_id", "left").withColumn(
        "status", status
    )
    full_result, censored_result = (
        to_pandas(predict(df)) for df in (events_df, censored_df)
    )
    assert censored_result.iloc[:, 1].count() < full_result.iloc[:, 1].count()
    assert censored_result.iloc[:, 2].to_numpy() == approx(
        full_result.iloc[:, 2].to_numpy()
    )


@pytest.mark.parametrize("n_trained", [0, 1, 2, 30])
def test_predictions_handle_small_training_sets_and_unseen_values(
    spark, tmp_path, n_trained
):
    rows = [
        make_report(1000, "new", 900, carrier="Unseen", weight_kg=1e300),
        make_report(1001, "bare", 900, carrier=None, status=None),
    ]
    for n in range(n_trained):
        rows += [
            make_report(2 * n, f"old{n}"),
            make_report(2 * n + 1, f"old{n}", 40 + 10 * (n % 2), status="delivered"),
        ]
    data_dir = write_inputs(tmp_path, shipment_events=rows)
    late_predictions = to_pandas(shipments.late_delivery_classifier(spark, data_dir))
    transit_predictions = to_pandas(shipments.transit_time_regression(spark, data_dir))
    assert late_predictions.late_probability.between(0, 1).sum() == 2
    assert transit_predictions.predicted_hours.between(0, 51).sum() == 2


def test_predictions_use_high_cardinality_carrier_feature(spark, tmp_path):
    rows = []
    for carrier in range(300):
        name = f"Carrier {carrier}"
        hours = 20 + 80 * (carrier % 2)
        rows.append(make_report(len(rows), f"new{carrier:03}", 900, carrier=name))
        for n in range(12):
            shipment_id = f"old{carrier}-{n}"
            rows.append(make_report(len(rows), shipment_id, carrier=name))
            rows.append(
                make_report(
                    len(rows), shipment_id, hours, carrier=name, status="delivered"
                )
            )
    data_dir = write_inputs(tmp_path, shipment_events=rows)
    late_probability = to_pandas(
        shipments.late_delivery_classifier(spark, data_dir)
    ).late_probability
    predicted_hours = to_pandas(
        shipments.transit_time_regression(spark, data_dir)
    ).predicted_hours
    assert list(late_probability > 0.5) == [False, True] * 150
    assert list(predicted_hours) == approx([20, 100] * 150, rel=0.01)
