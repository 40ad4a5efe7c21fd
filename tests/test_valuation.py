"""Test the factor model, random sampling, and the risk runs built on them."""

import math

import numpy as np
import pytest
from pytest import approx

from tailwake.functions.draws import seeded_row_hash
from tailwake.operators.risk import metrics, model, paths, positions, shocks
from tailwake.operators.risk.noise import NormalSampler
from tailwake.operators.risk.portfolio import NoiseConfig, Portfolio
from tailwake.plans import house, risk_runs
from tailwake.plans.common_sql import HOUSE_VALUATION_CTE
from tailwake.plans.inputs import load_delivered_steps, load_house_portfolio
from tailwake.sources.tables import read_results, read_table
from tests.support import (
    assert_results_equal,
    create_df,
    query,
    collect_sorted_rows,
    to_pandas,
    write_inputs,
)

TWO_INSTRUMENTS = [
    (0, "Energy", "Share", 1.0, 0.252, 0.2, 0.0, 1.0, 2),
    (1, "Technology", "Share", 3.0, 0.0, 0.4, 0.0, 2.0, 10),
]
TWO_STEPS = [
    (0, 0, -0.05, 0.0, 0.02, 0, 0.025, 0.01),
    (0, 1, 0.01, 0.0, 0.01, 1, -0.005, 0.0),
]


def standard_normals(keys: np.ndarray, instrument_ids) -> np.ndarray:
    columns = [
        NormalSampler(np.array([n // 2]), len(keys))(keys)[:, n % 2]
        for n in instrument_ids
    ]
    return np.column_stack(columns)


def test_valuation_matches_hand_calculated_values(spark):
    portfolio = Portfolio.from_instruments(
        create_df(spark, "instruments", TWO_INSTRUMENTS)
    )
    steps_df = create_df(spark, "shocks", TWO_STEPS)
    assert collect_sorted_rows(portfolio.daily(steps_df)) == [
        approx((0, 0, -0.0575, -0.05, 0.03 / math.sqrt(2), -0.0575, 2)),
        approx((0, 1, 0.01675, 0.0145, 0.009 / math.sqrt(2), 0.0, 2)),
    ]
    assert portfolio.scenario_results(steps_df).first().cumulative_return == approx(
        -0.041713125
    )


@pytest.mark.parametrize("periods_per_year", [12, 252])
def test_zero_shocks_yield_annual_return_at_any_step_length(spark, periods_per_year):
    instruments_df = create_df(spark, "instruments", TWO_INSTRUMENTS[:1])
    zero_shocks_df = create_df(spark, "shocks", [(0, 0, 0.0, 0.0, 0.0, None, 0.0, 0.0)])
    results_df = Portfolio.from_instruments(
        instruments_df, periods_per_year
    ).scenario_results(zero_shocks_df)
    assert results_df.first().annualized_return == approx(0.252)


def test_summary_valuation_matches_instrument_level_rollup(spark, awkward_dir):
    portfolio = load_house_portfolio(spark, awkward_dir)
    steps_df = load_delivered_steps(spark, awkward_dir)
    instrument_returns_df = model.with_factor_returns(
        model.revalue(steps_df, portfolio.positions)
    )
    assert_results_equal(
        portfolio.daily(steps_df), model.roll_up_cells(instrument_returns_df)
    )


@pytest.mark.parametrize(("copies", "spread"), [(1, None), (3, 0.0)])
def test_identical_instruments_have_no_cross_sectional_volatility(
    spark, copies, spread
):
    instruments_df = create_df(
        spark, "instruments", [(n, *TWO_INSTRUMENTS[0][1:]) for n in range(copies)]
    )
    daily_df = Portfolio.from_instruments(instruments_df).daily(
        create_df(spark, "shocks", TWO_STEPS)
    )
    assert [row.cross_section_vol for row in daily_df.collect()] == [spread, spread]


@pytest.mark.parametrize(
    "job",
    [
        risk_runs.scenario_results,
        house.tail_pnl,
        house.sector_what_if,
        house.portfolio_daily_noisy,
    ],
)
def test_zero_total_weight_returns_empty_result(spark, tmp_path, job):
    instruments = [
        (n, "Energy", "Share", w, 0.1, 0.2, 0.0, 1.0, 2)
        for n, w in enumerate([0.1, 0.2, -0.3])
    ]
    assert job(
        spark, write_inputs(tmp_path, instruments=instruments, shocks=TWO_STEPS)
    ).isEmpty()


def test_weights_are_normalized_without_grouping_keys(spark):
    weights_df = positions.normalize_weights(
        create_df(spark, "instruments", TWO_INSTRUMENTS)
    )
    assert collect_sorted_rows(weights_df.select("weight")) == [(0.25,), (0.75,)]


def test_annualized_metrics_handle_edge_cases(spark):
    returns = {
        "swing": [0.1, -0.1],
        "constant": [0.1] * 3,
        "single": [0.05],
        "ruin": [0.1, -1.0],
    }
    steps_df = create_df(
        spark,
        "path string, daily_return double",
        [(k, r) for k in returns for r in returns[k]],
    )
    stats_df = paths.compute_path_stats(steps_df, ["path"], periods_per_year=4)
    assert collect_sorted_rows(
        stats_df.select("path", "cumulative_return", "annualized_vol", "sharpe_ratio")
    ) == [
        ("constant", approx(0.331), 0.0, 0.0),
        (
            "ruin",
            approx(0.1),
            approx(1.1 * math.sqrt(2)),
            approx(-1.8 / 1.1 / math.sqrt(2)),
        ),
        ("single", approx(0.05), None, 0.0),
        ("swing", approx(-0.01), approx(0.2 * math.sqrt(2)), 0.0),
    ]


def test_random_draws_depend_only_on_seed_and_keys(spark):
    def generate_shocks(n_scenarios, n_partitions, seed=42):
        scenarios_df = (
            spark.range(n_scenarios).toDF("scenario_id").repartition(n_partitions)
        )
        return collect_sorted_rows(
            shocks.add_shocks(shocks.expand_steps(scenarios_df, 3), seed=seed)
        )

    assert generate_shocks(4, 1) == generate_shocks(9, 5)[:12]
    assert generate_shocks(4, 1) != generate_shocks(4, 1, seed=43)


def test_vectorized_draws_are_independent_standard_normals():
    draws = standard_normals(np.arange(-20_000, 20_000), range(7))
    assert np.cov(np.hstack([draws[1:], draws[:-1]]).T) == approx(np.eye(14), abs=0.03)
    assert (draws.mean(), (draws**4).mean()) == approx((0, 3), abs=0.08)
    assert (standard_normals(np.array([5]), range(7)) == draws[20_005]).all()


def test_noise_is_added_to_every_instrument(spark, awkward_dir):
    portfolio = load_house_portfolio(spark, awkward_dir)
    steps_df = load_delivered_steps(spark, awkward_dir)
    noiseless_df = model.with_factor_returns(
        model.revalue(steps_df, portfolio.positions)
    )
    noiseless_pdf = to_pandas(
        noiseless_df.withColumn("key", seeded_row_hash(9, model.STEP_KEYS)),
        *model.STEP_KEYS,
        "instrument_id",
    )
    n_instruments = portfolio.n_instruments
    draws = standard_normals(
        noiseless_pdf.key.to_numpy()[::n_instruments],
        noiseless_pdf.instrument_id[:n_instruments],
    )
    noise = draws.ravel() * noiseless_pdf.noise_vol
    returns = (noiseless_pdf.daily_return + noise).to_numpy().reshape(-1, n_instruments)

    daily_pdf = to_pandas(portfolio.daily(steps_df, NoiseConfig(9)), *model.STEP_KEYS)
    assert daily_pdf.portfolio_daily_return.to_numpy() == approx(
        returns @ noiseless_pdf.weight[:n_instruments].to_numpy()
    )
    assert daily_pdf.avg_instrument_return.to_numpy() == approx(returns.mean(axis=1))
    assert daily_pdf.cross_section_vol.to_numpy() == approx(returns.std(axis=1, ddof=1))
    is_tail = noiseless_pdf.market_shock.abs().to_numpy()[::n_instruments] > 0.04
    assert (
        daily_pdf.tail_event_pnl == daily_pdf.portfolio_daily_return * is_tail
    ).all()


@pytest.mark.parametrize(
    "noise", [NoiseConfig(1), NoiseConfig(1, tile_size=10), NoiseConfig(1, pooled=True)]
)
def test_noise_variance_matches_model(spark, small_dir, noise):
    portfolio = load_house_portfolio(spark, small_dir)
    steps_df = load_delivered_steps(spark, small_dir)
    noiseless_pdf = to_pandas(portfolio.daily(steps_df), *model.STEP_KEYS)
    noisy_pdf = to_pandas(portfolio.daily(steps_df, noise), *model.STEP_KEYS)
    positions_pdf = to_pandas(portfolio.positions)
    variances = positions_pdf.annual_volatility**2 / 252

    z = (
        noisy_pdf.portfolio_daily_return - noiseless_pdf.portfolio_daily_return
    ) / np.sqrt(positions_pdf.weight**2 @ variances)
    assert z.mean() == approx(0, abs=5 / math.sqrt(len(z)))
    assert z.var() == approx(1, abs=5 * math.sqrt(2 / len(z)))
    added_variance = (
        noisy_pdf.cross_section_vol**2 - noiseless_pdf.cross_section_vol**2
    ).mean()
    assert added_variance == approx(variances.mean(), rel=0.02)


@pytest.mark.parametrize("tile_size", [1, 4])
def test_noise_is_independent_of_tile_size(spark, awkward_dir, tile_size):
    portfolio = load_house_portfolio(spark, awkward_dir)
    steps_df = load_delivered_steps(spark, awkward_dir)
    tiled_df = portfolio.daily(steps_df, NoiseConfig(3, tile_size=tile_size))
    assert_results_equal(tiled_df, portfolio.daily(steps_df, NoiseConfig(3)))


def test_zero_weight_instrument_does_not_affect_portfolio_returns(spark):
    instruments = [
        (3 * n + 1, f"S{n % 7}", "Share", 1.0, 0.1, 0.2, 0.0, 1.0, 5)
        for n in range(10_000)
    ]
    zero_weight_instrument = (0, "S0", "Share", 0.0, 0.1, 0.9, 0.0, 1.0, 5)
    returns_dfs = (
        Portfolio.from_instruments(create_df(spark, "instruments", rows))
        .daily(create_df(spark, "shocks", TWO_STEPS), NoiseConfig(3))
        .select(*model.STEP_KEYS, "portfolio_daily_return")
        for rows in (instruments, [zero_weight_instrument, *instruments])
    )
    assert_results_equal(*returns_dfs)


def test_noise_is_independent_of_row_order_and_partitioning(spark, awkward_dir):
    instruments_df = read_table(spark, awkward_dir, "instruments").repartition(
        3, "beta"
    )
    steps_df = load_delivered_steps(spark, awkward_dir).repartition(7)
    daily_df = Portfolio.from_instruments(instruments_df).daily(
        steps_df, NoiseConfig(house.NOISE_SEED)
    )
    assert_results_equal(daily_df, house.portfolio_daily_noisy(spark, awkward_dir))


def test_monte_carlo_matches_closed_form_moments(spark, medium_dir, tmp_path):
    results_pdf = to_pandas(risk_runs.run_monte_carlo(spark, medium_dir, str(tmp_path)))
    positions_pdf = query(
        medium_dir, f"WITH {HOUSE_VALUATION_CTE} FROM positions"
    ).to_pandas()
    weight = positions_pdf.weight
    vol = positions_pdf.annual_volatility.abs()
    beta = weight @ positions_pdf.beta
    credit = weight @ positions_pdf.credit_rating_score / 10
    sector_impact = (
        np.array(
            [
                weight @ (vol * (positions_pdf.sector_idx == sector))
                for sector in range(10)
            ]
        )
        * 0.03
    )
    mean_impact = sector_impact.mean() * math.sqrt(2 / math.pi)
    expected_mean = weight @ positions_pdf.annual_return / 252 + mean_impact
    factor_variance = (
        ((beta - credit / 2) * 0.02) ** 2 + (credit * 0.003) ** 2 + (beta * 0.005) ** 2
    )
    expected_std = math.sqrt(
        factor_variance
        + (sector_impact**2).mean()
        - mean_impact**2
        + weight**2 @ vol**2 / 252
    )

    n_days = results_pdf.n_steps.sum()
    assert set(results_pdf.n_steps) == {252}
    assert results_pdf.avg_daily_return.mean() == approx(
        expected_mean, abs=5 * expected_std / math.sqrt(n_days)
    )
    assert results_pdf.daily_vol.mean() == approx(
        expected_std, rel=0.002 + 5 / math.sqrt(2 * n_days)
    )
    report = {
        (s, m): value
        for s, m, value in spark.read.parquet(f"{tmp_path}/report").collect()
    }
    assert report["distribution", "mean"] == approx(
        results_pdf.cumulative_return.mean()
    )


def expected_report(results_pdf) -> dict:
    returns = results_pdf.cumulative_return.dropna()

    def percentile(values, level):
        return np.sort(values)[-(-len(values) * level // 100) - 1]

    levels = (1, 5, 25, 50, 75, 95, 99)
    value_at_risk = {
        confidence: percentile(returns, 100 - confidence) for confidence in (95, 99)
    }
    outcomes = {
        "loss": returns < 0,
        "gain_10": returns > 0.1,
        "gain_25": returns > 0.25,
    }
    outcomes |= {"loss_10": returns < -0.1, "loss_25": returns < -0.25}
    sections = {
        "size": {"scenarios": len(results_pdf)},
        "distribution": {"mean": returns.mean(), "stddev": returns.std()}
        | {"min": returns.min(), "max": returns.max()}
        | {f"p{level:02d}": percentile(returns, level) for level in levels},
        "risk": {f"var_{c}": threshold for c, threshold in value_at_risk.items()}
        | {
            f"cvar_{c}": returns[returns <= threshold].mean()
            for c, threshold in value_at_risk.items()
        },
        "performance": results_pdf[
            ["annualized_return", "annualized_vol", "sharpe_ratio"]
        ].mean(),
        "extremes": results_pdf[["worst_day", "best_day", "total_tail_pnl"]].mean(),
        "sharpe": {
            f"p{level:02d}": percentile(results_pdf.sharpe_ratio, level)
            for level in (5, 50, 95)
        },
        "outcomes": {
            name: mask.sum() / len(results_pdf) for name, mask in outcomes.items()
        },
    }
    return {
        (name, metric): value
        for name in sections
        for metric, value in sections[name].items()
    }


def test_risk_run_writes_results_quarantines_invalid_rows_and_builds_report(
    spark, awkward_dir, small_dir, tmp_path
):
    risk_runs.scenario_results(spark, small_dir, str(tmp_path))
    report = risk_runs.portfolio_risk_report(
        spark, awkward_dir, str(tmp_path)
    ).collect()

    def query_valuation(sql):
        return query(awkward_dir, f"WITH {HOUSE_VALUATION_CTE} {sql}")

    sizes = {
        ("size", "instruments"): query_valuation("FROM positions").num_rows,
        ("size", "time_steps"): query_valuation(
            "SELECT DISTINCT time_step FROM daily"
        ).num_rows,
    }
    expected = expected_report(query_valuation("FROM results").to_pandas()) | sizes
    assert len(report) == 32
    assert {(section, metric): value for section, metric, value in report} == approx(
        expected
    )
    assert_results_equal(
        read_results(spark, f"{tmp_path}/results").drop("n_steps"),
        query_valuation("FROM results"),
    )

    rejected_df = spark.read.parquet(f"{tmp_path}/rejected/instruments")
    assert (
        rejected_df.count()
        == query_valuation("FROM instruments").num_rows - sizes["size", "instruments"]
    )
    assert (
        rejected_df.where("instrument_id = 3").first().reason == "missing annual_return"
    )
    assert (
        not spark.read.parquet(f"{tmp_path}/rejected/shocks")
        .where("scenario_id = 40")
        .isEmpty()
    )


def test_grouped_report_covers_every_scenario_set(spark, awkward_dir):
    report = house.risk_report(spark, awkward_dir).collect()
    sql = f"WITH {HOUSE_VALUATION_CTE} FROM results LEFT JOIN scenarios USING (scenario_id)"
    results_pdf = query(awkward_dir, sql).to_pandas()
    for scenario_set in ("calm", "Calm", None):
        actual_metrics = {
            (row.section, row.metric): row.value
            for row in report
            if row.scenario_set == scenario_set
        }
        assert actual_metrics == approx(
            expected_report(results_pdf[results_pdf.scenario_set.isin([scenario_set])])
        )
    ruin_metrics = {
        row.metric: row.value for row in report if row.scenario_set == "ruin"
    }
    assert (
        ruin_metrics["scenarios"],
        ruin_metrics["var_95"],
        ruin_metrics["cvar_95"],
        ruin_metrics["loss"],
    ) == (1, None, None, 0)


def test_outcome_probabilities_use_strict_inequalities(spark):
    returns_df = create_df(
        spark, "cumulative_return double", [(r,) for r in (-0.25, -0.1, 0.0, 0.1, 0.25)]
    )
    assert tuple(metrics.compute_outcome_probabilities(returns_df).first()) == (
        5,
        0.4,
        0.2,
        0.0,
        0.2,
        0.0,
    )


@pytest.mark.parametrize("exact", [True, False])
def test_risk_metrics_support_fractional_confidence_levels(spark, exact):
    returns_df = spark.range(1, 201).selectExpr("double(id) AS cumulative_return")
    var_df = metrics.value_at_risk(returns_df, confidences=[97.5], exact=exact)
    assert var_df.first().asDict() == {"n_paths": 200, "var_97_5": 5}
    shortfall_df = metrics.expected_shortfall(
        returns_df, confidences=[97.5], exact=exact
    )
    assert tuple(shortfall_df.first()) == (97.5, 200, 5, 5, 3)
