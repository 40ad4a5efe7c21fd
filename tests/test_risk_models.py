"""Test risk estimates, model fits and optimizers against brute-force references."""

import math
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pytest import approx

from tailwake.operators.risk import clustering, reverse_stress
from tailwake.operators.risk.min_shortfall import solve_maximin_weights
from tailwake.operators.risk.risk_parity import Covariance, solve_equal_risk_weights
from tailwake.plans import books, books_sql, clients, clients_sql, house
from tailwake.plans.common_sql import (
    COMPONENTS,
    HAS_FACTORS,
    HOUSE_VALUATION_CTE,
    VALID_INSTRUMENTS_CTE,
)
from tests.support import (
    assert_results_equal,
    create_df,
    query,
    collect_sorted_rows,
    list_scratch_tables,
    to_pandas,
    write_inputs,
)

LATEST_BOOKED_RETURNS_SQL = """(
    SELECT * FROM booked_returns
    QUALIFY booking_id = max(booking_id) OVER (PARTITION BY portfolio_id, trade_date)
        AND daily_return IS NOT NULL)"""


def sorted_returns(data_dir: str) -> dict:
    paths = query(data_dir, books_sql.COMPOUND_RETURNS_SQL).to_pandas().dropna()
    by_book = {
        book: np.sort(group.cumulative_return) for book, group in paths.groupby("book")
    }
    return by_book | {None: np.sort(paths.cumulative_return)}


def rank_error(sorted_values: np.ndarray, value: float, rank: int) -> int:
    return np.abs(
        np.flatnonzero(np.abs(sorted_values - value) < 1e-12) + 1 - rank
    ).min()


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_approx_risk_quantiles_are_within_rank_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    returns = sorted_returns(data_dir)
    rows = books.approx_risk_quantiles(spark, data_dir).collect()
    assert len(rows) == 4 * len(returns)
    for row in rows:
        book_returns = returns[row.book]
        assert row.n_paths == len(book_returns)
        rank = -(-row.n_paths * row.tail_per_mille // 1000)
        assert rank_error(book_returns, row.value_at_risk, rank) <= 1
        assert row.expected_shortfall == approx(
            book_returns[book_returns <= row.value_at_risk + 1e-12].mean()
        )


def test_bootstrap_interval_matches_explicit_resampling(spark, tmp_path):
    rng = np.random.default_rng(3)
    paths = [("wide", n, 0, r) for n, r in enumerate(rng.normal(0, 0.05, 4000))] + [
        ("lone", 0, 0, 0.1)
    ]
    data_dir = write_inputs(tmp_path, return_paths=paths)
    single_path_row, multi_path_row = collect_sorted_rows(
        books.bootstrap_var_interval(spark, data_dir)
    )
    assert single_path_row == ("lone", 1, approx(0.1), approx(0.1), approx(0.1))

    book_returns = sorted_returns(data_dir)["wide"]
    resampled_ranks = np.sort(rng.integers(1, 4001, (2000, 4000)), axis=1)[:, 199]
    assert multi_path_row[1:3] == (4000, approx(book_returns[199]))
    for bound, rank in zip(
        multi_path_row[3:], np.quantile(resampled_ranks, [0.025, 0.975])
    ):
        assert rank_error(book_returns, bound, rank) <= 0.6 * resampled_ranks.std()


def garch(returns: np.ndarray, alpha: float, beta: float) -> tuple[float, float]:
    squared_residuals = (returns - returns.mean()) ** 2
    variance = long_run_variance = squared_residuals.mean()
    log_likelihood = 0.0
    for sq_residual in squared_residuals:
        log_likelihood -= (
            math.log(2 * math.pi * variance) + sq_residual / variance
        ) / 2
        variance = (
            (1 - alpha - beta) * long_run_variance
            + alpha * sq_residual
            + beta * variance
        )
    return log_likelihood, math.sqrt(variance)


@pytest.fixture(scope="module")
def long_history_dir(tmp_path_factory) -> str:
    vol_regimes = np.repeat([0.01, 0.03, 0.005, 0.02], 640)
    returns = np.random.default_rng(11).normal(0, vol_regimes)
    rows = [
        (n, 1, date(2010, 1, 1) + timedelta(days=n), r) for n, r in enumerate(returns)
    ]
    return write_inputs(tmp_path_factory.mktemp("long"), booked_returns=rows)


def test_var_backtest_matches_reference_sql_on_long_history(spark, long_history_dir):
    expected = query(long_history_dir, clients_sql.VAR_BACKTEST_SQL)
    assert_results_equal(clients.var_backtest(spark, long_history_dir), expected)


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir", "long_history_dir"])
def test_garch_fit_is_no_worse_than_grid_search(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    by_portfolio = (
        query(data_dir, f"FROM {LATEST_BOOKED_RETURNS_SQL} ORDER BY trade_date")
        .to_pandas()
        .groupby("portfolio_id")
    )
    fits = clients.volatility_model_fit(spark, data_dir).collect()
    assert {fit.portfolio_id: fit.n_days for fit in fits} == {
        k: n for k, n in by_portfolio.size().items() if n >= 252
    }
    assert fits
    for fit in fits:
        returns = by_portfolio.get_group(fit.portfolio_id).daily_return.to_numpy()
        assert (
            min(fit.reaction, fit.persistence) >= 0
            and fit.reaction + fit.persistence < 1
        )
        assert fit.long_run_variance == approx(returns.var())
        assert (fit.log_likelihood, fit.next_vol) == approx(
            garch(returns, fit.reaction, fit.persistence)
        )
        grid_best = max(
            garch(returns, a / 20, b / 20)[0] for a in range(20) for b in range(20 - a)
        )
        assert fit.log_likelihood >= grid_best - 1e-6


def test_risk_parity_equalizes_risk_contributions_under_full_covariance(
    spark, awkward_dir
):
    returns = query(
        awkward_dir,
        f"""WITH {VALID_INSTRUMENTS_CTE} SELECT *, {COMPONENTS} FROM usable_instruments, market_history
        WHERE {HAS_FACTORS} AND annual_volatility <> 0""",
    ).to_pandas()
    specific_variance = (
        returns.groupby("instrument_id").annual_volatility.first() ** 2 / 252
    )
    covariance = returns.pivot_table(
        "r", "trade_date", "instrument_id"
    ).cov() + np.diag(specific_variance)
    positions = query(
        awkward_dir, "SELECT DISTINCT portfolio_id, instrument_id FROM holdings"
    )

    result = to_pandas(clients.risk_parity_weights(spark, awkward_dir))
    assert (
        len(result)
        == positions.to_pandas().instrument_id.isin(specific_variance.index).sum()
    )
    for _, holdings in result.groupby("portfolio_id"):
        weights = holdings.weight.to_numpy()
        contributions = weights * (
            covariance.loc[holdings.instrument_id, holdings.instrument_id].to_numpy()
            @ weights
        )
        assert weights.min() > 0 and weights.sum() == approx(1)
        assert contributions / contributions.mean() == approx(1, rel=1e-9)
        assert holdings.daily_vol.to_numpy() == approx(math.sqrt(contributions.sum()))


def test_risk_parity_converges_for_hedges_with_low_specific_variance():
    rng = np.random.default_rng(5)
    for size in (1, 2, 5, 300):
        loadings = rng.normal(0, 0.02, (size, 3))
        specific_variance = 10 ** rng.uniform(-10, -4, size)
        sectors = np.arange(size) // 4
        sector_loadings = rng.uniform(0, 0.01, size)
        weights, _ = solve_equal_risk_weights(
            Covariance(specific_variance, sectors, sector_loadings, loadings, np.eye(3))
        )
        sector_cov = np.outer(sector_loadings, sector_loadings) * (
            sectors[:, None] == sectors
        )
        contributions = weights * (
            (loadings @ loadings.T + sector_cov + np.diag(specific_variance)) @ weights
        )
        assert contributions / contributions.mean() == approx(1)


def make_sector_inputs(n_sectors: int, n_steps: int) -> tuple[list, list, np.ndarray]:
    """Return instruments, factor shocks that cycle through the sectors, and returns per step."""
    rng = np.random.default_rng(n_sectors)
    drift, vol, beta = rng.uniform([0, 0.1, -0.5], [0.2, 0.9, 1.5], (n_sectors, 3)).T
    market, sector_shock, credit, momentum = rng.normal(
        0, [0.02, 0.5, 0.01, 0.01], (n_steps, 4)
    ).T
    scores = np.arange(n_sectors) % 10 + 1
    shocked_sectors = np.arange(n_steps) % n_sectors
    returns = (
        drift / 252
        + np.outer(market + momentum / 2, beta)
        + np.outer(credit, scores / 10)
    )
    returns[np.arange(n_steps), shocked_sectors] += sector_shock * vol[shocked_sectors]
    instruments = [
        (n, f"{n:05}", "Share", 1.0, drift[n], vol[n], 0.0, beta[n], scores[n])
        for n in range(n_sectors)
    ]
    return (
        instruments,
        list(zip(market, 0 * market, sector_shock, shocked_sectors, credit, momentum)),
        returns,
    )


def test_risk_parity_handles_thousands_of_shocked_sectors(spark, tmp_path):
    instruments, shocks, returns = make_sector_inputs(2_100, 2_500)
    data_dir = write_inputs(
        tmp_path,
        instruments=instruments,
        holdings=[(n, 1, n, 1.0) for n in range(2_100)],
        market_history=[
            (date(2000, 1, 1) + timedelta(n), *day) for n, day in enumerate(shocks)
        ],
    )
    weights = to_pandas(
        clients.risk_parity_weights(spark, data_dir), "instrument_id"
    ).weight
    covariance = np.cov(returns.T) + np.diag([row[5] ** 2 / 252 for row in instruments])
    contributions = weights.to_numpy() * (covariance @ weights)
    assert contributions / contributions.mean() == approx(1, rel=1e-8)


def build_weight_grid(n_sectors: int, steps: int = 16) -> np.ndarray:
    grid = np.array(list(product(range(2 * steps // n_sectors + 1), repeat=n_sectors)))
    return grid[grid.sum(axis=1) == steps] / steps


def test_maximin_weights_are_no_worse_than_grid_search():
    rng = np.random.default_rng(6)
    for n_planes in (1, 2, 10, 40):
        planes = rng.normal(size=(n_planes, 4))
        weights, objective = solve_maximin_weights(planes, cap=0.5)
        assert (
            weights.sum() == approx(1, abs=1e-10)
            and 0 <= weights.min() <= weights.max() <= 0.5
        )
        assert (planes @ weights).min() == approx(objective, abs=1e-9)
        assert objective >= (build_weight_grid(4) @ planes.T).min(axis=1).max() - 1e-12


def test_min_shortfall_weights_with_hundreds_of_sectors(spark, tmp_path):
    instruments, shocks, returns = make_sector_inputs(600, 2_000)
    steps = [(0, n, *step) for n, step in enumerate(shocks)]
    data_dir = write_inputs(tmp_path, instruments=instruments, shocks=steps)
    tables_before = list_scratch_tables(spark)
    result = to_pandas(house.min_shortfall_weights(spark, data_dir))
    assert list_scratch_tables(spark) == tables_before

    weights = result.weight.to_numpy()
    assert (
        weights.sum() == approx(1, abs=1e-9) and result.weight.between(0, 2 / 600).all()
    )
    assert result.shortfall[0] == approx(np.sort(returns @ weights)[:100].mean())
    # Frank-Wolfe steps from the solution must not improve the shortfall beyond the tolerance.
    for iteration in range(200):
        tail_means = returns[np.argsort(returns @ weights)[:100]].mean(axis=0)
        assert tail_means @ weights <= result.shortfall[0] + 0.001 * abs(
            result.shortfall[0]
        )
        weights = weights + ((tail_means > np.median(tail_means)) / 300 - weights) / (
            iteration + 20
        )


def test_min_shortfall_weights_with_mutually_hedging_sectors(spark, tmp_path):
    rng = np.random.default_rng(7)
    loadings = {
        "A": (1.5, 1),
        "B": (-1.0, 9),
        "C": (0.4, 5),
        "D": (-0.2, 2),
        None: (9.0, 1),
    }
    instruments = [
        (n, s, "Share", 1.0, 0.1 * n, 0.3, 0.0, *loadings[s])
        for n, s in enumerate(loadings)
    ]
    shocks = rng.normal(0, 0.02, (45, 4))
    steps = [
        (s, t, m, 0.0, v, t % 5, c, o)
        for s in range(3)
        for t, (m, v, c, o) in enumerate(shocks)
    ]
    data_dir = write_inputs(tmp_path, instruments=instruments, shocks=steps)
    instrument_returns = query(
        data_dir, f"WITH {HOUSE_VALUATION_CTE} FROM cells"
    ).to_pandas()
    returns = instrument_returns.pivot_table(
        "r", ["scenario_id", "time_step"], "sector"
    ).to_numpy()

    def compute_shortfall(weights):
        return np.sort(returns @ weights)[: math.ceil(len(returns) / 20)].mean()

    result = to_pandas(house.min_shortfall_weights(spark, data_dir))
    grid_best = max(map(compute_shortfall, build_weight_grid(4, 40)))
    assert list(result.sector) == ["A", "B", "C", "D"]
    assert (
        result.weight.sum() == approx(1, abs=1e-9)
        and result.weight.between(0, 0.5).all()
    )
    assert result.shortfall.to_numpy() == approx(
        compute_shortfall(result.weight.to_numpy())
    )
    assert result.equal_weight_shortfall.to_numpy() == approx(
        compute_shortfall(np.full(4, 0.25))
    )
    assert result.shortfall[0] >= grid_best - 0.001 * abs(grid_best)


@pytest.mark.parametrize("short_path_steps", [1, 2_048], ids=["in passes", "in rows"])
def test_reverse_stress_finds_smallest_multiplier_reaching_loss_threshold(
    spark, short_path_steps
):
    paths = {
        1: (0.0, [-0.1]),
        2: (0.0, [0.2, -0.2]),
        3: (0.0, [0.01, -0.01]),
        4: (-0.2, [0.1, 0.1]),
        5: (0.0, [-5.0, 0.0]),
    }
    rows = [
        (k, t, drift, drift + s)
        for k, (drift, shocks) in paths.items()
        for t, s in enumerate(shocks)
    ]
    steps_df = create_df(
        spark, "scenario_id int, time_step int, drift double, daily_return double", rows
    )
    result_df = reverse_stress.reverse_stress_test(
        steps_df, short_path_steps=short_path_steps
    )
    expected = [(1, 1, 2.5), (2, 2, 2.5), (3, 2, None), (4, 2, 0.0), (5, 2, 0.05)]
    assert collect_sorted_rows(result_df) == [
        (*keys, k and approx(k, rel=1e-10)) for *keys, k in expected
    ]


@pytest.mark.parametrize("seed", [0, 1])
def test_clustering_converges_and_selects_representatives_nearest_centroids(
    spark, medium_dir, seed
):
    features = list(clustering.OUTCOME_FEATURES)
    results_df = spark.createDataFrame(
        query(medium_dir, f"WITH {HOUSE_VALUATION_CTE} FROM results")
    )
    outcomes = to_pandas(results_df)[features].dropna().to_numpy()
    points = (outcomes - outcomes.mean(axis=0)) / outcomes.std(axis=0, ddof=1)
    reduced_df = clustering.reduce_scenarios(results_df, seed=seed)
    members = to_pandas(reduced_df)

    centroids = np.array(
        [points[members.cluster == cluster].mean(axis=0) for cluster in range(6)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == members.cluster).all()
    assert members.distance.to_numpy() == approx(distances.min(axis=1))
    assert (members.distance**2).sum() <= 0.4 * (points**2).sum()
    nearest = members.distance.round(9).groupby(members.cluster).idxmin()
    assert set(members.index[members.is_representative]) == set(nearest)
    assert_results_equal(
        clustering.reduce_scenarios(results_df.repartition(5), seed=seed), reduced_df
    )


@pytest.mark.parametrize("tables", ["small_dir", "large_dir"])
def test_scenario_reduction_explains_most_variance(spark, request, tables):
    members = to_pandas(
        house.scenario_reduction(spark, request.getfixturevalue(tables))
    )
    assert sorted(members.cluster[members.is_representative]) == list(range(6))
    assert (members.distance**2).sum() <= 0.4 * 3 * (len(members) - 1)


def test_kmeans_reinitializes_empty_cluster(spark):
    # The middle cluster starts with 3 and 7, then becomes empty once the other centroids update.
    values = np.array([2.4, 2.4, 3.0, 7.0, 7.6, 7.6])
    points_df = create_df(
        spark, "scenario_id bigint, x double", list(enumerate(values))
    )
    centroids, means = clustering.fit_kmeans(
        points_df, ["x"], np.array([[0.0], [5.0], [10.0]])
    )
    clusters = np.abs(values - centroids).argmin(axis=0)
    assert set(clusters) == {0, 1, 2}
    assert means.ravel() == approx([values[clusters == n].mean() for n in range(3)])
    assert (np.abs(values - means).argmin(axis=0) == clusters).all()


def test_cluster_count_is_capped_by_distinct_outcomes(spark):
    schema = "scenario_id bigint, cumulative_return double, annualized_vol double, worst_day double"
    rows = [(n, n % 2, 0.1, 0.1) for n in range(9)] + [(9, None, 0.1, 0.1)]
    members = to_pandas(clustering.reduce_scenarios(create_df(spark, schema, rows)))
    assert (len(members), set(members.cluster)) == (9, {0, 1})
    assert list(members.scenario_id[members.is_representative]) == [0, 1]


def test_return_equal_to_var_is_not_a_breach(spark, tmp_path):
    returns = [-0.05, -0.04, -0.03] + [0.0] * 249
    histories = {1: [*returns, -0.03], 2: [*returns, -0.031], 3: returns}
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(253)]
    rows = [
        (1000 * k + n, k, days[n], r)
        for k in histories
        for n, r in enumerate(histories[k])
    ]
    backtest_df = clients.var_backtest(
        spark, write_inputs(tmp_path, booked_returns=rows)
    )
    assert collect_sorted_rows(backtest_df) == [
        (1, 1, 0, 0.0, -0.03, None),
        (2, 1, 1, 1.0, -0.03, days[-1]),
    ]
