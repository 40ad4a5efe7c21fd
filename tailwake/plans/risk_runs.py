"""Risk jobs: value the house portfolio under scenarios, write the results and build reports."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwake.functions.returns import TRADING_DAYS
from tailwake.operators.common.missing import find_incomplete_rows
from tailwake.operators.risk import model, report, shocks
from tailwake.operators.risk.portfolio import POSITION_INPUTS, NoiseConfig, Portfolio
from tailwake.plans.inputs import load_house_portfolio, build_scenario_grid
from tailwake.runtime.actions import run_concurrently
from tailwake.runtime.workspace import materialize, resolve_output_folder
from tailwake.sources import schemas
from tailwake.sources.stores import KeyedTable
from tailwake.sources.tables import read_results, read_table, write_results, write_table

_log = logging.getLogger(__name__)


def scenario_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Value the portfolio under every input scenario and write the per-scenario metrics.

    Writes the metrics to ``results`` and rows that could not be valued to ``rejected``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    _value_delivered_shocks(spark, data_dir, output_dir)
    return read_results(spark, f"{output_dir}/results").drop("n_steps")


def portfolio_risk_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Value the portfolio under the input shocks, write the results and return the risk report."""
    output_dir = resolve_output_folder(spark, output_dir)
    steps = model.filter_valid_steps(read_table(spark, data_dir, "shocks"))
    n_instruments, n_steps = run_concurrently(
        spark,
        lambda: _value_delivered_shocks(spark, data_dir, output_dir).n_instruments,
        steps.select("time_step").distinct().count,
    )
    sizes = {
        "instruments": n_instruments,
        "time_steps": n_steps if n_instruments else 0,
    }
    return report.build_risk_report(
        read_results(spark, f"{output_dir}/results"), sizes=sizes
    )


def run_monte_carlo(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = shocks.DEFAULT_SEED,
    n_steps: int = TRADING_DAYS,
    pooled: bool = False,
) -> DataFrame:
    """Run a Monte Carlo valuation, sampling factor shocks and instrument noise for each scenario.

    Writes ``results`` and ``report``, and returns the stored results. If ``pooled`` is true,
    noise is sampled once per step for the whole portfolio (see `NoiseConfig`).
    """
    output_dir = resolve_output_folder(spark, output_dir)
    portfolio = load_house_portfolio(spark, data_dir)
    steps = shocks.add_shocks(build_scenario_grid(spark, data_dir, n_steps), seed=seed)
    write_results(
        portfolio.scenario_results(steps, NoiseConfig(seed, pooled)),
        f"{output_dir}/results",
    )

    results = read_results(spark, f"{output_dir}/results")
    sizes = {"instruments": portfolio.n_instruments, "time_steps": n_steps}
    write_table(report.build_risk_report(results, sizes=sizes), f"{output_dir}/report")
    _log.info("stored the results and the report in %s", output_dir)
    return results


def scenario_results_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply shock revisions and upsert the results, recomputing only the revised scenarios.

    If the results table does not exist, it is initialized from the original shocks.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/revised_results"
    store = KeyedTable(
        spark, path, f"{schemas.RESULTS_SCHEMA}, revised boolean", ["scenario_id"]
    )
    portfolio = load_house_portfolio(spark, data_dir)
    input_shocks = read_table(spark, data_dir, "shocks")
    revisions = read_table(spark, data_dir, "shock_revisions")

    def compute_results(shocks_df: DataFrame, revised: bool) -> DataFrame:
        results = portfolio.scenario_results(shocks.get_valid_distinct_steps(shocks_df))
        return results.withColumn("revised", F.lit(revised))

    if not store.exists():
        store.upsert(compute_results(input_shocks, revised=False))
    updates = materialize(
        compute_results(
            shocks.apply_shock_revisions(input_shocks, revisions), revised=True
        )
    )
    delete_keys = (
        revisions.select("scenario_id")
        .distinct()
        .join(updates, "scenario_id", "left_anti")
    )
    store.upsert(updates, delete=delete_keys)
    return store.read().drop("n_steps")


def _value_delivered_shocks(
    spark: SparkSession, data_dir: str, output_dir: str
) -> Portfolio:
    instruments = read_table(spark, data_dir, "instruments")
    input_shocks = read_table(spark, data_dir, "shocks")

    def write_rejected_rows() -> None:
        rejected_dir = f"{output_dir}/rejected"
        write_table(
            find_incomplete_rows(input_shocks, model.STEP_INPUTS),
            f"{rejected_dir}/shocks",
        )
        write_table(
            find_incomplete_rows(instruments, POSITION_INPUTS),
            f"{rejected_dir}/instruments",
        )

    def run_valuation() -> Portfolio:
        portfolio = Portfolio.from_instruments(instruments)
        results = portfolio.scenario_results(
            shocks.get_valid_distinct_steps(input_shocks)
        )
        write_results(results, f"{output_dir}/results")
        return portfolio

    return run_concurrently(spark, run_valuation, write_rejected_rows)[0]
