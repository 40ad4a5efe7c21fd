"""Cleaned views of the input tables, shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from tailwake.functions.returns import TRADING_DAYS
from tailwake.operators.common.sizing import repartition_small_scan, spread
from tailwake.operators.risk import shocks
from tailwake.operators.risk.portfolio import Portfolio
from tailwake.operators.shipments import messages
from tailwake.sources.tables import read_table

_GRID_ROWS_PER_TASK = 1_000_000


def load_house_portfolio(spark: SparkSession, data_dir: str) -> Portfolio:
    """Load the portfolio that holds each instrument at its weight in ``instruments``."""
    return Portfolio.from_instruments(read_table(spark, data_dir, "instruments"))


def load_delivered_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated scenario steps in ``shocks`` that are valid for revaluation."""
    return shocks.get_valid_distinct_steps(read_table(spark, data_dir, "shocks"))


def build_scenario_grid(
    spark: SparkSession, data_dir: str, n_steps: int = TRADING_DAYS
) -> DataFrame:
    """Build one row per scenario and time step, keeping each scenario in a single partition."""
    scenarios = read_table(spark, data_dir, "scenarios").select("scenario_id")
    scenarios_per_task = max(1, _GRID_ROWS_PER_TASK // max(1, n_steps))
    return shocks.expand_steps(
        spread(scenarios, scenarios_per_task, "scenario_id"), n_steps
    )


def load_stored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all shipment topic messages, repartitioning if needed to decode them in parallel."""
    return repartition_small_scan(
        read_table(spark, data_dir, "shipment_messages"), *messages.MESSAGE_KEYS
    )


def valid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the shipment topic messages and return those that are well-formed and complete."""
    return messages.filter_valid_messages(
        messages.decode_shipments(load_stored_messages(spark, data_dir))
    )
