"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest

from tailwake.operators.graph.serialize import with_turtle
from tailwake.operators.graph.triples import build_graph
from tailwake.operators.shipments import messages, rdf
from tailwake.plans import books, clients, graphs, house, shipments
from tailwake.sources.tables import read_table
from tests.support import executed_plan, settings


@pytest.mark.parametrize(
    "job",
    [
        house.portfolio_daily,
        house.tail_pnl,
        clients.factor_returns,
        clients.historical_var,
        clients.normalize_weights,
        shipments.latest_reports,
        shipments.overdue_shipments,
        graphs.graph_pattern_match,
    ],
)
def test_plan_has_no_cross_join_window_or_python_udf(spark, small_dir, job):
    plan = executed_plan(job(spark, small_dir))
    assert not re.search(
        "Cartesian|NestedLoop|RoundRobin|Window|Python|MapInArrow", plan
    )


def test_valuation_prunes_columns_pushes_down_filters_and_shuffles_once(
    spark, small_dir
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(house.portfolio_daily(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_collect_set" in plan
    assert "IsNotNull(market_shock)" in plan
    assert "rate_shock" not in plan


@pytest.mark.parametrize("render", [build_graph, with_turtle])
def test_rdf_conversion_parses_json_once_without_shuffle(spark, small_dir, render):
    valid_df = messages.filter_valid_messages(
        messages.decode_shipments(read_table(spark, small_dir, "shipment_messages"))
    )
    plan = executed_plan(render(rdf.with_graph_status(valid_df), rdf.SHIPMENT_GRAPH))
    assert plan.count("from_json(") == 1
    assert "Exchange" not in plan


def test_worst_paths_applies_window_group_limit_before_shuffle(spark, small_dir):
    assert re.search(
        "WindowGroupLimit.*Partial", executed_plan(books.worst_paths(spark, small_dir))
    )


def test_value_at_risk_pushes_down_horizon_filter(spark, small_dir, monkeypatch):
    monkeypatch.setattr(
        books.metrics, "value_at_risk", lambda returns_df, _: returns_df
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "LessThan(time_step,10)" in executed_plan(
            books.value_at_risk(spark, small_dir)
        )
