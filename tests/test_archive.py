"""Tests for shipment history and Turtle import. The malformed documents are synthetic."""

import random
from datetime import UTC, datetime

import pytest

from tailwake.operators.graph import turtle
from tailwake.operators.graph.mapping import NAMESPACE, RDFS, XSD
from tailwake.operators.shipments.archive import build_state_history
from tailwake.plans import graphs, shipments, shipments_sql
from tailwake.sources.tables import read_table
from tests.awkward import START_TIME, make_report
from tests.support import (
    assert_results_equal,
    create_df,
    query,
    collect_sorted_rows,
    write_inputs,
)

DOCUMENT = rf"""@prefix s: <{NAMESPACE}> .
s:one a s:Shipment ; s:shipmentId "1 #\"é\"\n" ; s:weightInKg "2.5"^^<{XSD}decimal> ;
    s:estimatedDelivery "2025-03-04T06:00:00+01:00"^^<{XSD}dateTime> ; s:hasStatus s:Shipped ;
    s:hasOrder s:o ; s:hasCarrier s:c ; s:hasOrigin s:p ; s:hasDestination s:p .
s:Shipped <{RDFS}label> "Shipped" .
s:o s:orderId "" .
s:c s:carrierName "🚚" .
s:p s:locationName "b", "B" .
"""
SHIPMENT = (
    '1 #"é"\n',
    "",
    "🚚",
    "Shipped",
    "B",
    "B",
    2.5,
    datetime(2025, 3, 4, 5, tzinfo=UTC),
)


@pytest.mark.parametrize("slice_rows", [1, 7, 10_000])
def test_history_of_skewed_shipments_is_independent_of_slice_size(
    spark, tmp_path, slice_rows
):
    rng, rows = random.Random(slice_rows), []
    for _ in range(90):
        state = {
            "status": rng.choice(["booked", "shipped"]),
            "estimated_delivery": START_TIME,
        }
        for _ in range(rng.choice([1, 1, 2, 30])):
            shipment_id = rng.choice(
                ["shuttle", "shuttle!", "busy", f"rare{len(rows) % 40}"]
            )
            rows.append(make_report(len(rows), shipment_id, len(rows) // 2, **state))
    data_dir = write_inputs(tmp_path, shipment_events=rows + rows[::5])
    history = build_state_history(
        read_table(spark, data_dir, "shipment_events"), slice_rows
    )
    assert_results_equal(history, query(data_dir, shipments_sql.STATE_HISTORY_SQL))


def test_history_overwrites_output_and_quarantines_invalid_reports(spark, tmp_path):
    for rows in (
        [make_report(1), make_report(2, event_ts=None)],
        [make_report(3, carrier=None)],
    ):
        data_dir = write_inputs(tmp_path, shipment_events=rows)
        assert (
            shipments.shipment_history(spark, data_dir, f"{tmp_path}/out").count() == 1
        )
    rejected = spark.read.parquet(f"{tmp_path}/out/rejected/reports").select(
        "event_id", "reason"
    )
    assert collect_sorted_rows(rejected) == [
        (2, "missing event_ts"),
        (3, "missing carrier"),
    ]


def test_turtle_syntax_variants_import_the_same_shipment(spark):
    variants = [
        DOCUMENT,
        "\ufeff" + DOCUMENT + f"s:o s:orderId ''^^<{XSD}string> ;; . # said 'twice",
        DOCUMENT.replace(
            f"@prefix s: <{NAMESPACE}> .", f"base <{NAMESPACE[:-1]}> PREFIX s: <#>"
        ),
        DOCUMENT.replace(f'"2.5"^^<{XSD}decimal>', "25e-1").replace("s:p .", "s:p."),
        DOCUMENT.replace(r'"1 #\"é\"\n"', '"""1 #"\\u00E9"\n"""').replace(
            "🚚", r"\uD83D\uDE9A"
        ),
        DOCUMENT.replace("s:o ", "_:order ").replace("s:", ":"),
        DOCUMENT.replace("s:c s:", "# ").replace("s:c ", "[ s:carrierName '🚚'@en ]"),
        DOCUMENT + "[] s:stops (s:p 2 true) .",
    ]
    rows = [(f"{n}.ttl", text) for n, text in enumerate(variants)]
    documents = create_df(spark, "doc_name string, turtle string", rows)
    imported = (
        graphs.import_turtle(spark, "", documents=documents)
        .toArrow()
        .sort_by("doc_name")
    )
    expected = [
        (name, *SHIPMENT, n_triples)
        for (name, _), n_triples in zip(rows, [14] * 7 + [21])
    ]
    assert [tuple(row.values()) for row in imported.to_pylist()] == expected


def test_invalid_files_are_quarantined_with_reason(spark, tmp_path):
    invalid_docs = [
        (DOCUMENT + "s:two a s:Shipment .", "2 shipments"),
        ("# nothing", "0 shipments"),
        (
            DOCUMENT.replace('"2.5"', '"NaN"').replace('""', "s:x"),
            "missing order_id, weight_kg",
        ),
        (DOCUMENT.replace("s:o ", "t:o "), "malformed"),
        (DOCUMENT.replace("é", r"\uD83D"), "malformed"),
        (DOCUMENT.replace("é", "\udce9"), "malformed"),
        (DOCUMENT + "s:a s:b " + "(" * 5_000, "malformed"),
        ("@prefix", "malformed"),
        *((DOCUMENT[:length], "malformed") for length in range(50, 330, 7)),
    ]
    for n, (text, _) in enumerate([*invalid_docs, (DOCUMENT, None)]):
        (tmp_path / f"{n:03} x.ttl").write_bytes(text.encode(errors="surrogateescape"))
    imported = graphs.import_turtle(spark, "", f"{tmp_path}/out", str(tmp_path))
    assert [row.doc_name for row in imported.collect()] == [
        f"{len(invalid_docs):03} x.ttl"
    ]
    rejected = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/rejected/documents")
    )
    assert [reason.partition(":")[0] for _, reason in rejected] == [
        expected for _, expected in invalid_docs
    ]


def test_iri_resolution_is_cached_per_prefix_and_base():
    def parse_subjects(text):
        return [triple[0] for triple in turtle._TurtleParser(text).read()]

    first_doc, second_doc = (f"@prefix p: <urn:{n}:> . p:x a p:y ." for n in (1, 2))
    assert parse_subjects(first_doc)[0] is parse_subjects(first_doc)[0]
    assert parse_subjects(f"{first_doc} {second_doc}") == ["urn:1:x", "urn:2:x"]
    assert parse_subjects(
        "base <http://a/> <x> a <y> . base <http://b/> <x> a <y> ."
    ) == ["http://a/x", "http://b/x"]
    with pytest.raises(ValueError, match="known prefix"):
        parse_subjects("p:x a p:y .")
