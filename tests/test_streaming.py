"""Test streaming job behavior beyond the final output tables. Malformed payloads are synthetic."""

import hashlib
import os
from contextlib import ExitStack
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from tailwake.operators.shipments.messages import compute_partition_stats
from tailwake.plans import risk_runs, shipments, streams, streams_sql
from tailwake.sources.stores import AppendTable
from tailwake.sources.tables import stream_table
from tailwake.sources.topics import FolderTopic
from tailwake.streaming import consumers, monitors, shipment_state
from tailwake.streaming.publisher import publish_shipments
from tailwake.streaming.runner import computed
from tests import awkward
from tests.awkward import START_TIME, message, payload, make_report
from tests.support import (
    assert_results_equal,
    executed_plan,
    create_df,
    parse_turtle,
    query,
    collect_sorted_rows,
    stages_run,
    write_inputs,
)


def test_publisher_resumes_from_checkpoint_and_returns_message_count(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    assert (
        publish_shipments(create_df(spark, "shipment_events", [make_report(1)]), topic)
        == 1
    )

    published_counts = []
    for rows in ([make_report(2), make_report(2)], [], [make_report(3)]):
        events_df = stream_table(
            spark, write_inputs(tmp_path, shipment_events=rows), "shipment_events"
        )
        published_counts.append(
            publish_shipments(events_df, topic, f"{tmp_path}/position")
        )
    assert published_counts == [2, 0, 1]
    assert topic.read().count() == 4
    with pytest.raises(ValueError, match="position_dir"):
        publish_shipments(events_df, topic)


@pytest.mark.parametrize(
    "options", [{}, {"maxFilesPerTrigger": "1"}], ids=["backlog", "singly"]
)
def test_events_are_published_in_arrival_order_without_offset_gaps(
    spark, tmp_path, options
):
    other_events = [make_report(n, f"other-{n}") for n in range(3, 400)]
    for rows in (
        [make_report(1, "a")] * 2,
        [*other_events, make_report(2, "a", status="delivered")],
    ):
        data_dir = write_inputs(tmp_path, shipment_events=rows)
    os.utime(tmp_path / "shipment_events.parquet" / "0.parquet", (1e9, 1e9))
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    events_df = stream_table(spark, data_dir, "shipment_events", **options)
    publish_shipments(events_df, topic, f"{tmp_path}/position")

    writer = consumers.DocumentWriter(spark, f"{tmp_path}/out")
    writer.follow(topic.stream())
    assert (
        writer.documents.read().filter("shipment_id = 'a'").first().status
        == "Delivered"
    )
    assert [row[2:6] for row in compute_partition_stats(topic.read()).collect()] == [
        (400, 0, 399, 0)
    ]


def test_consumers_checkpoint_independently_and_quarantine_invalid_messages(
    spark, tmp_path
):
    topic = FolderTopic(spark, f"{tmp_path}/shipment_messages.parquet")
    audit = consumers.AuditLog(spark, f"{tmp_path}/audit")
    writer = consumers.DocumentWriter(spark, f"{tmp_path}/writer")
    missing_status = payload(status=None)
    missing_order_id = payload(order_id=None)

    write_inputs(
        tmp_path, shipment_messages=[message(0, b"\xff"), message(1, missing_status)]
    )
    assert audit.follow(topic.stream()) == 2
    write_inputs(tmp_path, shipment_messages=[message(1234567, missing_order_id)])
    assert audit.follow(topic.stream()) == 1
    assert writer.follow(topic.stream()) == 3

    assert [row.line for row in audit.log.read().collect()] == [
        "[offset 1234567] shipment=a-1  status=in_transit  carrier=Acme  Oak, XA → Elm, XB"
    ]
    malformed_row = (0, 0, b"\xff", "malformed")
    assert collect_sorted_rows(audit.rejected.read()) == [
        malformed_row,
        (0, 1, missing_status, "missing status"),
    ]
    assert collect_sorted_rows(writer.rejected.read()) == [
        malformed_row,
        (0, 1234567, missing_order_id, "missing order_id"),
    ]


def test_reconciliation_scans_each_stored_table_once(spark, tmp_path):
    events = [
        *[make_report(1, "a-1")] * 2,
        make_report(2, "a_1", status=None),
        make_report(3, ""),
        make_report(4, "a-1", carrier="Other"),
        make_report(5, None, carrier="Unnamed"),
        make_report(6, carrier=None),
    ]
    counts_df = streams.shipment_end_to_end(
        spark, write_inputs(tmp_path, shipment_events=events)
    )
    assert collect_sorted_rows(counts_df) == [
        (None, 1, 0, 0, 1, 0),
        ("Acme", 4, 3, 4, 0, 2),
        ("Other", 1, 1, 1, 0, 1),
        ("Unnamed", 1, 0, 0, 1, 0),
    ]
    assert executed_plan(counts_df).count("FileScan") == 4


@pytest.mark.parametrize("n_rows", [0, 1_000])
def test_batch_is_materialized_and_counted_in_one_stage(spark, n_rows):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(batch.num_rows)
            yield batch

    df = spark.range(0, n_rows, 1, 3).mapInArrow(count_rows, "id bigint")
    with ExitStack() as stack:
        with stages_run(spark) as stages:
            batch_df, row_count = stack.enter_context(computed(df))
        assert row_count == rows_processed.value == n_rows
        assert len(batch_df.collect()) == rows_processed.value == n_rows
    assert len(stages) == 1


def test_stale_message_does_not_overwrite_document_or_file(spark, tmp_path):
    batches = [
        [message(5, payload(shipment_id="a_1", status="delivered"))],
        [message(4, payload(), partition=1), message(6, payload(carrier=None))],
        [message(7, payload(shipment_id="x" * 300))],
    ]
    for rows in batches:
        data_dir = write_inputs(tmp_path, shipment_messages=rows)
        documents_df = streams.shipment_turtle_stream(
            spark, data_dir, f"{tmp_path}/out", f"{tmp_path}/files"
        )

    latest_doc, long_name_doc = collect_sorted_rows(documents_df)
    assert latest_doc[:6] == ("shipment_a_1.ttl", 0, 5, "a_1", "Delivered", 28)
    assert {file.name: file.read_text() for file in (tmp_path / "files").iterdir()} == {
        latest_doc[0]: latest_doc[6]
    }
    document_store = consumers.DocumentWriter(spark, f"{tmp_path}/out").documents
    assert collect_sorted_rows(document_store.unwritten.read()) == [long_name_doc[:1]]


def test_documents_are_independent_of_micro_batch_boundaries(
    spark, awkward_dir, tmp_path
):
    rows = awkward.tables()["shipment_messages"]
    for batch_index in range(3):
        data_dir = write_inputs(tmp_path, shipment_messages=rows[batch_index::3])
    writer = consumers.DocumentWriter(spark, f"{tmp_path}/out")
    writer.follow(
        stream_table(spark, data_dir, "shipment_messages", maxFilesPerTrigger="1")
    )
    assert len(list(writer.receipts.batches())) == 3

    documents_df = writer.documents.read()
    assert_results_equal(
        documents_df, streams.shipment_turtle_stream(spark, awkward_dir)
    )
    parsed_triples = [
        (row.doc_name, *triple)
        for row in documents_df.collect()
        for triple in parse_turtle(row.turtle)
    ]
    expected = query(awkward_dir, streams_sql.CURRENT_TRIPLES_SQL).to_pylist()
    assert sorted(parsed_triples) == sorted(tuple(row.values()) for row in expected)


def test_payloads_are_deduplicated_across_restarts(spark, tmp_path):
    rows = awkward.tables()["shipment_messages"]
    for batch in (rows[::2], rows[1::2]):
        deduplicated_df = streams.dedupe_messages_stream(
            spark, write_inputs(tmp_path, shipment_messages=batch), f"{tmp_path}/out"
        )

    payloads = {(partition, offset): value for offset, partition, _, value, _ in rows}
    emitted = [
        (payloads[row.partition_id, row.msg_offset], row)
        for row in deduplicated_df.collect()
    ]
    assert sorted(value for value, _ in emitted) == sorted(
        set(payloads.values()) - {None}
    )
    assert all(
        row[:2] == (hashlib.sha256(value).hexdigest(), len(value))
        for value, row in emitted
    )
    assert FolderTopic(spark, f"{tmp_path}/out/passed").read().count() == len(emitted)


def test_stream_reads_new_file_with_old_modification_time(spark, tmp_path):
    data_dir = write_inputs(tmp_path, shipment_messages=[message(0, b"first")])
    streams.read_messages(spark, data_dir, f"{tmp_path}/out")
    write_inputs(tmp_path, shipment_messages=[message(1, b"restored")])
    os.utime(tmp_path / "shipment_messages.parquet" / "1.parquet", (1e9, 1e9))
    assert streams.read_messages(spark, data_dir, f"{tmp_path}/out").count() == 2


def test_late_event_merges_two_sessions(spark, tmp_path):
    def ingest_and_get_session_sizes(*rows):
        data_dir = write_inputs(tmp_path, shipment_events=list(rows))
        return [
            row[3]
            for row in collect_sorted_rows(
                streams.tracking_sessions_stream(spark, data_dir, f"{tmp_path}/out")
            )
        ]

    event_after_gap = make_report(
        3, event_ts=START_TIME + timedelta(hours=48, microseconds=1)
    )
    assert ingest_and_get_session_sizes(
        make_report(1, hours=0), make_report(2, hours=24), event_after_gap
    ) == [2, 1]
    assert ingest_and_get_session_sizes(make_report(4, hours=30), event_after_gap) == [
        4
    ]


def test_status_board_recovers_from_failure_between_state_and_table_writes(
    spark, tmp_path, monkeypatch
):
    def ingest_and_get_board(*rows):
        data_dir = write_inputs(tmp_path, shipment_events=list(rows))
        return collect_sorted_rows(
            streams.status_board_stream(spark, data_dir, f"{tmp_path}/out")
        )

    def fail_append(*_):
        raise OSError("lost the store")

    assert ingest_and_get_board(make_report(1, "a"), make_report(5, "b")) == [
        ("Acme", "Shipped", 2)
    ]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost the store"
    ):
        patch.setattr(AppendTable, "append", fail_append)
        ingest_and_get_board(
            make_report(6, "a", carrier=None, status="delivered"),
            make_report(2, "b", carrier="Late"),
        )
    assert ingest_and_get_board(make_report(7, "b", status=None)) == [
        (None, "Delivered", 1),
        ("Acme", "Booked", 1),
    ]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (streams.status_board_stream, streams_sql.STATUS_BOARD_SQL),
        (streams.tracking_sessions_stream, streams_sql.TRACKING_SESSIONS_SQL),
    ],
    ids=["board", "sessions"],
)
def test_shipments_sharing_state_row_update_independently(spark, tmp_path, job, sql):
    initial_events = [
        make_report(2 * n, f"s{n}", 0, carrier=[None, "Acme"][n % 2])
        for n in range(10_000)
    ]
    older_and_newer_events = [
        make_report(2 * n + (-1 if n % 4 else 1), f"s{n}", n % 50, status="delivered")
        for n in range(3, 900, 3)
    ]
    for rows in (initial_events, older_and_newer_events + initial_events[:500]):
        data_dir = write_inputs(tmp_path, shipment_events=rows)
        assert_results_equal(
            job(spark, data_dir, f"{tmp_path}/out"), query(data_dir, sql)
        )
    assert spark.read.load(f"{tmp_path}/out/position", "statestore").count() <= 2**13


@pytest.mark.parametrize(
    "job",
    [
        streams.hourly_status_stream,
        streams.status_board_stream,
        streams.tracking_sessions_stream,
    ],
)
def test_small_batch_cost_is_independent_of_stored_data_size(
    spark, tmp_path, monkeypatch, job
):
    initial_events = [make_report(2 * n, f"s{n}", n) for n in range(2_000)]
    job(
        spark, write_inputs(tmp_path, shipment_events=initial_events), f"{tmp_path}/out"
    )

    original_read = AppendTable.read
    original_stop = StreamingQuery.stop
    rows_read = [0]
    progress = []

    def spy_read(table, *batches):
        if not progress:
            rows_read.append(original_read(table, *batches).count())
        return original_read(table, *batches)

    def spy_stop(streaming_query):
        progress.extend(streaming_query.recentProgress)
        original_stop(streaming_query)

    monkeypatch.setattr(AppendTable, "read", spy_read)
    monkeypatch.setattr(StreamingQuery, "stop", spy_stop)
    late_event = make_report(1_001, "s7", 8, status="delivered")
    job(spark, write_inputs(tmp_path, shipment_events=[late_event]), f"{tmp_path}/out")
    assert max(rows_read) <= 1
    assert {operator.numRowsUpdated for operator in progress[0].stateOperators} == {1}


def test_deduplication_state_stores_only_ids_in_configured_partitions(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, shipment_events=[make_report(n % 50) for n in range(200)]
    )
    streams.hourly_status_stream(spark, data_dir, f"{tmp_path}/out", partitions=3)
    state_df = spark.read.load(f"{tmp_path}/out/position", "statestore", operatorId=1)
    assert [dtype for _, dtype in state_df.select("key.*", "value.*").dtypes] == [
        "bigint",
        "void",
    ]
    assert state_df.selectExpr("count(*)", "count(DISTINCT partition_id)").first() == (
        50,
        3,
    )


def test_hot_shipment_key_is_preaggregated_within_task():
    indices = np.arange(1_000)
    events = pa.table(
        {"shipment_key": ["shuttle"] * 1_000, "event_id": indices * 7 % 1_000}
    )
    assert shipment_state.latest_reports(events)["event_id"].to_pylist() == [999]
    event_times = pa.table(
        {"shipment_id": ["shuttle"] * 1_000, "time": indices, "stretch": indices // 600}
    )
    assert shipment_state.spans_of(event_times)["span"].to_pylist() == [
        [0, 599, 600],
        [600, 999, 400],
    ]


def test_state_merge_quarantines_invalid_messages(spark, tmp_path):
    missing_order_id = payload(order_id=None)
    messages = [message(0, b"{"), message(1, missing_order_id), message(2, payload())]
    data_dir = write_inputs(
        tmp_path, shipment_events=[make_report(1)], shipment_messages=messages
    )
    shipments.shipment_state_merge(spark, data_dir, f"{tmp_path}/out")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/rejected/messages")
    ) == [(0, 0, b"{", "malformed"), (0, 1, missing_order_id, "missing order_id")]


def test_stream_does_not_modify_session_config(spark, small_dir, tmp_path):
    original_conf = spark.conf.getAll
    monitor = monitors.MessageCounts(spark, f"{tmp_path}/out", f"{tmp_path}/elsewhere")
    monitor.follow(stream_table(spark, small_dir, "shipment_messages"))
    assert spark.conf.getAll == original_conf
    assert os.listdir(tmp_path / "out") == ["counts"]
    assert_results_equal(
        monitor.counts.read(), query(small_dir, streams_sql.MESSAGE_COUNTS_SQL)
    )


@pytest.mark.parametrize(
    "job", [risk_runs.scenario_results_upsert, shipments.shipment_state_merge]
)
def test_upsert_is_idempotent(spark, awkward_dir, tmp_path, job):
    first_result = job(spark, awkward_dir, str(tmp_path)).drop("action").toArrow()
    assert_results_equal(
        job(spark, awkward_dir, str(tmp_path)).drop("action"), first_result
    )
