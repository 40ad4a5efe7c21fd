"""Compare job results with reference SQL, for every job that can be expressed in SQL."""

import pytest

from tailwake.cli import JOBS
from tailwake.plans import (
    graphs,
    shipments,
    shipments_sql,
    streams,
    streams_sql,
)
from tailwake.sources import schemas
from tests import awkward
from tests.support import assert_results_equal, query, write_inputs

STREAM_JOBS = {
    streams.read_messages: streams_sql.ARCHIVED_MESSAGES_SQL,
    streams.shipment_log_stream: shipments_sql.SHIPMENT_LOG_SQL,
    streams.shipment_end_to_end: streams_sql.RECONCILIATION_SQL,
    streams.stream_graph: streams_sql.CURRENT_TRIPLES_SQL,
    streams.message_counts: streams_sql.MESSAGE_COUNTS_SQL,
    streams.status_board_stream: streams_sql.STATUS_BOARD_SQL,
    streams.hourly_status_stream: streams_sql.HOURLY_STATUS_SQL,
    streams.pickup_delivery_stream: streams_sql.PICKUP_DELIVERY_SQL,
    streams.tracking_sessions_stream: streams_sql.TRACKING_SESSIONS_SQL,
    streams.running_risk_stream: streams_sql.RUNNING_RISK_SQL,
}


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_stream_job_recovers_from_crash_between_batches(spark, tmp_path, job):
    tables = awkward.tables()
    stream_tables = {
        name: tables[name]
        for name in ("shocks", "shipment_events", "shipment_messages")
    }
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    write_inputs(data_dir, instruments=tables["instruments"])

    write_inputs(data_dir, **{name: rows[::2] for name, rows in stream_tables.items()})
    job(spark, str(data_dir), str(output_dir))
    # Delete the commit log to simulate a crash between the output write and the checkpoint commit.
    commits = list(output_dir.glob("**/commits/*"))
    assert commits
    for commit in commits:
        commit.unlink()

    write_inputs(data_dir, **{name: rows[1::2] for name, rows in stream_tables.items()})
    expected = query(str(data_dir), STREAM_JOBS[job])
    assert expected.num_rows > 0
    assert_results_equal(job(spark, str(data_dir), str(output_dir)), expected)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(schemas.TABLE_SCHEMAS, [])
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(spark, empty_dir, name):
    rows = JOBS[name](spark, empty_dir).collect()
    if name == "portfolio_risk_report":
        assert [row.value for row in rows] == [0.0] * 3 + [None] * 29
    else:
        assert rows == []
