"""Stateful operators that track shipments in Spark's state store and emit changes from reports.

Transferring a state row to Python takes over a millisecond, so shipments are hashed by key into a
fixed number of buckets with one state row each. A micro-batch accesses only the buckets of the
shipments it contains. Each task pre-aggregates its reports before the shuffle, which reduces a hot
key to a few rows per task.
"""

import json
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tailwake.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY

# Number of Arrow batches a task aggregates at a time, which bounds its memory usage.
_BATCHES_PER_CHUNK = 50
# Part of the state format: a stream cannot resume from its checkpoint if this changes.
_NUM_BUCKETS = 2**13
_STATE_SCHEMA = "shipments binary"
_DELTA_COLUMNS = pd.Index(["carrier_key", "status", "n_shipments"])
_SESSION_COLUMNS = pd.Index(["shipment_id", "spans"])
_SPANS_SCHEMA = "array<array<bigint>>"
_SESSION_STRUCT_EXPR = "(timestamp_micros(s[0]) AS first_ts, timestamp_micros(s[1]) AS last_ts, s[2] AS n_reports)"


def compute_status_deltas(reports: DataFrame) -> DataFrame:
    """Return a stream of signed ``n_shipments`` deltas by ``carrier_key`` and ``status``.

    Requires ``shipment_key``, ``event_id``, ``carrier_key`` and ``status`` columns. A shipment's
    current report is the one with the highest ``event_id``.
    """
    projected = reports.select("shipment_key", "event_id", "carrier_key", "status")
    return (
        projected.mapInArrow(
            partial(_aggregate_batches, latest_reports), projected.schema
        )
        .withColumn("bucket", _hash_bucket("shipment_key"))
        .groupBy("bucket")
        .applyInPandasWithState(
            _update_shipment_statuses,
            "carrier_key string, status string, n_shipments bigint",
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )


def sessionize_reports(
    reports: DataFrame, gap_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Return a stream of all ``sessions`` for each ``shipment_id`` with a new ``event_ts``.

    Sessions are more than ``gap_seconds`` apart, so the event-time range bounds their number.
    """
    gap = gap_seconds * MICROS_PER_SECOND
    times = reports.selectExpr("shipment_id", "unix_micros(event_ts) AS time")
    return (
        times.withColumn("stretch", F.expr(f"time - pmod(time, {gap})"))
        .mapInArrow(
            partial(_aggregate_batches, spans_of),
            "shipment_id string, span array<bigint>",
        )
        .withColumn("bucket", _hash_bucket("shipment_id"))
        .groupBy("bucket")
        .applyInPandasWithState(
            partial(_update_sessions, gap),
            "shipment_id string, spans string",
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn("spans", F.from_json("spans", _SPANS_SCHEMA))
        .selectExpr(
            "shipment_id", f"transform(spans, s -> {_SESSION_STRUCT_EXPR}) AS sessions"
        )
    )


def _hash_bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), _NUM_BUCKETS)


def _load_state(state: GroupState) -> dict[str, list]:
    """Deserialize a bucket's per-shipment state from compressed JSON."""
    return json.loads(zlib.decompress(state.get[0])) if state.exists else {}


def _save_state(state: GroupState, shipments: dict[str, list]) -> None:
    state.update((zlib.compress(json.dumps(shipments).encode(), zlib.Z_BEST_SPEED),))


def _aggregate_batches(
    fold: Callable[[pa.Table], pa.Table], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        yield from fold(pa.Table.from_batches(chunk)).to_batches()


def latest_reports(reports: pa.Table) -> pa.Table:
    """Return the row with the highest ``event_id`` for each ``shipment_key``."""
    reports = reports.sort_by("event_id")
    row_indices = pa.table(
        {"key": reports["shipment_key"], "place": np.arange(len(reports))}
    )
    latest_indices = row_indices.group_by("key", use_threads=False).aggregate(
        [("place", "max")]
    )
    return reports.take(latest_indices["place_max"])


def _update_shipment_statuses(
    _: tuple, reports: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    shipments, deltas = _load_state(state), Counter()
    rows = (row for pdf in reports for row in pdf.to_numpy().tolist())
    for shipment_key, event_id, carrier_key, status, _ in rows:
        if previous := shipments.get(shipment_key):
            if event_id <= previous[0]:
                continue
            deltas[previous[1], previous[2]] -= 1
        deltas[carrier_key, status] += 1
        shipments[shipment_key] = [event_id, carrier_key, status]
    if deltas:
        _save_state(state, shipments)
    if changes := [
        (*group, n_shipments) for group, n_shipments in deltas.items() if n_shipments
    ]:
        yield _build_pandas_df(changes, _DELTA_COLUMNS)


def spans_of(times: pa.Table) -> pa.Table:
    """Aggregate event times into one ``[first, last, count]`` span per shipment and window.

    The tumbling windows are as long as the session gap, so events in one window share a session.
    """
    aggs = [("time", name) for name in ("min", "max", "count")]
    spans = times.group_by(["shipment_id", "stretch"], use_threads=False).aggregate(
        aggs
    )
    values = np.column_stack([spans["_".join(agg)] for agg in aggs]).ravel()
    span = pa.FixedSizeListArray.from_arrays(values, len(aggs)).cast(
        pa.list_(pa.int64())
    )
    return pa.table({"shipment_id": spans["shipment_id"], "span": span})


def _update_sessions(
    gap: int, _: tuple, spans: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    sessions, updates = _load_state(state), {}
    for shipment_id, span, _ in (
        row for pdf in spans for row in pdf.to_numpy().tolist()
    ):
        updates.setdefault(shipment_id, []).append(span.tolist())
    for shipment_id, new_spans in updates.items():
        sessions[shipment_id] = _merge_spans(
            sessions.get(shipment_id, []) + new_spans, gap
        )
    _save_state(state, sessions)
    # Serialize as JSON because Spark pads this output with NaN, which array columns cannot hold.
    yield _build_pandas_df(
        [(key, json.dumps(sessions[key])) for key in updates], _SESSION_COLUMNS
    )


def _merge_spans(spans: list[list[int]], gap: int) -> list[list[int]]:
    sessions = []
    for start, end, n_reports in sorted(spans):
        if sessions and start - sessions[-1][1] <= gap:
            start, prev_end, prev_n_reports = sessions.pop()
            end = max(end, prev_end)
            n_reports = n_reports + prev_n_reports
        sessions.append([start, end, n_reports])
    return sessions


def _build_pandas_df(rows: list[tuple], columns: pd.Index) -> pd.DataFrame:
    """Build a pandas DataFrame backed by a single object-dtype block.

    This is much faster to create and concatenate than typed columns.
    """
    return pd.DataFrame(np.array(rows, object), columns=columns, dtype=object)
