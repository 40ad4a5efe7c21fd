"""Streaming aggregations that update metrics incrementally.

Late rows are never dropped, and the final tables are unaffected by arrival order, batching or
duplicates. State lives in Spark's state store, and a micro-batch reads only the keys it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwake.functions.returns import compound_return
from tailwake.functions.status import normalized_status, is_status_in
from tailwake.functions.text import slug
from tailwake.functions.times import hours_between, utc_hour
from tailwake.operators.risk import model
from tailwake.operators.risk.portfolio import Portfolio
from tailwake.operators.shipments import messages
from tailwake.operators.shipments.journeys import scans
from tailwake.operators.shipments.reports import with_shipment_key
from tailwake.sources.stores import AppendTable, KeyedTable
from tailwake.streaming.repeats import deduplicate_stream
from tailwake.streaming.runner import BatchWriter, StreamJob, computed
from tailwake.streaming.shipment_state import compute_status_deltas, sessionize_reports


class MessageCounts(StreamJob):
    """Tracks message counts and offsets per topic partition."""

    @property
    def counts(self) -> KeyedTable:
        schema = (
            "topic string, partition_id bigint, n_messages bigint, first_offset bigint, "
            "last_offset bigint, n_skipped bigint, n_bytes bigint"
        )
        return self._keyed_table("counts", schema, ["topic", "partition_id"])

    def follow(self, envelopes: DataFrame) -> None:
        self._run(
            messages.compute_partition_stats(envelopes),
            _make_upsert_writer(self.counts),
        )


class HourlyStatus(StreamJob):
    """Aggregates report count and weight by event hour and status. Late data updates past hours."""

    @property
    def hours(self) -> KeyedTable:
        schema = "hour_start timestamp, status string, n_reports bigint, total_weight_kg double"
        return self._keyed_table("hours", schema, ["hour_start", "status"])

    def follow(self, events: DataFrame) -> None:
        reports = events.filter("event_ts IS NOT NULL").select(
            "event_id",
            utc_hour("event_ts").alias("hour_start"),
            normalized_status().alias("status"),
            "weight_kg",
        )
        hourly_totals = (
            deduplicate_stream(reports, ["event_id"])
            .groupBy("hour_start", "status")
            .agg(
                F.expr("count(*) AS n_reports"),
                F.expr("sum(greatest(weight_kg, 0)) AS total_weight_kg"),
            )
        )
        self._run(hourly_totals, _make_upsert_writer(self.hours))


class RunningRisk(StreamJob):
    """Tracks each scenario's cumulative return as its shocks arrive."""

    @property
    def scenarios(self) -> KeyedTable:
        schema = (
            "scenario_id bigint, n_steps bigint, last_step bigint, cumulative_return double, "
            "worst_day double, total_tail_pnl double"
        )
        return self._keyed_table("scenarios", schema, ["scenario_id"])

    def follow(self, shocks: DataFrame, portfolio: Portfolio) -> None:
        daily_returns = portfolio.daily(model.filter_valid_steps(shocks)).select(
            *model.STEP_KEYS, "portfolio_daily_return", "tail_event_pnl"
        )
        scenario_metrics = (
            deduplicate_stream(daily_returns, model.STEP_KEYS)
            .groupBy("scenario_id")
            .agg(
                F.count("*").alias("n_steps"),
                F.max("time_step").alias("last_step"),
                compound_return("portfolio_daily_return").alias("cumulative_return"),
                F.min("portfolio_daily_return").alias("worst_day"),
                F.sum("tail_event_pnl").alias("total_tail_pnl"),
            )
        )
        self._run(scenario_metrics, _make_upsert_writer(self.scenarios))


class PickupDelivery(StreamJob):
    """Matches pickups in the shipper's reports with deliveries in the partners' messages.

    Uses a union and a single aggregation instead of a stream-stream join, so state is limited to
    one row per shipment regardless of how many pickups and deliveries it has.
    """

    @property
    def matches(self) -> KeyedTable:
        schema = (
            "shipment_id string, picked_up_at timestamp, confirmed_at timestamp, "
            "elapsed_hours double"
        )
        return self._keyed_table("matches", schema, ["shipment_id"])

    def follow(self, events: DataFrame, envelopes: DataFrame) -> None:
        pickups = (
            scans(events)
            .filter(is_status_in("picked_up"))
            .select("shipment_id", "event_ts")
        )
        valid = messages.filter_valid_messages(messages.decode_shipments(envelopes))
        deliveries = valid.filter(is_status_in("delivered")).select(
            "shipment_id", "broker_ts"
        )
        matched = (
            pickups.unionByName(deliveries, allowMissingColumns=True)
            .groupBy("shipment_id")
            .agg(
                F.min("event_ts").alias("picked_up_at"),
                F.min("broker_ts").alias("confirmed_at"),
            )
            .withColumn("elapsed_hours", hours_between("picked_up_at", "confirmed_at"))
            .filter("elapsed_hours IS NOT NULL")
        )
        self._run(matched, _make_upsert_writer(self.matches))


class TrackingSessions(StreamJob):
    """Sessionizes each shipment's reports. A late report may merge two sessions."""

    @property
    def shipments(self) -> KeyedTable:
        """Table with one row per shipment. The one-day session gap bounds the array size."""
        session_type = "struct<first_ts timestamp, last_ts timestamp, n_reports bigint>"
        schema = f"shipment_id string, sessions array<{session_type}>"
        return self._keyed_table("shipments", schema, ["shipment_id"])

    def sessions(self) -> DataFrame:
        """Return one row per session."""
        return self.shipments.read().select("shipment_id", F.inline("sessions"))

    def follow(self, events: DataFrame) -> None:
        reports = scans(events).select("event_id", "shipment_id", "event_ts")
        session_updates = sessionize_reports(deduplicate_stream(reports, ["event_id"]))
        self._run(session_updates, _make_upsert_writer(self.shipments))


class StatusBoard(StreamJob):
    """Counts shipments by carrier and status, based on each shipment's latest report."""

    @property
    def boards(self) -> AppendTable:
        """Table with a full snapshot of the counts after each micro-batch."""
        schema = "carrier_key string, status string, n_shipments bigint"
        return self._append_table("boards", schema)

    def follow(self, events: DataFrame) -> None:
        reports = with_shipment_key(events).withColumns(
            {"carrier_key": slug("carrier"), "status": normalized_status()}
        )
        self._run(compute_status_deltas(reports), self._store)

    def _store(self, batch: DataFrame, token: str) -> int:
        with computed(batch) as (deltas, n_rows):
            status_counts = (
                self.boards.read_newest()
                .union(deltas)
                .groupBy("carrier_key", "status")
                .agg(F.sum("n_shipments").alias("n_shipments"))
            )
            self.boards.append(status_counts.filter("n_shipments > 0"), token)
        return n_rows


def _make_upsert_writer(table: KeyedTable) -> BatchWriter:
    """Return a writer that upserts micro-batches into ``table``. Expects one row per key."""

    def upsert_batch(batch: DataFrame, token: str) -> int:
        with computed(batch) as (updates, n_rows):
            table.upsert(updates, token)
        return n_rows

    return upsert_batch
