"""DuckDB reference queries for the expected final tables of the jobs in `streams`."""

from tailwake.plans.common_sql import (
    CURRENT_REPORTS_CTE,
    DECODED_MESSAGES_CTE,
    HOUSE_VALUATION_CTE,
    IS_COMPLETE,
    SCANS_CTE,
    compound_return,
    hours_between,
    normalized_status,
    slug,
)
from tailwake.plans.graphs_sql import DOC_NAME, select_triples

PUBLISHED_HOLDINGS_SQL = "SELECT 'holdings' AS topic, * FROM holdings"

ARCHIVED_MESSAGES_SQL = "SELECT * FROM shipment_messages"

RECONCILIATION_SQL = f"""
SELECT carrier, count(*) AS n_published,
    count(shipment_id || status || carrier || origin || destination) AS n_logged,
    count(*) FILTER (complete) AS n_graphed, count(*) FILTER (NOT complete) AS n_rejected,
    count(DISTINCT {slug("shipment_id")}) FILTER (complete) AS n_documents
FROM (SELECT *, {IS_COMPLETE} AS complete FROM shipment_events) GROUP BY carrier
"""

CURRENT_TRIPLES_SQL = (
    f"WITH {DECODED_MESSAGES_CTE} {select_triples('last_messages', DOC_NAME)}"
)

MESSAGE_COUNTS_SQL = """
SELECT topic, partition_id, count(*) AS n_messages, min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset, last_offset - first_offset + 1 - n_messages AS n_skipped,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS n_bytes
FROM shipment_messages GROUP BY topic, partition_id
"""

STATUS_BOARD_SQL = f"""
WITH {CURRENT_REPORTS_CTE}
SELECT {slug("carrier")} AS carrier_key, {normalized_status()} AS status, count(*) AS n_shipments
FROM current_reports GROUP BY 1, 2
"""

HOURLY_STATUS_SQL = f"""
SELECT date_trunc('hour', make_timestamp(epoch_us(event_ts))) AT TIME ZONE 'UTC' AS hour_start,
    {normalized_status()} AS status, count(*) AS n_reports,
    coalesce(sum(weight_kg) FILTER (weight_kg > 0), 0) AS total_weight_kg
FROM (SELECT DISTINCT * FROM shipment_events WHERE event_ts IS NOT NULL) GROUP BY 1, 2
"""

PICKUP_DELIVERY_SQL = f"""
WITH {DECODED_MESSAGES_CTE}, {SCANS_CTE}
SELECT *, {hours_between("picked_up_at", "confirmed_at")} AS elapsed_hours
FROM (
    SELECT shipment_id, min(event_ts) AS picked_up_at
    FROM scans WHERE lower(status) = 'picked_up' GROUP BY shipment_id)
JOIN (
    SELECT shipment_id, min(broker_ts) AS confirmed_at
    FROM valid_messages WHERE lower(status) = 'delivered' GROUP BY shipment_id) USING (shipment_id)
"""

TRACKING_SESSIONS_SQL = f"""
WITH {SCANS_CTE}, gaps AS (
    SELECT *, {hours_between("lag(event_ts) OVER in_order", "event_ts")} > 24 AS after_gap
    FROM scans WINDOW in_order AS (PARTITION BY shipment_id ORDER BY event_ts, event_id)
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY shipment_id ORDER BY event_ts) AS spell
    FROM gaps
)
SELECT shipment_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS n_reports
FROM numbered GROUP BY shipment_id, spell
"""

RUNNING_RISK_SQL = f"""
WITH {HOUSE_VALUATION_CTE}
SELECT scenario_id, count(*) AS n_steps, max(time_step) AS last_step,
    {compound_return("d")} AS cumulative_return, min(d) AS worst_day,
    sum(tail_event_pnl) AS total_tail_pnl
FROM daily GROUP BY scenario_id
"""
