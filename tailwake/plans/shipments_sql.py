"""DuckDB reference queries for the expected results of the jobs in `shipments`."""

from tailwake.plans.common_sql import (
    CURRENT_REPORTS_CTE,
    DECODED_MESSAGES_CTE,
    IS_COMPLETE,
    SCANS_CTE,
    hours_between,
    normalized_status,
    percentile,
    slug,
)

DECODED_MESSAGES_SQL = f"WITH {DECODED_MESSAGES_CTE} SELECT * FROM decoded"

SHIPMENT_LOG_SQL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT partition_id, msg_offset, shipment_id, status, carrier, origin, destination,
    '[offset ' || msg_offset || '] shipment=' || shipment_id || '  status=' || status
        || '  carrier=' || carrier || '  ' || origin || ' → ' || destination AS line
FROM decoded WHERE line IS NOT NULL
"""

NORMALIZED_STATUS_SQL = f"""
SELECT event_id, shipment_id, status AS raw_status, {normalized_status("e.status")} AS status,
    coalesce(lower(e.status) IN ('label_created', 'returned', 'booked', 'picked_up', 'in_transit',
        'out_for_delivery', 'shipped', 'delivered'), false) AS is_mapped
FROM shipment_events e
"""

LATEST_REPORTS_SQL = f"""
WITH {CURRENT_REPORTS_CTE}
SELECT * FROM current_reports
JOIN (SELECT shipment_key, count(*) AS n_reports FROM keyed_reports GROUP BY ALL)
    USING (shipment_key)
"""

MERGED_STATE_SQL = f"""
WITH {CURRENT_REPORTS_CTE}, {DECODED_MESSAGES_CTE}
SELECT shipment_key, shipment_id, order_id, carrier, {normalized_status()} AS status, origin,
    destination, weight_kg, 'kept' AS action
FROM current_reports ANTI JOIN last_messages USING (shipment_key)
UNION ALL
SELECT shipment_key, shipment_id, order_id, carrier, {normalized_status()}, origin, destination,
    weight_kg, if(shipment_key IN (SELECT shipment_key FROM current_reports), 'updated', 'inserted')
FROM last_messages
"""

STALE_OVERWRITES_SQL = f"""
WITH {CURRENT_REPORTS_CTE}, newest AS (
    SELECT * FROM keyed_reports WHERE event_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shipment_key ORDER BY event_ts DESC, event_id DESC) = 1
)
SELECT shipment_key, c.event_id AS current_event_id,
    {normalized_status("c.status")} AS current_status, n.event_id AS newest_event_id,
    {normalized_status("n.status")} AS newest_status,
    (epoch_us(n.event_ts) - epoch_us(c.event_ts)) / 1e6 AS behind_seconds
FROM current_reports c JOIN newest n USING (shipment_key) WHERE c.event_ts < n.event_ts
"""

LANE_VOLUMES_SQL = f"""
WITH {CURRENT_REPORTS_CTE}
SELECT {slug("origin")} AS origin_key, {slug("destination")} AS destination_key,
    count(*) AS n_shipments, count(*) FILTER (lower(status) = 'delivered') AS n_delivered,
    count(DISTINCT {slug("carrier")}) AS n_carriers,
    coalesce(sum(weight_kg) FILTER (weight_kg > 0), 0) AS total_weight_kg
FROM current_reports WHERE origin IS NOT NULL AND destination IS NOT NULL GROUP BY ALL
"""

OVERDUE_SHIPMENTS_SQL = f"""
WITH {CURRENT_REPORTS_CTE}
SELECT shipment_key, order_id, carrier, status AS raw_status, estimated_delivery,
    {hours_between("estimated_delivery", "latest_scan")} AS overdue_hours
FROM (SELECT *, (SELECT max(event_ts) FROM shipment_events) AS latest_scan FROM current_reports)
WHERE estimated_delivery < latest_scan AND shipment_key NOT IN (
    SELECT shipment_key FROM keyed_reports WHERE lower(status) IN ('delivered', 'returned'))
"""

ORDER_FULFILMENT_SQL = f"""
WITH {CURRENT_REPORTS_CTE}
SELECT {slug("order_id")} AS order_key, count(*) AS n_shipments,
    count(*) FILTER (state = 'Booked') AS n_booked,
    count(*) FILTER (state = 'Shipped') AS n_shipped,
    count(*) FILTER (state = 'Delivered') AS n_delivered,
    if(min(state) = max(state), min(state), 'Shipped') AS order_status
FROM (SELECT order_id, {normalized_status()} AS state FROM current_reports)
WHERE order_id IS NOT NULL GROUP BY order_key
"""

STATUS_TRANSITIONS_SQL = f"""
WITH {SCANS_CTE}, moves AS (
    SELECT shipment_id, lag({normalized_status()}) OVER in_order AS from_status,
        {normalized_status()} AS to_status,
        {hours_between("lag(event_ts) OVER in_order", "event_ts")} AS elapsed
    FROM scans WINDOW in_order AS (PARTITION BY shipment_id ORDER BY event_ts, event_id)
)
SELECT from_status, to_status, count(*) AS n_transitions,
    count(DISTINCT shipment_id) AS n_shipments, avg(elapsed) AS mean_hours,
    max(elapsed) AS max_hours
FROM moves WHERE from_status IS NOT NULL GROUP BY ALL
"""

DELIVERY_PERFORMANCE_SQL = f"""
WITH {SCANS_CTE}, journeys AS (
    SELECT *, min(event_ts) FILTER (lower(status) = 'delivered')
        OVER (PARTITION BY shipment_id) AS delivered_at
    FROM scans
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY event_ts, event_id) = 1
)
SELECT {slug("carrier")} AS carrier_key,
    date_trunc('week', make_timestamp(epoch_us(delivered_at)))::DATE AS week_start,
    count(*) AS n_delivered, count(*) FILTER (delivered_at <= estimated_delivery) AS n_on_time,
    n_on_time / n_delivered AS on_time_share,
    {percentile("elapsed", 50)} AS median_hours, {percentile("elapsed", 95)} AS p95_hours
FROM (SELECT *, {hours_between("event_ts", "delivered_at")} AS elapsed FROM journeys)
WHERE delivered_at IS NOT NULL AND carrier IS NOT NULL AND estimated_delivery IS NOT NULL
GROUP BY carrier_key, week_start
"""

ORDER_COMPONENTS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT {slug("shipment_id")} AS shipment_key, {slug("order_id")} AS order_key
    FROM shipment_events WHERE shipment_key <> '' AND order_key <> ''
), neighbours AS (
    SELECT DISTINCT a.order_key AS reached, b.order_key AS neighbour
    FROM links a JOIN links b USING (shipment_key)
), reach AS (
    SELECT order_key, order_key AS reached FROM links
    UNION SELECT order_key, neighbour FROM reach JOIN neighbours USING (reached)
), members AS (
    SELECT order_key, min(reached) AS component_key FROM reach GROUP BY order_key
)
SELECT order_key, component_key, n_orders, n_shipments FROM members JOIN (
    SELECT component_key, count(DISTINCT order_key) AS n_orders,
        count(DISTINCT shipment_key) AS n_shipments
    FROM members JOIN links USING (order_key) GROUP BY component_key) USING (component_key)
"""

STATE_HISTORY_SQL = f"""
WITH standing AS (
    SELECT {slug("shipment_id")} AS shipment_key, event_ts,
        struct_pack(status := {normalized_status()}, order_id, carrier, origin, destination,
            weight_kg, estimated_delivery) AS state
    FROM shipment_events WHERE {IS_COMPLETE} AND event_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shipment_key, event_ts ORDER BY event_id DESC) = 1
), marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY shipment_key ORDER BY event_ts)
        AS changed
    FROM standing
), numbered AS (
    SELECT *,
        count(*) FILTER (changed) OVER (PARTITION BY shipment_key ORDER BY event_ts) AS version
    FROM marked
), runs AS (
    SELECT shipment_key, version, min(event_ts) AS valid_from, arg_min(state, event_ts) AS state,
        count(*) AS n_reports
    FROM numbered GROUP BY shipment_key, version
)
SELECT shipment_key, version, valid_from,
    lead(valid_from) OVER (PARTITION BY shipment_key ORDER BY version) AS valid_to,
    state.*, n_reports
FROM runs
"""
