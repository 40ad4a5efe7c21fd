"""DuckDB SQL fragments shared by the reference queries.

The queries implement the definitions by brute force and share no optimizations with the Spark jobs.
"""


def slug(expr: str) -> str:
    return f"trim(regexp_replace({expr}, '[^A-Za-z0-9]+', '_', 'g'), '_')"


def normalized_status(column: str = "status") -> str:
    return f"""CASE
        WHEN lower({column}) = 'delivered' THEN 'Delivered'
        WHEN lower({column}) IN ('picked_up', 'in_transit', 'out_for_delivery', 'shipped')
            THEN 'Shipped'
        ELSE 'Booked' END"""


def compound_return(column: str) -> str:
    return f"(product(1 + {column}) FILTER ({column} > -1) - 1)"


def volatility(column: str) -> str:
    return f"if(count({column}) > 1 AND min({column}) = max({column}), 0, stddev_samp({column}))"


def annualized_metrics(column: str) -> str:
    return f"""avg({column}) * 252 AS annualized_return,
    {volatility(column)} * sqrt(252) AS annualized_vol,
    if({volatility(column)} > 0, avg({column}) * sqrt(252) / {volatility(column)}, 0) AS sharpe_ratio"""


def percentile(column: str, level: int | str) -> str:
    """Build SQL for the ``ceil(level * n / 100)``-th smallest of n non-null values (nearest rank)."""
    sorted_values = f"list({column} ORDER BY {column}) FILTER ({column} IS NOT NULL)"
    return f"({sorted_values})[(count({column}) * {level} + 99) // 100]"


def hours_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 3600e6)"


def iso_utc(timestamp: str) -> str:
    return (
        f"strftime(make_timestamp(epoch_us({timestamp})), '%Y-%m-%dT%H:%M:%S.%f+00:00')"
    )


HAS_FACTORS = (
    "market_shock + vol_shock + credit_spread_shock + momentum_factor IS NOT NULL"
)

COMPONENTS = """annual_return / 252 AS drift,
        beta * market_shock AS systematic,
        if(sector_idx = sector_shock_idx, vol_shock * abs(annual_volatility), 0) AS sector_hit,
        credit_spread_shock * credit_rating_score / 10 AS credit_component,
        momentum_factor * beta / 2 AS momentum_component,
        drift + systematic + sector_hit + credit_component + momentum_component AS r"""

VALID_INSTRUMENTS_CTE = """sector_numbers AS (
    SELECT sector, (row_number() OVER (ORDER BY sector) - 1)::INTEGER AS sector_idx
    FROM (SELECT DISTINCT sector FROM instruments WHERE sector IS NOT NULL)
), usable_instruments AS (
    SELECT * FROM instruments LEFT JOIN sector_numbers USING (sector)
    WHERE annual_return + annual_volatility + beta + credit_rating_score IS NOT NULL
)"""

HOUSE_VALUATION_CTE = f"""{VALID_INSTRUMENTS_CTE}, positions AS (
    SELECT * REPLACE (weight / sum(weight) OVER () AS weight)
    FROM usable_instruments WHERE weight IS NOT NULL
    QUALIFY sum(usable_instruments.weight) OVER () <> 0
), steps AS (
    SELECT DISTINCT * FROM shocks WHERE {HAS_FACTORS}
), cells AS NOT MATERIALIZED (
    SELECT *, {COMPONENTS} FROM steps, positions
), daily AS (
    SELECT scenario_id, time_step, sum(weight * r) AS d, avg(r) AS avg_instrument_return,
        stddev_samp(r) AS cross_section_vol,
        sum(if(abs(market_shock) > 0.04, weight * r, 0)) AS tail_event_pnl,
        count(*) AS n_instruments
    FROM cells GROUP BY scenario_id, time_step
), results AS (
    SELECT scenario_id, avg(d) AS avg_daily_return, {volatility("d")} AS daily_vol,
        min(d) AS worst_day, max(d) AS best_day, sum(tail_event_pnl) AS total_tail_pnl,
        avg(cross_section_vol) AS avg_cross_section_vol, {compound_return("d")} AS cumulative_return,
        {annualized_metrics("d")}
    FROM daily GROUP BY scenario_id
)"""

CURRENT_REPORTS_CTE = f"""keyed_reports AS (
    SELECT DISTINCT {slug("shipment_id")} AS shipment_key, *
    FROM shipment_events WHERE shipment_id IS NOT NULL
), current_reports AS (
    SELECT * FROM keyed_reports
    QUALIFY row_number() OVER (PARTITION BY shipment_key ORDER BY event_id DESC) = 1
)"""

SCANS_CTE = """scans AS (
    SELECT DISTINCT * FROM shipment_events WHERE shipment_id IS NOT NULL AND event_ts IS NOT NULL
)"""

IS_COMPLETE = """shipment_id IS NOT NULL AND order_id IS NOT NULL AND carrier IS NOT NULL
        AND origin IS NOT NULL AND destination IS NOT NULL AND weight_kg IS NOT NULL
        AND estimated_delivery IS NOT NULL"""


def _json_string_field(name: str) -> str:
    json_args = f"body, '$.{name}'"
    return f"if(json_type({json_args}) = 'VARCHAR', json_extract_string({json_args}), NULL)"


DECODED_MESSAGES_CTE = f"""bodies AS (
    SELECT *,
        if(json_valid(payload) AND regexp_matches(payload, '^[[:space:]]*[{{]'), payload, NULL)
            AS body
    FROM (SELECT *, try(decode(msg_value)) AS payload FROM shipment_messages)
), members AS (
    SELECT partition_id, msg_offset, broker_ts, body,
        {_json_string_field("shipment_id")} AS shipment_id,
        {_json_string_field("order_id")} AS order_id,
        {_json_string_field("carrier")} AS carrier,
        {_json_string_field("status")} AS status,
        {_json_string_field("origin")} AS origin,
        {_json_string_field("destination")} AS destination,
        if(json_type(body, '$.weight_kg') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
            try_cast(json_extract_string(body, '$.weight_kg') AS DOUBLE), NULL) AS weight_kg,
        {_json_string_field("estimated_delivery")} AS estimated_delivery,
        {_json_string_field("timestamp")} AS timestamp_text
    FROM bodies
), decoded AS (
    SELECT * EXCLUDE (body),
        CASE WHEN body IS NULL THEN 'malformed'
            WHEN NOT ({IS_COMPLETE}) THEN 'incomplete' END AS error
    FROM members
), valid_messages AS (
    SELECT *, {slug("shipment_id")} AS shipment_key FROM decoded WHERE error IS NULL
), last_messages AS (
    SELECT * FROM valid_messages
    QUALIFY row_number() OVER (
        PARTITION BY shipment_key ORDER BY msg_offset DESC, partition_id DESC) = 1
)"""
