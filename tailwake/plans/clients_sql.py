"""DuckDB reference queries that compute the expected results of the jobs in `clients`."""

from tailwake.plans.common_sql import (
    COMPONENTS,
    HAS_FACTORS,
    VALID_INSTRUMENTS_CTE,
    annualized_metrics,
    compound_return,
)

_LOTS_CTE = f"""{VALID_INSTRUMENTS_CTE}, lots AS (
    SELECT holding_id, portfolio_id, i.* EXCLUDE (weight),
        h.weight / sum(h.weight) OVER (PARTITION BY portfolio_id) AS w
    FROM holdings h JOIN usable_instruments i USING (instrument_id)
    WHERE h.weight IS NOT NULL
    QUALIFY abs(sum(h.weight) OVER (PARTITION BY portfolio_id)) > 1e-12
), stress_cells AS (
    SELECT *, {COMPONENTS} FROM lots, stress_shocks WHERE {HAS_FACTORS}
), replayed AS (
    SELECT portfolio_id, trade_date, sum(w * r) AS daily_return
    FROM (SELECT *, {COMPONENTS} FROM lots, market_history WHERE {HAS_FACTORS})
    GROUP BY portfolio_id, trade_date
)"""

_BOOKED_DAYS_CTE = """days AS (
    SELECT portfolio_id, trade_date, daily_return AS r FROM booked_returns
    QUALIFY row_number() OVER (PARTITION BY portfolio_id, trade_date ORDER BY booking_id DESC) = 1
        AND daily_return IS NOT NULL
)"""


def _round_half_even(expr: str, decimals: int) -> str:
    scaled = f"({expr})::VARCHAR::DECIMAL(30, 20) * {10**decimals}"
    rounded = f"if(abs({scaled} % 1) = 0.5, 2 * round({scaled} * 0.5), round({scaled}))"
    return f"{rounded}::DOUBLE / {10**decimals}"


POSITIONS_SQL = f"""
SELECT holding_id, portfolio_id, instrument_id, printf('INST-%06d', instrument_id) AS ticker,
    sector, asset_class, {_round_half_even("holdings.weight", 6)} AS weight,
    {_round_half_even("annual_return", 6)} AS annual_return,
    {_round_half_even("abs(annual_volatility)", 6)} AS annual_volatility,
    {_round_half_even("if(dividend_yield < 0, 0, dividend_yield)", 6)} AS dividend_yield,
    {_round_half_even("beta", 4)} AS beta, credit_rating_score
FROM holdings JOIN instruments USING (instrument_id)
"""

NORMALIZED_WEIGHTS_SQL = """
SELECT * EXCLUDE (total), if(abs(total) > 1e-12, raw_weight / total, NULL) AS weight
FROM (
    SELECT portfolio_id, instrument_id, count(*) AS n_lots, sum(weight) AS raw_weight,
        sum(raw_weight) OVER (PARTITION BY portfolio_id) AS total
    FROM holdings WHERE instrument_id IS NOT NULL AND weight IS NOT NULL
    GROUP BY portfolio_id, instrument_id)
"""

SECTOR_INDEX_SQL = f"""
WITH {VALID_INSTRUMENTS_CTE}
SELECT holding_id, instrument_id, sector, sector_idx
FROM holdings LEFT JOIN instruments USING (instrument_id) LEFT JOIN sector_numbers USING (sector)
"""

FACTOR_RETURNS_SQL = f"""
WITH {_LOTS_CTE}
SELECT stress_name, time_step, holding_id, portfolio_id, drift, systematic, sector_hit,
    credit_component, momentum_component, r AS daily_return, w * r AS weighted_return
FROM stress_cells
"""

REPLAYED_RETURNS_SQL = f"WITH {_LOTS_CTE} SELECT * FROM replayed"

STRESS_TEST_SQL = f"""
WITH {_LOTS_CTE}
SELECT portfolio_id, stress_name, count(*) AS n_steps, min(d) AS worst_day,
    if(min(d) <= -1, -1, product(1 + d) - 1) AS cumulative_return
FROM (SELECT portfolio_id, stress_name, time_step, sum(w * r) AS d FROM stress_cells GROUP BY ALL)
GROUP BY portfolio_id, stress_name
"""

HISTORICAL_VAR_SQL = f"""
WITH {_LOTS_CTE}, ranked AS (
    SELECT portfolio_id, daily_return AS d, count(*) OVER (PARTITION BY portfolio_id) AS n_days,
        rank() OVER (PARTITION BY portfolio_id ORDER BY daily_return) AS position
    FROM replayed
)
SELECT portfolio_id, n_days,
    max(d) FILTER (position <= (n_days + 19) // 20) AS var_95,
    avg(d) FILTER (position <= (n_days + 19) // 20) AS es_95,
    max(d) FILTER (position <= (n_days + 99) // 100) AS var_99,
    avg(d) FILTER (position <= (n_days + 99) // 100) AS es_99
FROM ranked GROUP BY portfolio_id, n_days
"""

EXPOSURE_ROLLUP_SQL = f"""
WITH {_LOTS_CTE}
SELECT portfolio_id, grouping(sector) = 1 AS is_total, sector, count(*) AS n_lots,
    sum(w) AS net_weight, sum(abs(w)) AS gross_weight, sum(w * annual_return) AS expected_return,
    sum(w * beta) AS market_exposure, sum(w * credit_rating_score / 10) AS credit_exposure,
    sum(w * abs(annual_volatility)) AS vol_exposure
FROM lots GROUP BY portfolio_id, ROLLUP (sector)
"""

ANNUAL_PERFORMANCE_SQL = f"""
WITH {_BOOKED_DAYS_CTE}
SELECT portfolio_id, year(trade_date)::INTEGER AS trade_year, count(*) AS n_days,
    {compound_return("r")} AS cumulative_return, {annualized_metrics("r")}
FROM days GROUP BY portfolio_id, trade_year
"""

MAX_DRAWDOWN_SQL = f"""
WITH {_BOOKED_DAYS_CTE}, wealth AS (
    SELECT *, product(1 + r) OVER (
        PARTITION BY portfolio_id ORDER BY trade_date ROWS UNBOUNDED PRECEDING) AS level
    FROM days WHERE r > -1
), drawdowns AS (
    SELECT *, level / greatest(1, max(level) OVER (
        PARTITION BY portfolio_id ORDER BY trade_date ROWS UNBOUNDED PRECEDING)) - 1 AS drawdown
    FROM wealth
)
SELECT portfolio_id, count(*) AS n_days, min(drawdown) AS max_drawdown,
    min(trade_date) FILTER (deepest < -1e-12 AND drawdown <= deepest + 1e-12) AS trough_date,
    arg_max(drawdown, trade_date) AS final_drawdown
FROM (SELECT *, min(drawdown) OVER (PARTITION BY portfolio_id) AS deepest FROM drawdowns)
GROUP BY portfolio_id
"""

VAR_BACKTEST_SQL = f"""
WITH {_BOOKED_DAYS_CTE}, tested AS (
    SELECT *, list_sort(list(r) OVER earlier)[3] AS var FROM days
    WINDOW earlier AS (
        PARTITION BY portfolio_id ORDER BY trade_date ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 252
)
SELECT portfolio_id, count(*) AS n_tested, count(*) FILTER (r < var) AS n_breaches,
    n_breaches / n_tested AS breach_rate, avg(var) AS mean_var,
    max(trade_date) FILTER (r < var) AS last_breach_date
FROM tested GROUP BY portfolio_id
"""

EXPLAINED_RETURNS_SQL = f"""
WITH {_LOTS_CTE}, standing AS (
    SELECT portfolio_id, trade_date, daily_return AS booked FROM booked_returns
    QUALIFY booking_id = max(booking_id) OVER (PARTITION BY portfolio_id, trade_date)
        AND daily_return IS NOT NULL
), gaps AS (
    SELECT portfolio_id, trade_date, booked - daily_return AS gap,
        if(gap IS NULL, NULL, booked) AS matched,
        max(abs(gap)) OVER (PARTITION BY portfolio_id) AS widest
    FROM standing LEFT JOIN replayed USING (portfolio_id, trade_date)
)
SELECT portfolio_id, count(*) AS n_booked, count(gap) AS n_matched, avg(gap) AS mean_gap,
    stddev_samp(gap) * sqrt(252) AS tracking_error,
    if(min(matched) < max(matched), 1 - var_samp(gap) / var_samp(matched), NULL) AS explained_share,
    max(widest) AS max_abs_gap, min(trade_date) FILTER (abs(gap) >= widest - 1e-12) AS max_gap_date
FROM gaps GROUP BY portfolio_id
"""
