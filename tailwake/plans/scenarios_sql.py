"""DuckDB reference queries for the expected results of the jobs in `scenarios`."""

SHOCK_COVERAGE_SQL = """
SELECT scenario_id, time_step, scenario_set, delivered IS NOT NULL AS has_shock
FROM (SELECT *, unnest(range(252)) AS time_step FROM scenarios)
LEFT JOIN (SELECT DISTINCT scenario_id, time_step, true AS delivered FROM shocks)
    USING (scenario_id, time_step)
"""

TAIL_EVENTS_SQL = """
SELECT scenario_id, time_step, market_shock,
    coalesce(abs(market_shock) > 0.04, false) AS tail_event_flag
FROM shocks
"""

SHOCK_AUDIT_SQL = """
WITH counts AS (
    SELECT scenario_id, bool_or(listed IS NOT NULL) AS in_catalogue, count(time_step) AS n_rows,
        count(DISTINCT time_step) AS n_steps, n_rows - n_steps AS n_repeats,
        252 - count(DISTINCT time_step) FILTER (time_step <= 251) AS n_missing,
        count(DISTINCT time_step) FILTER (time_step > 251) AS n_extra,
        count(DISTINCT time_step) FILTER (market_shock + rate_shock + vol_shock + sector_shock_idx
            + credit_spread_shock + momentum_factor IS NULL) AS n_incomplete,
        count(DISTINCT time_step) FILTER (sector_shock_idx NOT BETWEEN 0 AND 9) AS n_bad_sector
    FROM shocks FULL JOIN (SELECT scenario_id, true AS listed FROM scenarios) USING (scenario_id)
    GROUP BY scenario_id
)
SELECT *,
    in_catalogue AND greatest(n_repeats, n_missing, n_extra, n_incomplete, n_bad_sector) = 0
        AS is_clean
FROM counts
"""

FACTOR_CORRELATIONS_SQL = """
WITH moves AS (
    SELECT scenario_set, scenario_id, time_step, factor, move
    FROM (SELECT DISTINCT * FROM shocks LEFT JOIN scenarios USING (scenario_id))
    UNPIVOT INCLUDE NULLS (move FOR factor IN (
        credit_spread_shock, market_shock, momentum_factor, rate_shock, vol_shock))
)
SELECT a.scenario_set, a.factor AS factor_a, b.factor AS factor_b,
    count(a.move + b.move) AS n_rows, covar_samp(a.move, b.move) AS covariance,
    nullif(corr(a.move, b.move), 'NaN'::DOUBLE) AS correlation
FROM moves a JOIN moves b USING (scenario_id, time_step)
WHERE a.factor < b.factor
GROUP BY ALL
"""
