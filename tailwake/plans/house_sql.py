"""DuckDB reference queries that compute the expected results of the jobs in `house`."""

from tailwake.plans.common_sql import HOUSE_VALUATION_CTE, compound_return, percentile

PORTFOLIO_DAILY_SQL = f"""
WITH {HOUSE_VALUATION_CTE}
SELECT * RENAME (d AS portfolio_daily_return) FROM daily
"""

TAIL_PNL_SQL = f"""
WITH {HOUSE_VALUATION_CTE}
SELECT scenario_id, asset_class,
    count(DISTINCT time_step) FILTER (abs(market_shock) > 0.04) AS n_tail_steps,
    sum(if(abs(market_shock) > 0.04, weight * r, 0)) AS tail_pnl,
    sum(if(market_shock < -0.04, weight * r, 0)) AS down_pnl
FROM cells GROUP BY scenario_id, asset_class
"""

RETURN_ATTRIBUTION_SQL = f"""
WITH {HOUSE_VALUATION_CTE}
SELECT scenario_id, count(DISTINCT time_step) AS n_steps, sum(weight * drift) AS drift,
    sum(weight * systematic) AS systematic, sum(weight * sector_hit) AS sector_hit,
    sum(weight * credit_component) AS credit_component,
    sum(weight * momentum_component) AS momentum_component, sum(weight * r) AS total_return
FROM cells GROUP BY scenario_id
"""

SHORTFALL_CONTRIBUTIONS_SQL = f"""
WITH {HOUSE_VALUATION_CTE}, tail AS (
    SELECT scenario_id, time_step FROM daily
    QUALIFY rank() OVER (ORDER BY d) <= (count(*) OVER () + 99) // 100
)
SELECT instrument_id, weight, avg(weight * r) AS contribution,
    contribution / nullif(sum(contribution) OVER (), 0) AS share
FROM cells JOIN tail USING (scenario_id, time_step)
GROUP BY instrument_id, weight
"""

SECTOR_WHAT_IF_SQL = f"""
WITH {HOUSE_VALUATION_CTE}, sales AS (
    SELECT sector AS sold FROM positions UNION SELECT NULL
), remaining AS (
    SELECT sold, sector, sum(sum(weight)) OVER (PARTITION BY sold) AS total, count(*) AS n
    FROM sales JOIN positions ON sold IS NULL OR sector IS DISTINCT FROM sold
    GROUP BY sold, sector
), by_sector AS (
    SELECT scenario_id, time_step, sector, sum(weight * r) AS earned FROM cells GROUP BY ALL
), sale_daily AS (
    SELECT sold, scenario_id, time_step, sum(earned / total) AS d
    FROM by_sector JOIN remaining ON by_sector.sector IS NOT DISTINCT FROM remaining.sector
    WHERE abs(total) > 1e-12 GROUP BY ALL
), sale_returns AS (
    SELECT sold, {compound_return("d")} AS r FROM sale_daily GROUP BY sold, scenario_id
), sale_risk AS (
    SELECT sold, max(r) AS var_95, avg(r) AS es_95
    FROM (
        SELECT * FROM sale_returns WHERE r IS NOT NULL
        QUALIFY rank() OVER (PARTITION BY sold ORDER BY r)
            <= (count(*) OVER (PARTITION BY sold) + 19) // 20)
    GROUP BY sold
)
SELECT sold AS sector,
    (SELECT coalesce(sum(n), 0) FROM remaining WHERE remaining.sold = sales.sold)::BIGINT
        AS n_instruments,
    var_95, es_95,
    var_95 - (SELECT var_95 FROM sale_risk WHERE sold IS NULL) AS var_change,
    es_95 - (SELECT es_95 FROM sale_risk WHERE sold IS NULL) AS es_change
FROM sales LEFT JOIN sale_risk USING (sold) WHERE sold IS NOT NULL
"""

RISK_BY_SCENARIO_SET_SQL = f"""
WITH {HOUSE_VALUATION_CTE}, ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY scenario_set ORDER BY cumulative_return NULLS LAST)
            <= (count(cumulative_return) OVER (PARTITION BY scenario_set) + 19) // 20 AS in_tail
    FROM results LEFT JOIN scenarios USING (scenario_id)
)
SELECT scenario_set, count(*) AS n_scenarios, avg(cumulative_return) AS mean_return,
    avg(sharpe_ratio) AS mean_sharpe_ratio, avg(total_tail_pnl) AS mean_tail_pnl,
    {percentile("cumulative_return", 5)} AS var_95,
    avg(cumulative_return) FILTER (in_tail) AS es_95,
    count(*) FILTER (cumulative_return < 0) / count(*) AS p_loss
FROM ranked GROUP BY scenario_set
"""
