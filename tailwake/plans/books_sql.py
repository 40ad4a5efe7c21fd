"""DuckDB reference queries that define the expected results of the jobs in `books`."""

from tailwake.plans.common_sql import (
    annualized_metrics,
    compound_return,
    percentile,
    volatility,
)

_PATHS_CTE = f"""steps AS (
    SELECT DISTINCT book, path_id, time_step, daily_return AS r FROM return_paths
), paths AS MATERIALIZED (
    SELECT book, path_id, count(r) AS n_steps, avg(r) AS avg_daily_return,
        {volatility("r")} AS daily_vol, min(r) AS worst_day, max(r) AS best_day,
        {annualized_metrics("r")},
        {compound_return("r")} AS cumulative_return, count(*) FILTER (r <= -1) AS n_ruin_steps
    FROM steps GROUP BY book, path_id
), paths_and_overall AS (
    SELECT * FROM paths UNION ALL SELECT * REPLACE (NULL AS book) FROM paths
)"""

COMPOUND_RETURNS_SQL = f"""
WITH {_PATHS_CTE}
SELECT book, path_id, n_steps, n_ruin_steps, cumulative_return,
    if(n_ruin_steps > 0, -1, cumulative_return) AS floored_return
FROM paths
"""

PATH_STATS_SQL = (
    f"WITH {_PATHS_CTE} SELECT * EXCLUDE (cumulative_return, n_ruin_steps) FROM paths"
)

WORST_PATHS_SQL = f"""
WITH {_PATHS_CTE}
SELECT book,
    row_number() OVER (PARTITION BY book ORDER BY cumulative_return, path_id)::INTEGER AS loss_rank,
    path_id, cumulative_return, worst_day, min(time_step) AS worst_step
FROM paths JOIN steps USING (book, path_id)
WHERE cumulative_return IS NOT NULL AND r = worst_day
GROUP BY book, path_id, cumulative_return, worst_day
QUALIFY loss_rank <= 10
"""

RETURN_DISTRIBUTION_SQL = f"""
WITH {_PATHS_CTE}
SELECT book, count(*) AS n_paths, count(cumulative_return) AS n_returns,
    avg(cumulative_return) AS mean_return, stddev_samp(cumulative_return) AS stddev_return,
    min(cumulative_return) AS min_return, max(cumulative_return) AS max_return
FROM paths_and_overall GROUP BY book
"""

PERFORMANCE_SUMMARY_SQL = f"""
WITH {_PATHS_CTE}
SELECT book, count(*) AS n_paths, avg(annualized_return) AS mean_annualized_return,
    avg(annualized_vol) AS mean_annualized_vol, avg(sharpe_ratio) AS mean_sharpe_ratio,
    avg(worst_day) AS mean_worst_day, avg(best_day) AS mean_best_day
FROM paths_and_overall GROUP BY book
"""

OUTCOME_PROBABILITIES_SQL = f"""
WITH {_PATHS_CTE}
SELECT book, count(*) AS n_paths, count(*) FILTER (r < 0) / count(*) AS p_loss,
    count(*) FILTER (r > 0.10) / count(*) AS p_gain_10,
    count(*) FILTER (r > 0.25) / count(*) AS p_gain_25,
    count(*) FILTER (r < -0.10) / count(*) AS p_loss_10,
    count(*) FILTER (r < -0.25) / count(*) AS p_loss_25
FROM (SELECT book, round(cumulative_return, 12) AS r FROM paths_and_overall) GROUP BY book
"""

QUANTILE_PROFILE_SQL = f"""
WITH {_PATHS_CTE}, wanted AS (
    SELECT book, 'cumulative_return' AS measure, cumulative_return AS x,
        unnest([1, 5, 25, 50, 75, 95, 99]) AS percentile
    FROM paths
    UNION ALL SELECT book, 'sharpe_ratio', sharpe_ratio, unnest([5, 50, 95]) FROM paths
)
SELECT book, measure, percentile, {percentile("x", "percentile")} AS value
FROM wanted GROUP BY book, measure, percentile
"""

VALUE_AT_RISK_SQL = f"""
WITH {_PATHS_CTE}, horizons AS (
    SELECT book, horizon::INTEGER AS horizon, {compound_return("r")} AS x
    FROM (SELECT *, unnest(range(time_step + 1, 11)) AS horizon FROM steps WHERE r > -1)
    GROUP BY book, path_id, horizon
)
SELECT book, horizon, count(*) AS n_paths,
    {percentile("x", 5)} AS var_95, {percentile("x", 1)} AS var_99
FROM horizons GROUP BY book, horizon
"""

EXPECTED_SHORTFALL_SQL = f"""
WITH {_PATHS_CTE}, ranked AS (
    SELECT book, cumulative_return AS x, count(*) OVER (PARTITION BY book) AS n_paths,
        rank() OVER (PARTITION BY book ORDER BY cumulative_return) AS position
    FROM paths_and_overall WHERE cumulative_return IS NOT NULL
)
SELECT book, confidence, n_paths, max(x) AS value_at_risk, count(*) AS n_tail,
    avg(x) AS expected_shortfall
FROM (SELECT *, unnest([95, 99]) AS confidence FROM ranked)
WHERE position <= (n_paths * (100 - confidence) + 99) // 100
GROUP BY book, confidence, n_paths
"""
