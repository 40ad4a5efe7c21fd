"""DuckDB reference queries for the expected results of the jobs in `risk_runs`."""

from tailwake.plans.common_sql import HOUSE_VALUATION_CTE

SCENARIO_RESULTS_SQL = f"WITH {HOUSE_VALUATION_CTE} SELECT * FROM results"

REVISED_RESULTS_SQL = f"""
WITH standing AS (
    SELECT * FROM shock_revisions
    QUALIFY row_number() OVER (PARTITION BY scenario_id, time_step ORDER BY revision_id DESC) = 1
), corrected AS (
    SELECT * FROM shocks ANTI JOIN standing USING (scenario_id, time_step)
    UNION ALL BY NAME
    SELECT * EXCLUDE (revision_id, withdrawn) FROM standing WHERE NOT withdrawn
)
SELECT *, scenario_id IN (SELECT scenario_id FROM shock_revisions) AS revised
FROM (WITH shocks AS (FROM corrected), {HOUSE_VALUATION_CTE} SELECT * FROM results)
"""
