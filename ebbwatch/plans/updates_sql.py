"""DuckDB reference queries for customer table updates."""

from ebbwatch.plans.cleaning_sql import CLEAN_CUSTOMERS
from ebbwatch.plans.shared_sql import (
    LATEST_MESSAGES,
    labelled_base_ctes,
    cluster_assignment_ctes,
    risk_score_cte,
)

MERGED_CUSTOMERS = f"""
WITH delivered AS (SELECT DISTINCT * FROM ({CLEAN_CUSTOMERS}))
SELECT *, if(customer_id IN (SELECT customer_id FROM subscribers), 'updated', 'inserted') AS change
FROM delivered
UNION ALL
SELECT *, 'kept' FROM subscribers ANTI JOIN delivered USING (customer_id)
"""


def _apply_updates_sql(table: str) -> str:
    return f"""
    SELECT s.* REPLACE (
            coalesce(m.churn, s.churn) AS churn,
            coalesce(m.months_subscribed, s.months_subscribed) AS months_subscribed,
            coalesce(m.monthly_cost, s.monthly_cost) AS monthly_cost,
            coalesce(m.total_charges, s.total_charges) AS total_charges,
            coalesce(nullif(m.contract_type, 'Unknown'), s.contract_type) AS contract_type,
            coalesce(nullif(m.payment_method, 'Unknown'), s.payment_method) AS payment_method),
        feed_id
    FROM {table} s LEFT JOIN {LATEST_MESSAGES} m USING (customer_id)"""


UPDATED_CUSTOMERS = _apply_updates_sql("subscribers")

_STATE = "CASE churn WHEN 0 THEN risk_tier WHEN 1 THEN 'Churned' ELSE 'Unknown' END"

TIER_TRANSITIONS = f"""
{labelled_base_ctes()},
states AS (
    SELECT * EXCLUDE (row_id, risk_points, risk_tier), {_STATE} AS state_before FROM base_scored),
{cluster_assignment_ctes("updated", f"({_apply_updates_sql('states')})")},
{risk_score_cte("updated")}
SELECT state_before, {_STATE} AS state_after, count(*) AS customer_count
FROM updated_scored GROUP BY ALL
"""
