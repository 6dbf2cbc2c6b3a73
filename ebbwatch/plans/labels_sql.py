"""DuckDB SQL for risk labels derived from the stored centers."""

from ebbwatch.plans.shared_sql import labelled_base_ctes, percentage

CLUSTER_CHURN_RATES = f"""
{labelled_base_ctes()}
SELECT c.*, count(row_id) AS customers, count(*) FILTER (churn = 1) AS churned,
    avg(churn) AS churn_rate, if(avg(churn) >= 0.5, 'Risk', 'Not Risk') AS risk_label
FROM tenure_centers c LEFT JOIN base_placed USING (center_id)
GROUP BY ALL
"""

CUSTOMER_LABELS = f"""
{labelled_base_ctes()}
SELECT customer_id, family, segment, months_subscribed, center_id, risk_label
FROM base_placed JOIN labels USING (center_id)
WHERE churn = 0
"""

LABEL_SHARES = f"""
SELECT family, risk_label, count(*) AS customer_count,
    {percentage("count(*)", "sum(count(*)) OVER (PARTITION BY family)")} AS percentage
FROM ({CUSTOMER_LABELS})
GROUP BY family, risk_label
"""
