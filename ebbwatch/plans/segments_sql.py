"""DuckDB reference queries for customer segments."""

from ebbwatch.plans.cleaning_sql import CLEAN_CUSTOMERS
from ebbwatch.plans.shared_sql import (
    explode_families_sql,
    segment_members_sql,
    rounded_sum,
)

_SEGMENT_MEMBERS = segment_members_sql("subscribers")

MEMBERSHIPS = f"SELECT customer_id, family, segment, months_subscribed, churn FROM {_SEGMENT_MEMBERS}"

TENURE_HISTOGRAM = f"""
SELECT family, segment, months_subscribed, count(*) AS customers,
    count(*) FILTER (churn = 1) AS churned, count(*) FILTER (churn = 0) AS active,
    avg(churn) AS churn_rate
FROM {_SEGMENT_MEMBERS} WHERE months_subscribed IS NOT NULL GROUP BY ALL
"""

SEGMENT_CHURN_RATES = f"""
WITH segments(family, segment) AS (
    SELECT 'demographic', unnest(['Male/1', 'Male/0', 'Female/1', 'Female/0'])
    UNION ALL SELECT 'charge', unnest(['0-24', '24-48', '48-72', '72-96', '96+'])
    UNION ALL SELECT 'contract', unnest(['Month-to-month', 'One year', 'Two year'])
    UNION ALL SELECT 'payment', unnest(
        ['Electronic check', 'Mailed check',
            'Bank transfer (automatic)', 'Credit card (automatic)'])
    UNION ALL SELECT 'services', unnest(range(1, 10))::VARCHAR)
SELECT family, segment, count(customer_id) AS customers, count(*) FILTER (churn = 1) AS churned,
    avg(churn) AS churn_rate,
    avg(churn) / nullif((SELECT avg(churn) FROM subscribers), 0) AS lift,
    coalesce({rounded_sum("CASE WHEN churn = 1 THEN monthly_cost END")}, 0) AS lost_revenue
FROM segments LEFT JOIN {_SEGMENT_MEMBERS} USING (family, segment)
GROUP BY family, segment
"""

SEGMENT_DRIFT = f"""
WITH customers AS MATERIALIZED (
    SELECT *, false AS delivered FROM subscribers
    UNION ALL SELECT *, true FROM ({CLEAN_CUSTOMERS})),
counts AS (
    SELECT family, coalesce(segment, 'none') AS segment,
        count(*) FILTER (NOT delivered) AS b, count(*) FILTER (delivered) AS d
    FROM {explode_families_sql("customers")} GROUP BY ALL),
shares AS (
    SELECT family, segment,
        b / nullif(sum(b) OVER f, 0) AS base_share, d / nullif(sum(d) OVER f, 0) AS delivery_share,
        (b + 0.5) / sum(b + 0.5) OVER f AS p, (d + 0.5) / sum(d + 0.5) OVER f AS q
    FROM counts WINDOW f AS (PARTITION BY family))
SELECT * EXCLUDE (p, q),
    CASE WHEN base_share + delivery_share IS NOT NULL THEN (q - p) * ln(q / p) END AS drift,
    sum(drift) OVER (PARTITION BY family) AS family_drift
FROM shares
"""

CHURN_DRIVERS = f"""
WITH attributes AS (
    SELECT unnest(['gender', 'senior', 'partner', 'dependents', 'amount_services',
        'months_subscribed', 'monthly_cost', 'contract_type', 'payment_method']) AS attribute,
        unnest(range(1, 10)) AS place),
known AS (
    SELECT churn, [gender, senior::VARCHAR, partner::VARCHAR, dependents::VARCHAR,
        amount_services::VARCHAR, coalesce(months_subscribed::VARCHAR, ''), coalesce(segment, ''),
        contract_type, payment_method] AS own
    FROM {explode_families_sql("subscribers")} WHERE family = 'charge' AND churn IS NOT NULL),
gains AS (
    SELECT attribute, count(DISTINCT own[place]) AS levels, entropy(churn) AS bits,
        entropy(churn) + entropy(own[place]) - entropy(churn || own[place]) AS gain,
        if(gain >= 1e-12, gain, 0) AS information_gain
    FROM attributes LEFT JOIN known ON true GROUP BY attribute)
SELECT attribute, levels, information_gain, information_gain / nullif(bits, 0) AS gain_share,
    (SELECT 1 + count(*) FROM gains WHERE information_gain > g.information_gain + 1e-12)::INT
        AS driver_rank
FROM gains g
"""
