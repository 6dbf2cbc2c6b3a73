"""DuckDB reference queries for risk points, risk tiers and related analyses."""

from ebbwatch.plans.cleaning_sql import CLEAN_CUSTOMERS
from ebbwatch.plans.shared_sql import (
    TIERS,
    explode_families_sql,
    decimal_sum,
    labelled_base_ctes,
    percentage,
    cluster_assignment_ctes,
    rounded_sum,
    risk_score_cte,
    tier,
)


def tier_summary_sql(table: str) -> str:
    return f"""
    {labelled_base_ctes(table)}
    SELECT risk_tier, count(row_id) AS customer_count,
        {percentage("count(row_id)", "sum(count(row_id)) OVER ()")} AS percentage
    FROM {TIERS} LEFT JOIN (FROM base_scored WHERE churn = 0) USING (risk_tier)
    GROUP BY risk_tier"""


SCORED_CUSTOMERS = f"""
{labelled_base_ctes()}
SELECT * EXCLUDE (row_id) FROM base_scored WHERE churn = 0
"""

TIER_SUMMARY = f"""
SELECT * REPLACE (replace(risk_tier, 'risk', 'Risk') AS risk_tier)
FROM ({tier_summary_sql("subscribers")})
"""

POINTS_BREAKDOWN = f"""
{labelled_base_ctes()}
SELECT b.customer_id, b.churn,
    max(risk_label) FILTER (family = 'demographic') AS demographic_label,
    max(risk_label) FILTER (family = 'charge') AS charge_label,
    max(risk_label) FILTER (family = 'contract') AS contract_label,
    max(risk_label) FILTER (family = 'payment') AS payment_label,
    max(risk_label) FILTER (family = 'services') AS services_label,
    count(*) FILTER (risk_label = 'Risk')::INT AS risk_points,
    {tier("risk_points")} AS risk_tier
FROM base b
LEFT JOIN (FROM base_placed JOIN labels USING (center_id) WHERE churn = 0) USING (row_id)
GROUP BY row_id, b.customer_id, b.churn
"""

FAMILY_OVERLAPS = f"""
{labelled_base_ctes()},
families(family) AS (VALUES ('demographic'), ('charge'), ('contract'), ('payment'), ('services')),
flags AS (
    SELECT row_id, family, coalesce(risk_label = 'Risk', false) AS flagged
    FROM {explode_families_sql("base")} f
    LEFT JOIN (FROM base_placed JOIN labels USING (center_id)) USING (row_id, family)
    WHERE f.churn = 0)
SELECT x.family AS family_a, y.family AS family_b,
    count(*) FILTER (a.flagged AND b.flagged) AS flagged_both,
    count(*) FILTER (a.flagged AND NOT b.flagged) AS only_a,
    count(*) FILTER (NOT a.flagged AND b.flagged) AS only_b,
    count(*) FILTER (NOT a.flagged AND NOT b.flagged) AS flagged_neither,
    flagged_both / nullif(flagged_both + only_a + only_b, 0) AS overlap
FROM families x
JOIN families y ON x.family < y.family
LEFT JOIN flags a ON a.family = x.family
LEFT JOIN flags b ON b.family = y.family AND b.row_id = a.row_id
GROUP BY x.family, y.family
"""

THRESHOLD_SWEEP = f"""
{labelled_base_ctes()},
clusters AS (
    SELECT center_id, sum(churn) AS churned, count(churn) AS known
    FROM base_placed GROUP BY center_id),
points AS (
    SELECT threshold_percent,
        count(*) FILTER (known > 0 AND 100 * churned >= threshold_percent * known) AS points
    FROM (SELECT row_id, unnest(range(10, 100, 10)) AS threshold_percent FROM base WHERE churn = 0)
    LEFT JOIN (FROM base_placed JOIN clusters USING (center_id)) USING (row_id)
    GROUP BY row_id, threshold_percent)
SELECT threshold_percent::INT AS threshold_percent, risk_tier, count(points) AS customer_count
FROM (SELECT risk_tier, unnest(range(10, 100, 10)) AS threshold_percent FROM {TIERS})
LEFT JOIN (SELECT *, {tier("points")} AS risk_tier FROM points) USING (threshold_percent, risk_tier)
GROUP BY ALL
"""

TIER_BACKTEST = f"""
{labelled_base_ctes()},
others AS (
    SELECT row_id,
        (sum(churn) OVER cluster - churn) / nullif(count(churn) OVER cluster - 1, 0) AS rate
    FROM base_placed WINDOW cluster AS (PARTITION BY center_id)),
points AS (
    SELECT churn, {tier("count(*) FILTER (rate >= 0.5)")} AS risk_tier
    FROM base LEFT JOIN others USING (row_id) WHERE churn IS NOT NULL GROUP BY row_id, churn)
SELECT risk_tier, count(churn) AS customers, count(*) FILTER (churn = 1) AS churned,
    avg(churn) AS churn_rate,
    churned / nullif((SELECT count(*) FROM base WHERE churn = 1), 0) AS churn_captured
FROM {TIERS} LEFT JOIN points USING (risk_tier)
GROUP BY risk_tier
"""

REVENUE_BY_TIER = f"""
{labelled_base_ctes()}
SELECT risk_tier, contract_type, count(*) AS customer_count,
    coalesce({rounded_sum("monthly_cost")}, 0) AS monthly_revenue,
    coalesce({decimal_sum("monthly_cost")}, 0)::DOUBLE
        / nullif(sum({decimal_sum("monthly_cost")}) OVER (), 0)::DOUBLE AS revenue_share
FROM base_scored WHERE churn = 0
GROUP BY risk_tier, contract_type
"""

CALL_LIST = f"""
{labelled_base_ctes()},
best_rows AS (
    FROM base_scored WHERE churn = 0 AND risk_points >= 4
    QUALIFY row_number() OVER (PARTITION BY payment_method, customer_id
        ORDER BY monthly_cost DESC NULLS LAST, risk_points DESC) = 1)
SELECT payment_method,
    row_number() OVER (PARTITION BY payment_method
        ORDER BY monthly_cost DESC NULLS LAST, risk_points DESC, customer_id)::INT AS call_order,
    customer_id, monthly_cost, risk_points
FROM best_rows
QUALIFY call_order <= 100
"""

SCORED_DELIVERY = f"""
{labelled_base_ctes()}, {cluster_assignment_ctes("delivered", f"({CLEAN_CUSTOMERS})")}, {risk_score_cte("delivered")}
SELECT customer_id, months_subscribed, monthly_cost, risk_points, risk_tier
FROM delivered_scored WHERE churn = 0
"""
