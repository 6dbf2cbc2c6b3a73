"""DuckDB reference queries that compute each streaming job's final result from the full input."""

from ebbwatch.plans.cleaning_sql import TYPED_CONTRACTS, TYPED_CUSTOMERS, TYPED_SERVICES
from ebbwatch.plans.landing_sql import CLASSIFIED_LINES
from ebbwatch.plans.shared_sql import (
    KPI_AGGREGATES,
    LATEST_MESSAGES,
    MESSAGES,
    labelled_base_ctes,
    cluster_assignment_ctes,
    rounded_mean,
    risk_score_cte,
    tier,
)

_STATE_COLUMNS = """
    changed_at, churn, months_subscribed, monthly_cost, total_charges, contract_type,
    payment_method"""

LINE_COUNTS_BY_FILE = f"""
SELECT file_name, file_kind, count(*) AS total_lines,
    count(*) FILTER (status = 'loaded') AS loaded_lines,
    count(*) FILTER (status IN ('malformed', 'no_id')) AS rejected_lines,
    count(*) FILTER (status IN ('header', 'blank')) AS skipped_lines
FROM {CLASSIFIED_LINES} GROUP BY ALL
"""

ASSEMBLED_CUSTOMERS = f"""
SELECT customer_id, churn, gender, senior, partner, dependents, amount_services,
    months_subscribed, monthly_cost, total_charges, contract_type, payment_method
FROM ({TYPED_CUSTOMERS})
JOIN ({TYPED_SERVICES}) USING (customer_id)
JOIN ({TYPED_CONTRACTS}) USING (customer_id)
WHERE customer_id <> ''
"""

CONTRACT_HISTORY = f"SELECT feed_id, customer_id, {_STATE_COLUMNS} FROM {MESSAGES}"

LATEST_CONTRACTS = (
    f"SELECT customer_id, feed_id, {_STATE_COLUMNS} FROM {LATEST_MESSAGES}"
)

STATUS_CHANGES = f"""
SELECT feed_id, customer_id, changed_at, if(churn = 1, 'cancelled', 'returned') AS change,
    lag(feed_id) OVER history AS previous_feed_id
FROM {MESSAGES}
WHERE customer_id IS NOT NULL AND churn IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY changed_at, feed_id)
QUALIFY churn <> lag(churn) OVER history
"""

LIVE_SUMMARY_METRICS = f"""
SELECT {KPI_AGGREGATES}
FROM (
    SELECT churn, monthly_cost FROM {LATEST_MESSAGES}
    UNION ALL
    SELECT churn, monthly_cost FROM subscribers ANTI JOIN contract_feed USING (customer_id))
"""

DAILY_CHURN_NOTICES = f"""
SELECT changed_at::DATE AS change_date, contract_type, count(*) AS notices,
    {rounded_mean("months_subscribed")} AS avg_months
FROM {MESSAGES}
WHERE churn = 1 AND received_at <= changed_at + INTERVAL 168 HOUR
GROUP BY ALL
"""

_ENRICHED_MESSAGES = f"""(
    SELECT m.*, gender, senior, amount_services
    FROM {MESSAGES} m LEFT JOIN subscribers USING (customer_id) WHERE m.churn = 0)"""

MESSAGE_SCORES = f"""
{labelled_base_ctes()}, {cluster_assignment_ctes("messages", _ENRICHED_MESSAGES)}, {risk_score_cte("messages")}
SELECT feed_id, customer_id, max(m.risk_points) AS risk_points,
    {tier("max(m.risk_points)")} AS risk_tier
FROM messages_scored m GROUP BY feed_id, customer_id
"""

OBSERVED_MESSAGES = f"""(
    SELECT m.*, gender, senior, amount_services
    FROM {MESSAGES} m LEFT JOIN (
        SELECT customer_id,
            CASE WHEN s.gender IN ('Male', 'Female') AND s.senior IN (0, 1)
                THEN s.gender END AS gender,
            CASE WHEN s.gender IN ('Male', 'Female') AND s.senior IN (0, 1)
                THEN s.senior END AS senior,
            CASE WHEN s.amount_services BETWEEN 1 AND 9
                THEN s.amount_services END AS amount_services
        FROM subscribers s) USING (customer_id)
    QUALIFY 1 = row_number() OVER (PARTITION BY feed_id
        ORDER BY gender DESC NULLS LAST, senior DESC NULLS LAST, amount_services DESC NULLS LAST)
)"""
