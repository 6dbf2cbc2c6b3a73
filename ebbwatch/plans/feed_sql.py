"""DuckDB SQL for exact queries on the contract feed."""

from ebbwatch.plans.shared_sql import KPI_AGGREGATES, MESSAGES, decimal_sum

MONTH_END_KPIS = f"""
WITH dated AS (
    SELECT *, strftime(changed_at, '%Y-%m') AS month FROM {MESSAGES} WHERE customer_id IS NOT NULL)
SELECT report_month, {KPI_AGGREGATES}
FROM (
    FROM (SELECT DISTINCT month AS report_month FROM dated) JOIN dated ON month <= report_month
    QUALIFY row_number() OVER (
        PARTITION BY report_month, customer_id ORDER BY changed_at DESC, feed_id DESC) = 1)
GROUP BY report_month
"""

REVENUE_MOVEMENTS = f"""
WITH states AS (
    SELECT customer_id, strftime(changed_at, '%Y-%m') AS report_month,
        CASE churn WHEN 0 THEN 'active' WHEN 1 THEN 'churned' ELSE 'unknown' END AS status,
        CASE WHEN churn = 0 THEN monthly_cost END AS pays
    FROM {MESSAGES} WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, report_month ORDER BY changed_at DESC, feed_id DESC) = 1),
steps AS (
    SELECT *, lag(status, 1, 'unseen') OVER history AS was, lag(pays) OVER history AS paid
    FROM states WINDOW history AS (PARTITION BY customer_id ORDER BY report_month))
SELECT report_month,
    CASE WHEN was = 'unseen' AND status = 'active' THEN 'new'
        WHEN was = 'churned' AND status = 'active' THEN 'returned'
        WHEN was = 'active' AND status = 'churned' THEN 'cancelled'
        WHEN pays > paid THEN 'raised' WHEN pays < paid THEN 'lowered'
        ELSE 'unreadable' END AS movement,
    count(*) AS customers,
    count(*) FILTER (status = 'active') - count(*) FILTER (was = 'active') AS active_change,
    round({decimal_sum("coalesce(pays, 0)")} - {decimal_sum("coalesce(paid, 0)")}, 2)::DOUBLE
        AS revenue_change
FROM steps
WHERE (status = 'active') <> (was = 'active') OR pays IS DISTINCT FROM paid
GROUP BY ALL
"""

WIN_BACKS = f"""
WITH changes AS (
    FROM {MESSAGES} WHERE customer_id IS NOT NULL AND churn IS NOT NULL
    QUALIFY churn <> lag(churn) OVER (PARTITION BY customer_id ORDER BY changed_at, feed_id)),
cancellations AS (
    SELECT changed_at,
        lead(changed_at::DATE) OVER (PARTITION BY customer_id ORDER BY changed_at, feed_id)
            - changed_at::DATE AS days_away
    FROM changes QUALIFY churn = 1)
SELECT strftime(changed_at, '%Y-%m') AS report_month, count(*) AS cancellations,
    count(days_away) AS returned, count(*) FILTER (days_away <= 90) AS returned_soon,
    count(days_away) / count(*) AS win_back_rate, avg(days_away) AS avg_days_away
FROM cancellations GROUP BY ALL
"""

MISSED_MESSAGES = f"""
WITH messages AS (FROM {MESSAGES})
SELECT wait_hours,
    count(feed_id) AS missed_messages,
    missed_messages / (SELECT nullif(count(*), 0) FROM messages) AS missed_share,
    count(*) FILTER (churn = 1) AS missed_notices,
    missed_notices / (SELECT nullif(sum(churn), 0) FROM messages) AS missed_notice_share
FROM unnest([1, 6, 24, 72, 168, 336, 720]) waits(wait_hours)
LEFT JOIN messages ON received_at > changed_at + to_hours(wait_hours)
GROUP BY wait_hours
"""

FREQUENT_CUSTOMERS = """
SELECT customer_id, count(*) AS estimated_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM contract_feed WHERE customer_id IS NOT NULL
GROUP BY customer_id
QUALIFY 100 * estimated_rows >= total_rows
"""

VALIDITY_PERIODS = f"""
WITH counted AS (
    SELECT *, (churn, monthly_cost, contract_type, payment_method) AS terms
    FROM {MESSAGES} WHERE customer_id IS NOT NULL
    QUALIFY feed_id = max(feed_id) OVER (PARTITION BY customer_id, changed_at)),
starts AS (
    SELECT *, row_number() OVER history AS place, count(*) OVER (PARTITION BY customer_id) AS total
    FROM counted WINDOW history AS (PARTITION BY customer_id ORDER BY changed_at)
    QUALIFY terms IS DISTINCT FROM lag(terms) OVER history)
SELECT customer_id, changed_at AS valid_from, lead(changed_at) OVER periods AS valid_to, feed_id,
    churn, monthly_cost, contract_type, payment_method,
    coalesce(lead(place) OVER periods, total + 1) - place AS messages
FROM starts WINDOW periods AS (PARTITION BY customer_id ORDER BY changed_at)
"""
