"""DuckDB reference queries for the retention curve and revenue forecast."""

RETENTION_CURVE = """
SELECT *,
    product(1 - churned / at_risk) OVER (PARTITION BY contract_type ORDER BY months_subscribed)
        AS retention
FROM (
    SELECT DISTINCT contract_type, months_subscribed,
        count(*) OVER (PARTITION BY contract_type ORDER BY months_subscribed DESC) AS at_risk,
        sum(churn) OVER (PARTITION BY contract_type, months_subscribed)::BIGINT AS churned
    FROM subscribers WHERE churn IS NOT NULL AND months_subscribed IS NOT NULL)
"""

REVENUE_FORECAST = f"""
WITH steps AS (
    SELECT *, unnest(range(1, 13)) AS months_ahead
    FROM (SELECT *, row_number() OVER () AS row_id FROM subscribers WHERE churn = 0)),
chances AS (
    SELECT s.contract_type, months_ahead, coalesce(monthly_cost, 0) AS cost,
        product(1 - coalesce(churned / at_risk, 0))
            OVER (PARTITION BY row_id ORDER BY months_ahead) AS stays
    FROM steps s LEFT JOIN ({RETENTION_CURVE}) h
        ON h.contract_type = s.contract_type
        AND h.months_subscribed = s.months_subscribed + months_ahead)
SELECT contract_type, months_ahead::INT AS months_ahead,
    sum(stays) AS expected_customers, sum(stays * cost) AS expected_revenue
FROM chances GROUP BY ALL
"""
