"""DuckDB SQL for a delivery's data quality audits."""

from ebbwatch.plans.shared_sql import AMOUNT_PATTERN, COST_PATTERN, MONTHS_PATTERN, has


def _id_counts_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, customer_id, count(*) AS row_count,
        count(DISTINCT t) AS variants
    FROM (SELECT * REPLACE (coalesce(customer_id, '') AS customer_id) FROM {table}) t
    GROUP BY customer_id"""


_RAW_IDS = " UNION ALL ".join(
    map(_id_counts_sql, ("raw_customers", "raw_services", "raw_contracts"))
)

ID_VIOLATIONS = f"""
SELECT table_name, customer_id,
    CASE WHEN customer_id = '' THEN 'missing' WHEN variants = 1 THEN 'copies'
        ELSE 'conflict' END AS problem,
    row_count, variants
FROM ({_RAW_IDS} UNION ALL {_id_counts_sql("subscribers")})
WHERE customer_id = '' OR row_count > 1
"""

JOIN_LOSSES = f"""
SELECT customers > 0 AS in_customers, services > 0 AS in_services, contracts > 0 AS in_contracts,
    count(*) AS id_count,
    sum(customers + services + contracts)::BIGINT AS input_rows,
    count(*) FILTER (customers > 1 OR services > 1 OR contracts > 1) AS repeated_ids,
    sum(customers * services * contracts)::BIGINT AS joined_rows
FROM (
    SELECT sum(if(table_name = 'raw_customers', row_count, 0)) AS customers,
        sum(if(table_name = 'raw_services', row_count, 0)) AS services,
        sum(if(table_name = 'raw_contracts', row_count, 0)) AS contracts
    FROM ({_RAW_IDS}) WHERE customer_id <> '' GROUP BY customer_id)
GROUP BY ALL
"""

_HAS_STATUS = has("text", "is subscribed", "was subscribed")
_HAS_PAYMENT_METHOD = has(
    "text",
    "electronic check",
    "mailed check",
    "credit card (automatic)",
    "bank transfer (automatic)",
)
_FIELD_MATCHERS = {
    "customer_description AS text FROM raw_customers": {"gender": has("text", "male")},
    "phone_description AS text FROM raw_services": {
        "phone": has("text", "phone service", "multiple lines", "none")
    },
    "internet_description AS text FROM raw_services": {
        "internet": r"regexp_matches(text, '[^\s\v]')"
    },
    "subscription_description AS text FROM raw_contracts": {
        "churn": _HAS_STATUS,
        "months_subscribed": f"regexp_matches(text, {MONTHS_PATTERN})",
        "monthly_cost": f"regexp_matches(text, {COST_PATTERN})",
    },
    "contract_description AS text FROM raw_contracts": {
        "contract_type": has("text", "month-to-month", "one year", "two year"),
        "payment_method": _HAS_PAYMENT_METHOD,
    },
    "total_charges AS text FROM raw_contracts": {
        "total_charges": f"regexp_full_match(text, {AMOUNT_PATTERN})"
    },
}

FALLBACK_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{field}' AS field, count(*) AS total_rows, count(*) - count(text) AS null_rows,
        count(*) FILTER (NOT {predicate}) AS unmatched_rows,
        (null_rows + unmatched_rows) / nullif(total_rows, 0) AS fallback_share
    FROM (SELECT {source})"""
    for source, predicates in _FIELD_MATCHERS.items()
    for field, predicate in predicates.items()
)

VALIDATED_CUSTOMERS = f"""
SELECT customer_id,
    CASE WHEN customer_id = '' THEN 'no_id'
        WHEN count(*) < 3 THEN 'incomplete'
        WHEN max(variants) > 1 THEN 'conflict'
        WHEN customer_id IN (
            SELECT customer_id FROM (SELECT *, subscription_description AS text FROM raw_contracts)
            WHERE {_HAS_STATUS} AND regexp_matches(text, {COST_PATTERN})
                AND try_cast(regexp_extract(text, {MONTHS_PATTERN}, 1) AS INT) IS NOT NULL
        ) THEN 'accepted'
        ELSE 'unreadable' END AS status,
    sum(row_count)::BIGINT AS raw_rows
FROM ({_RAW_IDS})
GROUP BY customer_id
"""

IMPLAUSIBLE_AMOUNTS = """
SELECT customer_id, churn, months_subscribed, monthly_cost, total_charges,
    CASE WHEN months_subscribed < 0 OR monthly_cost < 0 OR total_charges < 0 THEN 'negative'
        WHEN months_subscribed * monthly_cost - monthly_cost > 5 * total_charges
            THEN 'total_too_low'
        WHEN total_charges > 5 * (months_subscribed * monthly_cost + monthly_cost)
            THEN 'total_too_high' END AS problem,
    total_charges / nullif(months_subscribed, 0) AS implied_cost
FROM subscribers WHERE problem IS NOT NULL
"""
