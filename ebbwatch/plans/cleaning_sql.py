"""DuckDB SQL equivalents of the parsers and the clean table."""

from ebbwatch.plans.shared_sql import has, typed_contracts_sql


def typed_customers_sql(table: str) -> str:
    text_col = "customer_description"
    return f"""(
    SELECT * EXCLUDE ({text_col}),
        CASE WHEN {has(text_col, "female")} THEN 'Female' ELSE 'Male' END AS gender,
        coalesce({has(text_col, "senior")}, false)::INT AS senior,
        coalesce({has(text_col, "partner")}, false)::INT AS partner,
        CASE WHEN {has(text_col, "uncertain dependents")} THEN NULL
            WHEN {has(text_col, "dependents")} THEN 1 ELSE 0 END AS dependents
    FROM {table})"""


def typed_services_sql(table: str) -> str:
    phone_col = "phone_description"
    internet_col = "internet_description"
    return f"""(
    SELECT * EXCLUDE ({phone_col}, {internet_col}),
        CASE WHEN {has(phone_col, "multiple lines")} THEN 2
            WHEN {has(phone_col, "phone service")} THEN 1 ELSE 0 END AS phone_count,
        CASE WHEN {has(internet_col, "none")} THEN 0
            WHEN contains({internet_col}, ',') THEN len(string_split({internet_col}, ','))::INT + 1
            WHEN {has(internet_col, "with")} THEN 2 ELSE 1 END AS internet_count,
        phone_count + internet_count AS amount_services
    FROM {table})"""


TYPED_CUSTOMERS = f"FROM {typed_customers_sql('raw_customers')}"

TYPED_SERVICES = f"FROM {typed_services_sql('raw_services')}"

TYPED_CONTRACTS = f"FROM {typed_contracts_sql('raw_contracts')}"

CLEAN_CUSTOMERS = f"""
SELECT customer_id, churn, gender, senior, partner,
    coalesce(dependents, trunc(avg(dependents) OVER ())::INT) AS dependents,
    amount_services, months_subscribed, monthly_cost, total_charges, contract_type, payment_method
FROM ({TYPED_CUSTOMERS})
JOIN ({TYPED_SERVICES}) USING (customer_id)
JOIN ({TYPED_CONTRACTS}) USING (customer_id)
WHERE customer_id <> ''
"""

FILLED_WITH_MEANS = """
SELECT customer_id,
    coalesce(s.months_subscribed, months) AS months_subscribed,
    coalesce(s.monthly_cost, cost) AS monthly_cost,
    coalesce(s.total_charges, total) AS total_charges,
    (s.months_subscribed IS NULL AND months IS NOT NULL)::INT
        + (s.monthly_cost IS NULL AND cost IS NOT NULL)::INT
        + (s.total_charges IS NULL AND total IS NOT NULL)::INT AS filled_count
FROM (
    SELECT *, trunc(avg(months_subscribed) OVER ())::INT AS months,
        avg(monthly_cost) OVER () AS cost, avg(total_charges) OVER () AS total
    FROM subscribers) s
"""
