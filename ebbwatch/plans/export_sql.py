"""DuckDB SQL for billing export descriptions and their round-trip check."""

from ebbwatch.plans.cleaning_sql import typed_customers_sql, typed_services_sql
from ebbwatch.plans.shared_sql import typed_contracts_sql

_ACCOUNTS = """(
    SELECT *,
        list_filter([
            CASE WHEN online_security = 'Yes' THEN 'online security' END,
            CASE WHEN online_backup = 'Yes' THEN 'online backup' END,
            CASE WHEN device_protection = 'Yes' THEN 'device protection' END,
            CASE WHEN tech_support = 'Yes' THEN 'tech support' END,
            CASE WHEN streaming_tv = 'Yes' THEN 'streaming tv' END,
            CASE WHEN streaming_movies = 'Yes' THEN 'streaming movies' END
        ], lambda add_on: add_on IS NOT NULL) AS add_ons,
        CASE WHEN contains(monthly_charges::VARCHAR, 'e')
            THEN regexp_replace(
                monthly_charges::VARCHAR::DECIMAL(38, 18)::VARCHAR, '(\\.\\d+?)0*$', '\\1')
            ELSE monthly_charges::VARCHAR END AS charge_text
    FROM account_extract)"""

DESCRIPTIONS = f"""
SELECT row_no, customer_id,
    gender || if(senior_citizen = 1, ' senior', '') || if(partner = 'Yes', ' with partner', '')
        || CASE WHEN dependents IS NULL OR row_no IN (100, 500, 1000, 2000, 5000)
                THEN ' and uncertain dependents'
            WHEN dependents = 'Yes' THEN if(partner = 'Yes', ' and', ' with') || ' dependents'
            ELSE '' END AS customer_description,
    if(phone_service = 'Yes',
        'Phone service' || if(multiple_lines = 'Yes', ' with multiple lines', ''),
        'None') AS phone_description,
    if(internet_service = 'No', 'None',
        internet_service || if(len(add_ons) > 0, ' with ' || array_to_string(add_ons, ', '), '')
    ) AS internet_description,
    if(churn = 'Yes', 'Was', 'Is') || ' subscribed for ' || tenure
        || ' months at a monthly cost of ' || charge_text AS subscription_description,
    contract || ' ' || payment_method
        || if(paperless_billing = 'Yes', ' paperless billing', '') AS contract_description,
    total_charges
FROM {_ACCOUNTS}
"""

ROUND_TRIP_MISMATCHES = f"""
SELECT row_no, field, customer_id
FROM (
    SELECT row_no, a.customer_id,
        r.gender IS DISTINCT FROM a.gender AS gender,
        r.months_subscribed IS DISTINCT FROM a.tenure AS months_subscribed,
        r.monthly_cost IS DISTINCT FROM a.monthly_charges AS monthly_cost,
        r.contract_type IS DISTINCT FROM a.contract AS contract_type,
        r.payment_method IS DISTINCT FROM a.payment_method AS payment_method,
        r.senior IS DISTINCT FROM if(a.senior_citizen = 1, 1, 0) AS senior,
        r.partner IS DISTINCT FROM if(a.partner = 'Yes', 1, 0) AS partner,
        r.churn IS DISTINCT FROM if(a.churn = 'Yes', 1, 0) AS churn,
        r.dependents IS DISTINCT FROM (a.dependents = 'Yes')::INT AS dependents,
        r.amount_services <> if(phone_service = 'Yes', if(multiple_lines = 'Yes', 2, 1), 0)
            + if(internet_service = 'No', 0, 1 + len(add_ons)) AS amount_services
    FROM {_ACCOUNTS} a
    JOIN {typed_contracts_sql(typed_services_sql(typed_customers_sql(f"({DESCRIPTIONS})")))} r USING (row_no)
) UNPIVOT (differs FOR field IN (
    gender, months_subscribed, monthly_cost, contract_type, payment_method,
    senior, partner, churn, dependents, amount_services))
WHERE differs
"""
