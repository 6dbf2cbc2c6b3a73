"""DuckDB SQL equivalent of the backfill job's per-delivery summary."""

from ebbwatch.plans.cleaning_sql import typed_customers_sql, typed_services_sql
from ebbwatch.plans.landing_sql import CLASSIFIED_LINES
from ebbwatch.plans.shared_sql import (
    labelled_base_ctes,
    cluster_assignment_ctes,
    rounded_sum,
    risk_score_cte,
    typed_contracts_sql,
)


def _records_sql(file_kind: str, *column_names: str) -> str:
    fields = ", ".join(
        f"fields[{i}] AS {name}" for i, name in enumerate(column_names, start=2)
    )
    return f"""(
    SELECT delivery, fields[1] AS customer_id, {fields}
    FROM landed WHERE status = 'loaded' AND file_kind = '{file_kind}')"""


_SERVICES = _records_sql("services", "phone_description", "internet_description")
_CONTRACTS = _records_sql(
    "contracts", "subscription_description", "contract_description", "total_charges"
)
_CUSTOMERS = f"""(
    FROM {typed_customers_sql(_records_sql("customers", "customer_description"))}
    JOIN {typed_services_sql(_SERVICES)} USING (delivery, customer_id)
    JOIN {typed_contracts_sql(_CONTRACTS)} USING (delivery, customer_id))"""

DELIVERY_LEDGER = f"""
{labelled_base_ctes()},
landed AS MATERIALIZED (
    SELECT *, coalesce(array_to_string(string_split(file_name, '/')[:-2], '/'), '') AS delivery
    FROM {CLASSIFIED_LINES} WHERE file_kind IN ('customers', 'services', 'contracts')),
{cluster_assignment_ctes("delivered", _CUSTOMERS)}, {risk_score_cte("delivered")}
SELECT delivery, loaded_lines, rejected_lines,
    count(customer_id) AS total_customers,
    count(*) FILTER (churn = 0) AS active_customers,
    {rounded_sum("CASE WHEN churn = 0 THEN monthly_cost END")} AS expected_revenue,
    count(*) FILTER (churn = 0 AND risk_tier = 'No risk') AS no_risk,
    count(*) FILTER (churn = 0 AND risk_tier = 'Low risk') AS low_risk,
    count(*) FILTER (churn = 0 AND risk_tier = 'Medium risk') AS medium_risk,
    count(*) FILTER (churn = 0 AND risk_tier = 'High risk') AS high_risk
FROM (
    SELECT delivery, count(*) FILTER (status = 'loaded') AS loaded_lines,
        count(*) FILTER (status IN ('malformed', 'no_id')) AS rejected_lines
    FROM landed GROUP BY delivery)
LEFT JOIN delivered_scored USING (delivery)
GROUP BY delivery, loaded_lines, rejected_lines
"""
