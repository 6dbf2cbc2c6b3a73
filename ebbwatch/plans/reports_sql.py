"""DuckDB SQL for the reports."""

from ebbwatch.plans.shared_sql import (
    KPI_AGGREGATES,
    explode_families_sql,
    has,
    rounded_mean,
    typed_contracts_sql,
)

_MEANS = f"""
    {rounded_mean("CASE WHEN churn = 1 THEN months_subscribed END")} AS avg_months,
    {rounded_mean("CASE WHEN churn = 1 THEN total_charges END")} AS avg_total_charges"""

_CHARGE_RANGE = """
    CASE WHEN monthly_cost BETWEEN 0 AND 24 THEN '0-24'
        WHEN monthly_cost BETWEEN 25 AND 48 THEN '25-48'
        WHEN monthly_cost BETWEEN 49 AND 72 THEN '49-72'
        WHEN monthly_cost BETWEEN 73 AND 96 THEN '73-96' ELSE '97+' END AS charge_range"""

BILLING_COHORTS = f"""
WITH churned AS (FROM subscribers WHERE churn = 1)
SELECT 'contract' AS report, contract_type, 'All' AS payment_method, {_MEANS},
    count(*) AS customer_count
FROM churned GROUP BY contract_type
UNION ALL
SELECT 'payment', 'All', payment_method, {_MEANS}, count(*) FROM churned GROUP BY payment_method
UNION ALL
SELECT 'contract_payment', contract_type, payment_method, {_MEANS}, count(*)
FROM churned GROUP BY contract_type, payment_method
"""

HOUSEHOLD_COHORTS = f"""
SELECT gender, senior, partner, dependents, {_MEANS}, count(*) AS customer_count
FROM subscribers WHERE churn = 1 GROUP BY ALL
"""

CHARGE_RANGE_COHORTS = f"""
SELECT {_CHARGE_RANGE}, {rounded_mean("months_subscribed")} AS avg_months,
    count(*) AS customer_count
FROM subscribers WHERE churn = 1 GROUP BY ALL
"""

KPIS = f"SELECT {KPI_AGGREGATES} FROM subscribers"

_ATTRIBUTES = (
    "gender",
    "senior",
    "partner",
    "dependents",
    "contract_type",
    "payment_method",
)
_GROUPING_LABELS = ", ".join(
    f"CASE WHEN grouping(s.{name}) = 0 THEN '{name}' END" for name in _ATTRIBUTES
)
_DISPLAY_KEYS = ", ".join(
    f"if(grouping(s.{name}) = 0, s.{name}::VARCHAR, 'All') AS {name}"
    for name in _ATTRIBUTES
)

COHORT_SUBTOTALS = f"""
SELECT coalesce(nullif(concat_ws(',', {_GROUPING_LABELS}), ''), 'total') AS grouped_by, {_DISPLAY_KEYS},
    count(*) AS customers, count(*) FILTER (churn = 1) AS churned, avg(churn) AS churn_rate,
    {_MEANS}
FROM subscribers s
GROUP BY CUBE ({", ".join(f"s.{name}" for name in _ATTRIBUTES)})
HAVING count(*) > 0
"""

CHARGE_RANGE_SEGMENT_OVERLAP = f"""
SELECT {_CHARGE_RANGE}, coalesce(segment, 'none') AS charge_segment,
    count(*) AS customers, count(*) FILTER (churn = 1) AS churned,
    min(monthly_cost) AS min_cost, max(monthly_cost) AS max_cost
FROM {explode_families_sql("subscribers")} WHERE family = 'charge' GROUP BY ALL
"""

_FEATURES = {
    "phone_description": ("phone service", "multiple lines"),
    "internet_description": (
        "dsl",
        "fiber optic",
        "online security",
        "online backup",
        "device protection",
        "tech support",
        "streaming tv",
        "streaming movies",
    ),
}

CHURN_BY_SERVICE_FEATURE = f"""
WITH matched AS MATERIALIZED (
    FROM raw_services JOIN {typed_contracts_sql("raw_contracts")} USING (customer_id)
    WHERE customer_id <> '' AND churn IS NOT NULL)
""" + " UNION ALL ".join(
    f"""
    SELECT '{feature}' AS feature,
        count(*) FILTER (present) AS with_count, count(*) FILTER (NOT present) AS without_count,
        avg(churn) FILTER (present) AS with_rate, avg(churn) FILTER (NOT present) AS without_rate
    FROM (SELECT churn, coalesce({has(column, feature)}, false) AS present FROM matched)"""
    for column, features in _FEATURES.items()
    for feature in features
)
