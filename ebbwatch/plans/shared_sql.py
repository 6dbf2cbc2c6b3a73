"""DuckDB SQL fragments shared by the `*_sql` modules.

The SQL is a straightforward, row-level reference implementation that imports no logic or constants
from the Spark code. Tests compare the results of the two implementations.
"""

from string import ascii_lowercase, ascii_uppercase

MONTHS_PATTERN = r"'(\d+)[\s\v]+months'"
COST_PATTERN = r"'monthly cost of[\s\v]+(\d+\.\d+)'"
AMOUNT_PATTERN = r"' *-?\d+(\.\d+)? *'"

TIERS = "(VALUES ('No risk'), ('Low risk'), ('Medium risk'), ('High risk')) tiers(risk_tier)"


def has(text: str, *phrases: str) -> str:
    lowercased = f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return (
        "("
        + " OR ".join(f"contains({lowercased}, '{phrase}')" for phrase in phrases)
        + ")"
    )


def first_match(text: str, *labels: str) -> str:
    cases = " ".join(
        f"WHEN {has(text, label.lower())} THEN '{label}'" for label in labels
    )
    return f"CASE {cases} ELSE 'Unknown' END"


def decimal_sum(expr: str) -> str:
    return f"sum(({expr})::VARCHAR::DECIMAL(28, 8))"


def rounded_ratio(amount: str, count: str) -> str:
    """Build SQL for `amount / count`, rounded half up to two decimals with integer arithmetic."""
    scaled = f"({amount} * 100000000)::HUGEINT"
    divisor = f"(nullif({count}, 0) * 1000000)"
    return f"(sign({scaled}) * ((2 * abs({scaled}) + {divisor}) // (2 * {divisor})))::BIGINT / 100"


def rounded_sum(expr: str) -> str:
    return f"round({decimal_sum(expr)}, 2)::DOUBLE"


def rounded_mean(expr: str) -> str:
    return rounded_ratio(decimal_sum(expr), f"count({expr})")


def percentage(count: str, total: str) -> str:
    return rounded_ratio(f"100 * {count}", total)


def tier(points: str) -> str:
    return f"""CASE WHEN {points} = 0 THEN 'No risk' WHEN {points} <= 2 THEN 'Low risk'
        WHEN {points} = 3 THEN 'Medium risk' ELSE 'High risk' END"""


def typed_contracts_sql(table: str) -> str:
    """Build a subquery that replaces the raw contract text columns with parsed, typed columns."""
    subscription = "subscription_description"
    contract = "contract_description"
    payment_method = first_match(
        contract,
        "Electronic check",
        "Credit card (automatic)",
        "Bank transfer (automatic)",
        "Mailed check",
    )
    return f"""(
    SELECT * EXCLUDE ({subscription}, {contract}, total_charges, cost, total),
        CASE WHEN {has(subscription, "is subscribed")} THEN 0
            WHEN {has(subscription, "was subscribed")} THEN 1 END AS churn,
        try_cast(regexp_extract({subscription}, {MONTHS_PATTERN}, 1) AS INT) AS months_subscribed,
        CASE WHEN isfinite(cost) THEN cost END AS monthly_cost,
        CASE WHEN isfinite(total) THEN total END AS total_charges,
        {first_match(contract, "Month-to-month", "One year", "Two year")} AS contract_type,
        {payment_method} AS payment_method,
        coalesce({has(contract, "paperless billing")}, false)::INT AS paperless
    FROM (
        SELECT *,
            try_cast(regexp_extract({subscription}, {COST_PATTERN}, 1) AS DOUBLE) AS cost,
            CASE WHEN regexp_full_match(total_charges, {AMOUNT_PATTERN})
                THEN try_cast(trim(total_charges) AS DOUBLE) END AS total
        FROM {table}))"""


def explode_families_sql(table: str) -> str:
    """Build a subquery with five rows per customer, one per segment family.

    `segment` is null if the customer matches no segment in that family.
    """
    return f"""(
    SELECT *, 'demographic' AS family,
        CASE WHEN gender IN ('Male', 'Female') AND senior IN (0, 1)
            THEN gender || '/' || senior END AS segment
    FROM {table}
    UNION ALL SELECT *, 'charge',
        CASE WHEN monthly_cost > 96 THEN '96+' WHEN monthly_cost > 72 THEN '72-96'
            WHEN monthly_cost > 48 THEN '48-72' WHEN monthly_cost > 24 THEN '24-48'
            WHEN monthly_cost >= 0 THEN '0-24' END
    FROM {table}
    UNION ALL SELECT *, 'contract',
        CASE WHEN contract_type IN ('Month-to-month', 'One year', 'Two year') THEN contract_type END
    FROM {table}
    UNION ALL SELECT *, 'payment',
        CASE WHEN payment_method IN ('Electronic check', 'Mailed check',
            'Bank transfer (automatic)', 'Credit card (automatic)') THEN payment_method END
    FROM {table}
    UNION ALL SELECT *, 'services',
        CASE WHEN amount_services BETWEEN 1 AND 9 THEN amount_services::VARCHAR END
    FROM {table})"""


def segment_members_sql(table: str) -> str:
    return f"(FROM {explode_families_sql(table)} WHERE segment IS NOT NULL)"


def cluster_assignment_ctes(name: str, table: str) -> str:
    """Build two CTEs: `<name>` adds a `row_id`, and `<name>_placed` assigns the nearest centers."""
    return f"""
    {name} AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM {table}),
    {name}_placed AS MATERIALIZED (
        SELECT m.*, center_id, center
        FROM {segment_members_sql(name)} m JOIN tenure_centers USING (family, segment)
        WHERE months_subscribed IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY row_id, family ORDER BY abs(months_subscribed - center), center_id) = 1)"""


def risk_score_cte(name: str) -> str:
    """Build the `<name>_scored` CTE, which adds risk points and a tier to each row of `<name>`."""
    return f"""
    {name}_scored AS (
        SELECT * EXCLUDE (points), coalesce(points, 0)::INT AS risk_points,
            {tier("coalesce(points, 0)")} AS risk_tier
        FROM {name} LEFT JOIN (
            SELECT row_id, count(*) AS points
            FROM {name}_placed JOIN labels USING (center_id)
            WHERE risk_label = 'Risk' GROUP BY row_id) USING (row_id))"""


def labelled_base_ctes(table: str = "subscribers") -> str:
    """Build a WITH clause for `base`, `base_placed`, the derived `labels` and `base_scored`."""
    return f"""
    WITH {cluster_assignment_ctes("base", table)},
    labels AS (
        SELECT center_id, CASE WHEN avg(churn) >= 0.5 THEN 'Risk' ELSE 'Not Risk' END AS risk_label
        FROM base_placed GROUP BY center_id),
    {risk_score_cte("base")}"""


KPI_AGGREGATES = f"""
    count(*) FILTER (churn = 0) AS active_customers,
    count(*) AS total_customers,
    {rounded_sum("CASE WHEN churn = 0 THEN monthly_cost END")} AS expected_revenue"""

MESSAGES = typed_contracts_sql("(SELECT DISTINCT * FROM contract_feed)")

LATEST_MESSAGES = f"""(
    FROM {MESSAGES}
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC, feed_id DESC) = 1)"""
