"""Schemas for the input tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ACCOUNTS = _schema(
    customer_id=StringType(),
    gender=StringType(),
    senior_citizen=IntegerType(),
    partner=StringType(),
    dependents=StringType(),
    phone_service=StringType(),
    multiple_lines=StringType(),
    internet_service=StringType(),
    online_security=StringType(),
    online_backup=StringType(),
    device_protection=StringType(),
    tech_support=StringType(),
    streaming_tv=StringType(),
    streaming_movies=StringType(),
    tenure=IntegerType(),
    monthly_charges=DoubleType(),
    total_charges=StringType(),
    contract=StringType(),
    payment_method=StringType(),
    paperless_billing=StringType(),
    churn=StringType(),
)

ACCOUNT_EXTRACT = StructType([StructField("row_no", LongType()), *ACCOUNTS])

RAW_CUSTOMERS = _schema(customer_id=StringType(), customer_description=StringType())

RAW_SERVICES = _schema(
    customer_id=StringType(),
    phone_description=StringType(),
    internet_description=StringType(),
)

RAW_CONTRACTS = _schema(
    customer_id=StringType(),
    subscription_description=StringType(),
    contract_description=StringType(),
    total_charges=StringType(),
)

SUBSCRIBERS = _schema(
    customer_id=StringType(),
    churn=IntegerType(),
    gender=StringType(),
    senior=IntegerType(),
    partner=IntegerType(),
    dependents=IntegerType(),
    amount_services=IntegerType(),
    months_subscribed=IntegerType(),
    monthly_cost=DoubleType(),
    total_charges=DoubleType(),
    contract_type=StringType(),
    payment_method=StringType(),
)

CONTRACT_FEED = _schema(
    feed_id=LongType(),
    customer_id=StringType(),
    subscription_description=StringType(),
    contract_description=StringType(),
    total_charges=StringType(),
    changed_at=TimestampNTZType(),
    received_at=TimestampNTZType(),
)

CSV_LINES = _schema(
    line_id=LongType(),
    file_name=StringType(),
    file_kind=StringType(),
    line_no=IntegerType(),
    line_text=StringType(),
)

TENURE_CENTERS = _schema(
    center_id=LongType(),
    family=StringType(),
    segment=StringType(),
    center=DoubleType(),
)

TABLES = {
    "account_extract": ACCOUNT_EXTRACT,
    "raw_customers": RAW_CUSTOMERS,
    "raw_services": RAW_SERVICES,
    "raw_contracts": RAW_CONTRACTS,
    "subscribers": SUBSCRIBERS,
    "contract_feed": CONTRACT_FEED,
    "csv_lines": CSV_LINES,
    "tenure_centers": TENURE_CENTERS,
}

# Expected columns of CSV files in the landing directory, keyed by file kind.
FILE_FIELDS = {
    "customers": RAW_CUSTOMERS.names,
    "services": RAW_SERVICES.names,
    "contracts": RAW_CONTRACTS.names,
    "accounts": ACCOUNTS.names,
}
