"""Expected tier summary of an uninterrupted run with the stored cluster centers, in DuckDB SQL."""

from ebbwatch.plans.cleaning_sql import CLEAN_CUSTOMERS
from ebbwatch.plans.risk_sql import tier_summary_sql

DELIVERY_TIER_SUMMARY = tier_summary_sql(f"({CLEAN_CUSTOMERS})")
