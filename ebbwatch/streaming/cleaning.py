"""Join three streams, whose rows may arrive in any order, into typed customer records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from ebbwatch.operators import cleaning, skew
from ebbwatch.operators.stacking import union_all
from ebbwatch.sources import schemas
from ebbwatch.sources.delivery import TABLE_NAMES, Delivery
from ebbwatch.sources.storage import make_scratch_path
from ebbwatch.streaming.job import StreamJob
from ebbwatch.streaming.sinks import AppendTable, HistoryTable

# Output columns contributed by each source stream.
_COLUMNS_BY_TABLE = {
    "customers": ("gender", "senior", "partner", "dependents"),
    "services": ("amount_services",),
    "contracts": cleaning.CONTRACT_COLUMNS,
}


class CustomerAssembly(StreamJob):
    """Appends a customer as soon as their customer, service and contract rows have all arrived.

    Every parsed row is retained because a matching row may arrive at any time. Unknown `dependents`
    values stay null, since a stream has no final mean to impute them with.
    """

    inputs = TABLE_NAMES

    def __init__(self, spark: SparkSession, data_dir: str, job_dir: str):
        super().__init__(spark, data_dir, job_dir)
        arrival_schema = f"{schemas.SUBSCRIBERS.toDDL()}, source string"
        self._arrivals = HistoryTable(
            spark, f"{job_dir}/arrivals", arrival_schema, "customer_id", ["source"]
        )
        self._customers = AppendTable(
            spark, f"{job_dir}/customers", schemas.SUBSCRIBERS
        )

    def prepare(
        self, customers: DataFrame, services: DataFrame, contracts: DataFrame
    ) -> DataFrame:
        parsed_tables = cleaning.parse_delivery(
            Delivery(customers, services, contracts)
        )
        return union_all(
            df.withColumn("source", lit(source))
            for source, df in parsed_tables._asdict().items()
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_rows = self._arrivals.write(batch_id, batch)
        join_inputs = [
            self._rows_to_join(source, new_rows, batch_id)
            for source in _COLUMNS_BY_TABLE
        ]
        any_is_new = greatest(*(f"new_in_{source}" for source in _COLUMNS_BY_TABLE))
        self._customers.write(
            batch_id, skew.join_all(join_inputs, "customer_id").filter(any_is_new)
        )

    def result(self) -> DataFrame:
        return self._customers.read()

    def _rows_to_join(
        self, source: str, new_rows: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return a stream's new rows plus its stored rows that match new rows in other streams."""
        from_source = col("source") == source
        is_new_column = f"new_in_{source}"
        dfs = [new_rows.filter(from_source).withColumn(is_new_column, lit(True))]
        if self._arrivals.existed_before(batch_id):
            join_keys = new_rows.filter(~from_source).select("customer_id").distinct()
            stored_rows = self._arrivals.read(before=batch_id).filter(from_source)
            matched_rows = skew.SkewAwareLookup(join_keys, "customer_id").seek(
                stored_rows, "semi"
            )
            dfs.append(matched_rows.withColumn(is_new_column, lit(False)))
        return union_all(dfs).select(
            "customer_id", *_COLUMNS_BY_TABLE[source], is_new_column
        )


def stream_clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three raw tables as separate streams and return the joined, typed customers."""
    return CustomerAssembly(
        spark, data_dir, make_scratch_path(spark, "customer-assembly")
    ).catch_up()
