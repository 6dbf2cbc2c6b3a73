"""Ingest CSV lines incrementally as new files arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.operators import landing
from ebbwatch.operators.landing import FILE_KEY
from ebbwatch.sources.schemas import FILE_FIELDS
from ebbwatch.sources.storage import make_scratch_path, scratch_table
from ebbwatch.sources.tables import run_concurrently
from ebbwatch.streaming.job import StreamJob
from ebbwatch.streaming.sinks import AppendTable, UpsertTable

_QUARANTINE_SCHEMA = (
    "file_name string, file_kind string, line_no int, line_text string, status string"
)
_LINE_COUNTS_SCHEMA = """
    file_name string, file_kind string, total_lines bigint, loaded_lines bigint,
    rejected_lines bigint, skipped_lines bigint
"""


class CsvLanding(StreamJob):
    """Appends valid lines to `records[kind]`, quarantines invalid ones and counts lines by file."""

    inputs = ("csv_lines",)

    def __init__(self, spark: SparkSession, data_dir: str, job_dir: str):
        super().__init__(spark, data_dir, job_dir)
        self.records = {
            kind: AppendTable(
                spark,
                f"{job_dir}/{kind}",
                ", ".join(f"{field} string" for field in fields),
            )
            for kind, fields in FILE_FIELDS.items()
        }
        self.quarantine = AppendTable(
            spark, f"{job_dir}/quarantine", _QUARANTINE_SCHEMA
        )
        self._files = UpsertTable(
            spark, f"{job_dir}/files", _LINE_COUNTS_SCHEMA, _sum_line_counts
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        return landing.keep_only_rejected_text(landing.classify_lines(lines))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_table(batch) as lines:
            outputs = [
                *(
                    (table, landing.records(lines, kind))
                    for kind, table in self.records.items()
                ),
                (self.quarantine, landing.rejected_lines(lines)),
                (self._files, landing.count_lines_by_file(lines)),
            ]
            writes = [partial(table.write, batch_id, df) for table, df in outputs]
            run_concurrently(self.spark, writes)

    def result(self) -> DataFrame:
        return self._files.read()


def _sum_line_counts(counts: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in counts.drop(*FILE_KEY).columns]
    return counts.groupBy(FILE_KEY).agg(*sums)


def stream_csv_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV lines and return loaded, rejected and skipped line counts per file."""
    return CsvLanding(
        spark, data_dir, make_scratch_path(spark, "csv-landing")
    ).catch_up()
