"""Base class for streaming jobs, handling file sources, checkpointing and triggers."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ebbwatch.sources import schemas
from ebbwatch.sources.tables import require_input

# Cap the files per micro-batch so an interruption loses little work while processing a backlog.
FILES_PER_BATCH = 10_000

# Late files keep their modification time when moved into the source directory.
# By default, Spark would skip those more than a week old.
_MAX_FILE_AGE = "3650000d"


class StreamJob(ABC):
    """Streams the `inputs` tables from `data_dir`, storing its tables and checkpoint in `job_dir`.

    A job restarted with the same `job_dir` resumes from its checkpoint.
    """

    inputs: tuple[str, ...] = ("contract_feed",)

    def __init__(self, spark: SparkSession, data_dir: str, job_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.job_dir = job_dir

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply stateless transformations. Takes one stream per entry in `inputs`."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write a prepared micro-batch. On restart, Spark replays any uncommitted batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self, interval: str | None = None, files_per_batch: int = FILES_PER_BATCH
    ) -> StreamingQuery:
        """Poll for new files every `interval`, or if unset, process available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(
                *(self.read_stream(name, files_per_batch) for name in self.inputs)
            )
            .writeStream.foreachBatch(self.process)
            .queryName(f"{type(self).__name__} in {self.job_dir}")
            .option("checkpointLocation", f"{self.job_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Process all available input and return the result."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        return self.result()

    def read_stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read `<data_dir>/<name>.parquet` as a stream of its existing and new files."""
        require_input(self.spark, f"{self.data_dir}/{name}.parquet")
        reader = self.spark.readStream.schema(schemas.TABLES[name])
        # Use a glob pattern so the path can be either a single file or a directory.
        pattern = f"{self.data_dir}/{{{name}.parquet}}"
        options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": _MAX_FILE_AGE}
        return reader.options(**options).parquet(pattern)
