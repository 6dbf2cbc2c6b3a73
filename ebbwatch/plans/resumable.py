"""Pipeline from a raw delivery to the tier summary that can resume after any interruption."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import labels, risk, tenure_clusters
from ebbwatch.plans.cleaning import write_clean_table
from ebbwatch.plans.risk import write_tiers
from ebbwatch.sources.delivery import RawPaths
from ebbwatch.sources.tables import read_parquet, write_table
from ebbwatch.sources.versions import VersionedOutput


class ResumablePipeline:
    """Run the `clean`, `labels`, `tiers` and `summary` stages, writing each to `<run_dir>/<stage>`.

    Each stage method runs any incomplete stages it needs, then returns its stored table. An
    interrupted stage is rerun in a new directory. Use one `run_dir` per delivery: its contents are
    immutable once all stages have completed.

    Clusters come from `centers` if provided, otherwise they are fitted on the delivery.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: RawPaths,
        run_dir: str,
        centers: DataFrame | None = None,
        raw_format: str = "csv",
    ):
        self._spark = spark
        self._raw = raw
        self._run_dir = run_dir
        self._centers = centers
        self._raw_format = raw_format

    def clean(self) -> DataFrame:
        return self._stored("clean", self._write_clean)

    def labels(self) -> DataFrame:
        return self._stored("labels", self._write_labels)

    def tiers(self) -> DataFrame:
        return self._stored("tiers", self._write_tiers)

    def summary(self) -> DataFrame:
        return self._stored("summary", self._write_summary)

    def _stored(self, stage: str, write_fn: Callable[[str], None]) -> DataFrame:
        output = VersionedOutput(self._spark, f"{self._run_dir}/{stage}")
        return read_parquet(self._spark, output.write_once(0, write_fn))

    def _write_clean(self, path: str) -> None:
        write_clean_table(self._spark, self._raw, path, raw_format=self._raw_format)

    def _write_labels(self, path: str) -> None:
        if self._centers is None:
            clusters = tenure_clusters.fit(self.clean())
        else:
            clusters = labels.label_centers(self.clean(), self._centers)
        write_table(clusters, path)

    def _write_tiers(self, path: str) -> None:
        write_tiers(self.clean(), self.labels(), path)

    def _write_summary(self, path: str) -> None:
        write_table(risk.summarize_tiers(self.tiers(), self.clean()), path)
