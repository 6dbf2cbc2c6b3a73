"""End-to-end pipeline from a raw delivery to reports, newly fitted risk tiers and a tier summary."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.functions.churn import RISK_THRESHOLD_PERCENT
from ebbwatch.operators import risk, tenure_clusters
from ebbwatch.plans.cleaning import write_clean_table
from ebbwatch.plans.labels import read_cluster_labels, write_labels
from ebbwatch.plans.reports import write_all_reports
from ebbwatch.plans.risk import write_summary, write_tiers
from ebbwatch.sources import schemas
from ebbwatch.sources.delivery import RawPaths
from ebbwatch.sources.storage import make_scratch_path
from ebbwatch.sources.tables import read_parquet, check_output_paths, run_concurrently

logger = logging.getLogger(__name__)

STAGES = ("clean", "reports", "labels", "tiers", "summary")


@dataclass(frozen=True)
class ChurnPipeline:
    """Five-stage pipeline. Stages share only their stored outputs, so each can run separately.

    The clean table is `<cleaned_dir>/subscribers.parquet`. Downstream stages write to
    `<processed_dir>/<stage>`. Reports run concurrently with the three risk stages.
    """

    spark: SparkSession
    raw: RawPaths
    cleaned_dir: str
    processed_dir: str
    raw_format: str = "csv"
    overwrite: bool = False
    clusters_per_segment: int = tenure_clusters.CLUSTERS_PER_SEGMENT
    threshold_percent: int = RISK_THRESHOLD_PERCENT

    def run(self, stages: Sequence[str] = STAGES) -> None:
        """Run the given stages in pipeline order, validating their output paths before any starts."""
        unknown_stages = set(stages) - set(STAGES)
        if unknown_stages:
            raise ValueError(
                f"Unknown stages {sorted(unknown_stages)}. Use {', '.join(STAGES)}."
            )
        check_output_paths(
            self.spark, *map(self.path, stages), overwrite=self.overwrite
        )

        def run_in_order(**steps: Callable[[], None]) -> None:
            for stage, step in steps.items():
                if stage in stages:
                    step()
                    logger.info("Stage %s is stored in %s", stage, self.path(stage))

        run_in_order(clean=self.clean)
        run_concurrently(
            self.spark,
            [
                lambda: run_in_order(reports=self.reports),
                lambda: run_in_order(
                    labels=self.labels, tiers=self.tiers, summary=self.summary
                ),
            ],
        )

    def path(self, stage: str) -> str:
        if stage == "clean":
            return f"{self.cleaned_dir}/subscribers.parquet"
        return f"{self.processed_dir}/{stage}"

    def read_customers(self) -> DataFrame:
        return read_parquet(self.spark, self.path("clean"), schemas.SUBSCRIBERS)

    def read_clusters(self) -> DataFrame:
        return read_cluster_labels(self.spark, self.path("labels"))

    def read_tiers(self) -> DataFrame:
        return read_parquet(self.spark, self.path("tiers"))

    def clean(self) -> None:
        options = {"raw_format": self.raw_format, "overwrite": self.overwrite}
        write_clean_table(self.spark, self.raw, self.path("clean"), **options)

    def reports(self) -> None:
        write_all_reports(
            self.read_customers(), self.path("reports"), overwrite=self.overwrite
        )

    def labels(self) -> None:
        customers = self.read_customers()
        clusters = tenure_clusters.fit(
            customers,
            k=self.clusters_per_segment,
            threshold_percent=self.threshold_percent,
        )
        write_labels(customers, clusters, self.path("labels"), overwrite=self.overwrite)

    def tiers(self) -> None:
        customers = self.read_customers()
        clusters = self.read_clusters()
        write_tiers(customers, clusters, self.path("tiers"), overwrite=self.overwrite)

    def summary(self) -> None:
        tiers = self.read_tiers()
        customers = self.read_customers()
        write_summary(tiers, customers, self.path("summary"), overwrite=self.overwrite)


def churn_risk_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and return each active customer's tier and five family labels."""
    run_dir = make_scratch_path(spark, "churn-run")
    pipeline = ChurnPipeline(
        spark, data_dir, f"{run_dir}/cleaned", f"{run_dir}/processed", "parquet"
    )
    pipeline.run()
    return risk.explain_tiers(pipeline.read_tiers(), pipeline.read_clusters())
