"""Run the jobs and queries from the command line."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ebbwatch import plans, streaming
from ebbwatch.functions.churn import RISK_THRESHOLD_PERCENT
from ebbwatch.functions.segments import FAMILIES
from ebbwatch.operators.cleaning import clean_delivery
from ebbwatch.operators.tenure_clusters import CLUSTERS_PER_SEGMENT
from ebbwatch.plans import updates
from ebbwatch.plans.backfill import backfill_deliveries
from ebbwatch.plans.end_to_end import STAGES, ChurnPipeline
from ebbwatch.plans.export import export_descriptions
from ebbwatch.plans.labels import read_cluster_labels
from ebbwatch.plans.landing import load_raw_tables
from ebbwatch.plans.quality import validate_delivery
from ebbwatch.plans.refit import refit_family
from ebbwatch.plans.resumable import ResumablePipeline
from ebbwatch.plans.risk import write_tiers
from ebbwatch.session import start_session
from ebbwatch.sources import schemas
from ebbwatch.sources.csv_files import read_delivery_lines, read_landed_lines
from ebbwatch.sources.delivery import RAW_FORMATS, Delivery, RawPaths, read_delivery
from ebbwatch.sources.tables import (
    MissingColumnError,
    read_parquet,
    read_table,
    write_table,
)
from ebbwatch.sources.versions import SnapshotTable
from ebbwatch.streaming.cleaning import CustomerAssembly
from ebbwatch.streaming.contracts import ContractHistory, LatestContracts, StatusChanges
from ebbwatch.streaming.landing import CsvLanding
from ebbwatch.streaming.reports import DailyChurnNotices, LiveDashboard
from ebbwatch.streaming.risk import AdaptiveCenters, MessageScores

STREAM_JOBS = {
    "csv-landing": CsvLanding,
    "customer-assembly": CustomerAssembly,
    "contract-history": ContractHistory,
    "latest-contracts": LatestContracts,
    "status-changes": StatusChanges,
    "live-dashboard": LiveDashboard,
    "daily-churn-notices": DailyChurnNotices,
    "message-scores": MessageScores,
    "adaptive-centers": AdaptiveCenters,
}


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public `(spark, data_dir) -> DataFrame` functions, keyed by name."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    signature = {"spark": SparkSession, "data_dir": str, "return": DataFrame}
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if inspect.get_annotations(function) == signature and not name.startswith("_")
    }


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert the billing export to a delivery of free-text descriptions."""
    export_descriptions(spark, args.export_csv, args.raw_dir, overwrite=args.overwrite)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load landed CSV files as a Parquet delivery, quarantining malformed lines."""
    lines = read_landed_lines(spark, args.landing_dir)
    audit_df = load_raw_tables(lines, args.raw_dir, overwrite=args.overwrite)
    _show_counts(audit_df, "file_kind", "status")


def _screen(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split a delivery into valid customers and quarantined records."""
    delivery = read_delivery(spark, _raw(args), args.raw_format)
    _show_counts(
        validate_delivery(delivery, args.output, overwrite=args.overwrite), "status"
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run cleaning, reporting, labeling and risk scoring on a delivery."""
    pipeline = ChurnPipeline(
        spark,
        _raw(args),
        args.cleaned_dir,
        args.processed_dir,
        raw_format=args.raw_format,
        overwrite=args.overwrite,
        clusters_per_segment=args.clusters,
        threshold_percent=args.threshold,
    )
    pipeline.run(args.stages)
    if "summary" in args.stages:
        read_parquet(spark, pipeline.path("summary")).show()


def _refit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refit one segment family from a previous run, and rebuild the tiers and summary."""
    customers = read_table(spark, args.cleaned_dir, "subscribers")
    options = {
        "k": args.clusters,
        "threshold_percent": args.threshold,
        "overwrite": args.overwrite,
    }
    refit_family(customers, args.family, args.processed_dir, **options)
    read_parquet(spark, f"{args.processed_dir}/summary").show()


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume the pipeline for a delivery and show its summary."""
    centers = (
        read_parquet(spark, args.centers, schemas.TENURE_CENTERS)
        if args.centers
        else None
    )
    ResumablePipeline(
        spark, _raw(args), args.run_dir, centers, args.raw_format
    ).summary().show()


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a delivery's active customers by risk tier, using labels from a previous run."""
    clusters = read_cluster_labels(spark, args.labels_dir)
    customers = clean_delivery(read_delivery(spark, _raw(args), args.raw_format))
    tiers = write_tiers(customers, clusters, args.output, overwrite=args.overwrite)
    _show_counts(tiers, "risk_tier")


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill risk tiers from one delivery's three files, quarantining invalid records."""
    paths = {kind: getattr(args, kind) for kind in Delivery._fields}
    lines = read_delivery_lines(spark, args.name, paths)
    clusters = read_cluster_labels(spark, args.labels_dir)
    backfill_deliveries(lines, clusters, args.output, overwrite=args.overwrite).show()


def _create_base(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create a customer base table from a cleaned table."""
    updates.create_base(
        read_parquet(spark, args.clean_table, schemas.SUBSCRIBERS), args.base
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean a delivery and upsert it into a customer base table."""
    delivery = read_delivery(spark, _raw(args), args.raw_format)
    _show_counts(
        updates.merge_delivery(SnapshotTable(spark, args.base), delivery), "change"
    )


def _apply_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a customer base table from each customer's latest contract message."""
    messages = read_parquet(spark, args.feed, schemas.CONTRACT_FEED)
    base = SnapshotTable(spark, args.base)
    unmatched = SnapshotTable(spark, args.unmatched)
    updates.apply_feed(base, messages, unmatched)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a directory of Parquet tables."""
    result = find_queries()[args.name](spark, args.data_dir)
    if args.output:
        write_table(result, args.output, overwrite=args.overwrite)
    else:
        result.show(truncate=False)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    job = STREAM_JOBS[args.name](spark, args.data_dir, args.job_dir)
    job.start(args.every).awaitTermination()


def _raw(args: argparse.Namespace) -> RawPaths:
    if not args.files:
        return args.raw_dir
    return [
        path if ":/" in path else posixpath.join(args.raw_dir, path)
        for path in args.files
    ]


def _show_counts(df: DataFrame, *keys: str) -> None:
    df.groupBy(*keys).count().orderBy(*keys).show()


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a Spark setting of the form KEY=VALUE"
        )
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ebbwatch", description=__doc__)
    parser.add_argument(
        "--conf", type=_setting, action="append", default=[], metavar="KEY=VALUE"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *arg_names: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for arg_name in arg_names:
            subparser.add_argument(arg_name)
        return subparser

    export = add_command("export", _export, "export_csv", "raw_dir")
    load = add_command("load", _load, "landing_dir", "raw_dir")
    screen = add_command("screen", _screen, "raw_dir", "output")

    run = add_command("run", _run, "raw_dir", "cleaned_dir", "processed_dir")
    run.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    refit = add_command("refit", _refit, "cleaned_dir", "processed_dir")
    refit.add_argument("family", choices=FAMILIES)
    for fit_parser in (run, refit):
        fit_parser.add_argument(
            "--clusters", type=int, help="tenure clusters per segment"
        )
        fit_parser.add_argument(
            "--threshold", type=int, help="churn percentage that marks a risk"
        )
        fit_parser.set_defaults(
            clusters=CLUSTERS_PER_SEGMENT, threshold=RISK_THRESHOLD_PERCENT
        )

    resume = add_command("resume", _resume, "raw_dir", "run_dir")
    resume.add_argument(
        "--centers", help="Parquet table of centers to use in place of a fit"
    )
    score = add_command("score", _score, "raw_dir", "labels_dir", "output")
    backfill = add_command(
        "backfill", _backfill, "name", *Delivery._fields, "labels_dir", "output"
    )

    add_command("create-base", _create_base, "clean_table", "base")
    merge = add_command("merge", _merge, "raw_dir", "base")
    add_command("apply-feed", _apply_feed, "feed", "base", "unmatched")

    query_names = sorted(find_queries())
    query = add_command("query", _query)
    query.add_argument(
        "name", choices=query_names, metavar="name", help=", ".join(query_names)
    )
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="store the whole result here instead of showing its start"
    )

    stream = add_command("stream", _stream)
    stream.add_argument(
        "name", choices=STREAM_JOBS, metavar="name", help=", ".join(STREAM_JOBS)
    )
    stream.add_argument("data_dir")
    stream.add_argument("job_dir")
    stream.add_argument(
        "--every", help='keep running, and look for input e.g. every "5 minutes"'
    )

    for subparser in (screen, run, resume, score, merge):
        subparser.add_argument("--raw-format", choices=RAW_FORMATS, default="csv")
        subparser.add_argument(
            "--files",
            nargs=3,
            metavar=("CUSTOMERS", "SERVICES", "CONTRACTS"),
            help="the delivery's own three paths, either within raw_dir or absolute",
        )
    for subparser in (export, load, screen, run, refit, score, backfill, query):
        subparser.add_argument(
            "--overwrite", action="store_true", help="replace existing outputs"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, or the one configured by `spark-submit`."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ebbwatch").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or start_session(dict(args.conf))
    try:
        args.action(spark, args)
    except (FileExistsError, FileNotFoundError, MissingColumnError) as error:
        raise SystemExit(str(error)) from error
