"""How the backfill job lays out the outputs of many deliveries."""

import pyarrow.parquet as pq
from pyspark.sql.functions import col, count_if

from ebbwatch.functions.churn import TIERS
from ebbwatch.plans.backfill import OUTPUTS, backfill_deliveries
from ebbwatch.plans.labels import read_labelled_base
from tests.comparing import assert_same_rows
from tests.conftest import TASKS
from tests.tables import frame


def make_landed_lines(session, customers_by_delivery):
    """Lines made up for the test, with one broken line per customer, mixed over four tasks."""
    lines = [
        {
            "file_name": f"{name}/{kind}.csv",
            "file_kind": kind,
            "line_no": no + 2,
            "line_text": text,
        }
        for name, customers in customers_by_delivery.items()
        for no in range(customers)
        for kind, text in [
            ("customers", f"c{no},Female"),
            ("customers", f'c{no},"Male'),
            ("services", f"c{no},Phone service,DSL"),
            (
                "contracts",
                f"c{no},Is subscribed for {no % 80} months,One year Mailed check,9.5",
            ),
        ]
    ]
    numbered = [line | {"line_id": line_id} for line_id, line in enumerate(lines)]
    return frame(session, "csv_lines", numbered).repartition(4)


def test_files_do_not_multiply_with_deliveries_and_tasks(cluster, odd_dir, tmp_path):
    sizes = {f"day-{no}": 30 + no for no in range(8)}
    clusters = read_labelled_base(cluster, odd_dir).clusters
    folder = tmp_path / "out"
    ledger = backfill_deliveries(
        make_landed_lines(cluster, sizes), clusters, str(folder)
    )

    for name in OUTPUTS:
        files = list((folder / name).rglob("*.parquet"))
        assert len(files) < len({file.parent for file in files}) + TASKS
        stored = cluster.read.parquet(f"{folder}/{name}")
        assert_same_rows(stored.groupBy("delivery").count(), list(sizes.items()))
    tiers = cluster.read.parquet(f"{folder}/tiers").groupBy("delivery")
    assert_same_rows(
        ledger.select("delivery", "no_risk", "low_risk", "medium_risk", "high_risk"),
        tiers.agg(*(count_if(col("risk_tier") == tier) for tier in TIERS)),
    )


def test_a_large_delivery_is_written_by_many_tasks(cluster, odd_dir, tmp_path):
    clusters = read_labelled_base(cluster, odd_dir).clusters
    folder = tmp_path / "out"
    backfill_deliveries(
        make_landed_lines(cluster, {"large": 3000}), clusters, str(folder)
    )

    for name in OUTPUTS:
        rows = [
            pq.read_metadata(file).num_rows
            for file in (folder / name).rglob("*.parquet")
        ]
        assert sum(rows) == 3000
        assert max(rows) / sum(rows) < 2 / TASKS
