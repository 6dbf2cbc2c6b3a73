"""Small input tables for tests. All customer records and malformed strings are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ebbwatch.functions.segments import SEGMENTS
from ebbwatch.sources.schemas import TABLES

RESELLER = "reseller"

CONTRACTS = ["Month-to-month", "One year", "Two year"]
PAYMENT_METHODS = [
    "Electronic check",
    "Mailed check",
    "Bank transfer (automatic)",
    "Credit card (automatic)",
]

_LONG_NOTE = 'note: "call back", C:\\dir, \N{SNOWMAN} ' * 300

_CUSTOMER_TEXTS = [
    None,
    "",
    "Male",
    "FEMALE SENIOR",
    "female with partner and dependents",
    "Male senior and uncertain dependents",
    "Male with dependents",
    "no dependents, seniority unknown",
    "Male and uncertain\N{NO-BREAK SPACE}dependents",
    "\N{FULLWIDTH LATIN CAPITAL LETTER F}emale \N{LATIN SMALL LETTER LONG S}enior",
    f"Male {_LONG_NOTE} business partner is female",
    "Male\nsenior\r\nwith partner",
]
_PHONE_TEXTS = [
    None,
    " ",
    "None",
    "Phone service",
    "PHONE SERVICE WITH MULTIPLE LINES",
    "phone",
]
_INTERNET_TEXTS = [
    None,
    "",
    "\t",
    "None",
    "DSL",
    "dsl with online backup",
    "Fiber optic with online security, tech support, streaming tv",
    "Fiber optic without extras",
    "DSL, nonetheless",
    "DSL with device protection, streaming movies,,",
    f"DSL {_LONG_NOTE}",
]
_SUBSCRIPTION_TEXTS = [
    None,
    " ",
    "On hold after 5 months at a monthly cost of 20.5",
    "Was subscribed, and is subscribed again for 3 months at a monthly cost of 24.005",
    "WAS SUBSCRIBED FOR 12 MONTHS AT A MONTHLY COST OF 30.5",
    "Is subscribed for 1 month at a monthly cost of 70",
    "Is subscribed for 2147483647 months at a monthly cost of -5.5",
    "Was subscribed for 2147483648 months at a monthly cost of 70,5",
    "Is subscribed for 000000000012\tmonths at a monthly cost of\v48.0",
    "Is subscribed for \N{FULLWIDTH DIGIT FIVE} months at a monthly cost of 96.01",
    f"Is subscribed for 7 months at a monthly cost of {'9' * 400}.5",
    f"{'7' * 9000} {_LONG_NOTE} Was subscribed for 4 months, monthly cost of 1.25, 9 months",
]
_CONTRACT_TEXTS = [
    None,
    "Prepaid Gift voucher",
    "two year, before that month-to-month; MAILED CHECK or electronic check",
    "One year Credit card automatic",
    "One year Mailed chec\N{KELVIN SIGN} PAPERLESS BILLING",
]
_TOTAL_CHARGE_TEXTS = [
    None,
    " ",
    "n/a",
    "$70.5",
    "70,5",
    " -12.50 ",
    "7",
    "1e3",
    "5.",
    "8\n",
    "9" * 400,
]
_EDGE_CASE_CSV_LINES = [
    "",
    "customerID,again",
    ",",
    '"",x',
    ",,,",
    "a,1",
    'a,""',
    '"a ""b"", c", ',
    'a,"unclosed',
    'a,lost"',
    'a,"x"y',
    "a,None,None",
    'a,"back\\","slash"',
    'a,"two\nlines",-7',
    "a,2147483648,1.5,9223372036854775808",
    'a,"-12",007,',
    "a,b,c,d,e",
    'a,"' + _LONG_NOTE.replace('"', '""') + '"',
    "a" + ",1" * 20,
]


def make_subscriber(**overrides) -> dict:
    defaults = (
        "c",
        0,
        "Male",
        0,
        0,
        0,
        1,
        10,
        20.0,
        200.0,
        "Month-to-month",
        "Mailed check",
    )
    return dict(zip(TABLES["subscribers"].names, defaults)) | overrides


def make_message(
    feed_id: int, day_offset: float, status: str = "Is", months: int = 10, **overrides
) -> dict:
    changed_at = datetime(2025, 1, 1) + timedelta(days=day_offset)
    return {
        "feed_id": feed_id,
        "customer_id": "c",
        "subscription_description": _format_subscription(status, months, 20.0),
        "contract_description": "Month-to-month Mailed check",
        "total_charges": "200.0",
        "changed_at": changed_at,
        "received_at": changed_at,
    } | overrides


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, rows), TABLES[table])


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    for table, rows in tables.items():
        write_rows(data_dir / f"{table}.parquet", table, rows)
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build all input tables with many nulls, duplicates, conflicts, ties, outliers and a hot key."""
    rng = random.Random(7)
    customer_ids = [f"c{i}" for i in range(120)] + [
        "C1",
        "c1 ",
        "\N{SNOWMAN}",
        RESELLER,
    ]

    def make_raw_rows(make_row, num_hot_key_rows: int) -> list[dict]:
        keys = rng.sample(customer_ids, 115) + rng.sample(customer_ids, 10)
        keys += [None, None, "", *[RESELLER] * num_hot_key_rows]
        return shuffle_with_duplicates(
            [{"customer_id": key, **make_row(rng)} for key in keys]
        )

    def shuffle_with_duplicates(rows: list[dict]) -> list[dict]:
        return rng.sample(rows, len(rows)) + rng.choices(rows, k=len(rows) // 10)

    subscriber_ids = (
        customer_ids[60:] + [f"b{i}" for i in range(500)] + ["", *[RESELLER] * 150]
    )
    feed_customer_ids = customer_ids[90:] + ["stranger", "", None] + [RESELLER] * 15
    return {
        "account_extract": [
            _random_account(rng, row_no * 5, customer_ids) for row_no in range(250)
        ],
        "raw_customers": make_raw_rows(_random_customer_text, 2),
        "raw_services": make_raw_rows(_random_service_texts, 2),
        "raw_contracts": make_raw_rows(_random_contract_texts, 40),
        "subscribers": shuffle_with_duplicates(
            [_random_subscriber(rng, key) for key in subscriber_ids]
        ),
        "contract_feed": shuffle_with_duplicates(
            [_random_message(rng, i, feed_customer_ids) for i in range(400)]
        ),
        "csv_lines": _random_csv_lines(rng),
        "tenure_centers": _centers(rng),
    }


def _to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table]))


def _format_subscription(status: str, months: int, cost: float) -> str:
    return f"{status} subscribed for {months} months at a monthly cost of {cost}"


def _sample_with_edge_cases(
    rng: random.Random, typical_value: object, edge_cases: list
) -> object:
    return typical_value if rng.random() < 0.75 else rng.choice(edge_cases)


def _random_cost(rng: random.Random) -> float:
    return rng.randrange(1000, 12000) / 100


def _random_customer_text(rng: random.Random) -> dict:
    return {"customer_description": rng.choice(_CUSTOMER_TEXTS)}


def _random_service_texts(rng: random.Random) -> dict:
    return {
        "phone_description": rng.choice(_PHONE_TEXTS),
        "internet_description": rng.choice(_INTERNET_TEXTS),
    }


def _random_contract_texts(rng: random.Random) -> dict:
    subscription = _format_subscription(
        rng.choice(["Is", "Was"]), rng.randrange(70), _random_cost(rng)
    )
    contract = f"{rng.choice(CONTRACTS)} {rng.choice(PAYMENT_METHODS)}"
    return {
        "subscription_description": _sample_with_edge_cases(
            rng, subscription, _SUBSCRIPTION_TEXTS
        ),
        "contract_description": _sample_with_edge_cases(rng, contract, _CONTRACT_TEXTS),
        "total_charges": _sample_with_edge_cases(
            rng, str(_random_cost(rng)), _TOTAL_CHARGE_TEXTS
        ),
    }


def _random_account(rng: random.Random, row_no: int, customer_ids: list[str]) -> dict:
    flags = {
        name: _sample_with_edge_cases(
            rng, rng.choice(["Yes", "No"]), [None, "", "yes", "Yes ", "Not offered"]
        )
        for name in TABLES["account_extract"].names
    }
    return flags | {
        "row_no": row_no,
        "customer_id": _sample_with_edge_cases(
            rng, rng.choice(customer_ids), [None, "", " ", '"', "#1", "a,b"]
        ),
        "gender": _sample_with_edge_cases(
            rng, rng.choice(["Male", "Female"]), [None, "", "female", "x\ny"]
        ),
        "senior_citizen": rng.choice([0, 1, 9, None]),
        "internet_service": rng.choice(
            ["DSL", "No", "no", None, "Cable, shared", 'a "b"\\']
        ),
        "tenure": _sample_with_edge_cases(
            rng, rng.randrange(70), [None, -3, 2147483647]
        ),
        "monthly_charges": _sample_with_edge_cases(
            rng, _random_cost(rng), [None, 70.0, -5.25, 0.00025, 1.2e7, 3e17]
        ),
        "total_charges": rng.choice(["", "None", *_TOTAL_CHARGE_TEXTS]),
        "contract": _sample_with_edge_cases(
            rng, rng.choice(CONTRACTS), [None, "Prepaid", "one year"]
        ),
        "payment_method": _sample_with_edge_cases(
            rng, rng.choice(PAYMENT_METHODS), [None, "Unknown", "Mailed check "]
        ),
    }


def _random_subscriber(rng: random.Random, customer_id: str) -> dict:
    months = rng.randrange(80)
    return {
        "customer_id": customer_id,
        "churn": _sample_with_edge_cases(
            rng, int(rng.random() < (0.8 if months < 25 else 0.2)), [None, 0, 1]
        ),
        "gender": _sample_with_edge_cases(
            rng, rng.choice(["Male", "Female"]), ["male", "All", "Male"]
        ),
        "senior": _sample_with_edge_cases(rng, rng.randrange(2), [0, 9]),
        "partner": rng.randrange(2),
        "dependents": rng.randrange(2),
        "amount_services": _sample_with_edge_cases(
            rng, rng.randrange(1, 5), [0, -1, 7, 8, 18]
        ),
        "months_subscribed": _sample_with_edge_cases(
            rng, months, [None, -7, -1, 0, 240, 241, 999, 2147483647]
        ),
        "monthly_cost": _sample_with_edge_cases(
            rng, _random_cost(rng), [None, -3.5, 0.0, 24.0, 24.5, 48.0, 96.0, 96.5]
        ),
        "total_charges": _sample_with_edge_cases(
            rng, _random_cost(rng), [None, -0.005, 1.005, 12345678.9, 0.125]
        ),
        "contract_type": _sample_with_edge_cases(
            rng, rng.choice(CONTRACTS), ["Unknown", "All", "one year"]
        ),
        "payment_method": _sample_with_edge_cases(
            rng, rng.choice(PAYMENT_METHODS), ["Unknown", "Mailed check", ""]
        ),
    }


def _random_message(rng: random.Random, feed_id: int, customer_ids: list[str]) -> dict:
    day_offset = rng.choice(
        [0, 30.99999, 31, 95.1, 96, 270.1, 364.5, 365]
    ) + rng.choice([0, 0, 3])
    row = make_message(
        feed_id,
        day_offset,
        customer_id=rng.choice(customer_ids),
        **_random_contract_texts(rng),
    )
    week = timedelta(days=7)
    edge_case_delays = [-week, week, week + timedelta.resolution, 5 * week]
    delay = _sample_with_edge_cases(rng, timedelta(minutes=2), edge_case_delays)
    return row | {"received_at": row["changed_at"] + delay}


def _random_csv_lines(rng: random.Random) -> list[dict]:
    lines = [
        {"file_name": name, "file_kind": kind, "line_no": line_no, "line_text": text}
        for kind in ("customers", "services", "contracts", "accounts", "invoices")
        for name, texts in (
            ("whole.csv", _EDGE_CASE_CSV_LINES),
            ("part.csv", rng.sample(_EDGE_CASE_CSV_LINES, 9)),
        )
        for line_no, text in enumerate(["id,first line", *texts], start=1)
    ]
    return [line | {"line_id": line_id} for line_id, line in enumerate(lines)]


def _centers(rng: random.Random) -> list[dict]:
    segments = [segment[:2] for segment in SEGMENTS if segment.name != "Two year"]
    edge_case_centers = [
        -1e300,
        -4.0,
        10.0,
        10.0,
        12.0,
        0.1,
        1.9,
        240.5,
        600.0,
        1398.0,
        1e300,
    ]
    centers = [
        {"family": family, "segment": segment, "center": center}
        for family, segment in [*segments, ("region", "north")]
        for center in [rng.randrange(160) / 2 for _ in range(6)]
        + rng.sample(edge_case_centers, 6)
    ]
    rng.shuffle(centers)
    return [center | {"center_id": i - 5} for i, center in enumerate(centers)]
