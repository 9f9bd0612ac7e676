"""Small data folders full of edge cases. Every value here is made up for the tests.

A third of the rows belong to one customer, times fall on and just off the limits that the jobs
care about, and the text includes deliberately corrupted numbers, quotes and headers.
"""

import math
import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from holdfast import schema
from holdfast.sources.tables import TABLE_SCHEMAS

HOUSE_ACCOUNT = "AAA-0000000"
EDGE_CASE_IDS = [
    None,
    "007",
    "7",
    " 7",
    "7 ",
    " ",
    "é-1",
    "É-1",
    '"q",1',
    "#1",
    "a\\",
    "📞",
    "～0",
    "null",
]
EDGE_CASE_IDS += [f"C-{number:03d}" for number in range(25)]
EDGE_CASE_NUMBERS = [
    None,
    " ",
    "12.7",
    "-0.9",
    "1e12",
    "1e999",
    "2147483647.9",
    "2147483648",
    "+5",
    "5.",
]
EDGE_CASE_NUMBERS += [
    "-2147483648.5",
    "9223372036854775808",
    ".5",
    " 3 ",
    "4\t",
    "1 234.5",
    "1,234.5",
]
EDGE_CASE_NUMBERS += [
    "NaN",
    "Infinity",
    "1d",
    "0x1p3",
    "１２",
    "1_000",
    "-0",
    "\x013",
    "3 ",
    "1e",
    ".",
]
EDGE_CASE_FLAGS = [
    None,
    " ",
    "yes",
    "Yes ",
    "1",
    "0.5",
    "3e9",
    "No phone service",
    "No internet service",
]
EDGE_CASE_FLAGS += ['see "note", a\\b ' * 300, "Ｙｅｓ", "Male"]
EDGE_CASE_CATEGORIES = [
    None,
    " ",
    "_",
    "dsl",
    "Fiber_optic",
    "a.b`c",
    'Voucher, "gift"',
]
EDGE_CASE_CATEGORIES += ["📞", "～", "É", "é"]

# The second time does not exist on clocks in the United States, which skip that hour.
START = datetime(2025, 3, 2, 2, 30)
TIMES = [START + timedelta(days=days) for days in (0, 7, 7.25, 14, 21, 30, 37, 60)]
ONE_MICROSECOND = timedelta(microseconds=1)
DELAYS = [
    timedelta(days=days) + tick * ONE_MICROSECOND
    for days in (0, 1, 7, 14)
    for tick in (-1, 0, 1)
]


def make_customer(**changes) -> dict:
    """A valid customer record with some values changed."""
    record = dict.fromkeys(schema.CUSTOMER_COLUMNS, "No")
    record |= {
        "customerid": "C-1",
        "gender": "Male",
        "seniorcitizen": "0",
        "tenure": "12",
    }
    record |= {
        "internetservice": "DSL",
        "contract": "One year",
        "paymentmethod": "Credit card",
    }
    return record | {"monthlycharges": "50.0", "totalcharges": "600.0"} | changes


def write_tables(folder: Path, models_from: str, **tables: list[dict]) -> str:
    """Write a data folder in which the tables that are not given are empty."""
    folder.mkdir(exist_ok=True)
    schemas = {name: to_arrow_schema(layout) for name, layout in TABLE_SCHEMAS.items()}
    schemas["orders"] = pq.read_schema(f"{models_from}/orders.parquet")
    for name, layout in schemas.items():
        table = pa.Table.from_pylist(tables.get(name, []), layout)
        pq.write_table(table, folder / f"{name}.parquet")
    for name in {"saved_models", "supplied_models"} - set(tables):
        shutil.copyfile(f"{models_from}/{name}.parquet", folder / f"{name}.parquet")
    return str(folder)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """The rows of every table but the models."""
    draw = random.Random(seed)
    runs = _runs(draw)
    return {
        "customer_extract": _number_and_shuffle(
            draw, [_random_customer(draw) for _ in range(90)]
        ),
        "customer_drops": _number_and_shuffle(
            draw, _generate_customer_deliveries(draw)
        ),
        "csv_lines": _generate_csv_lines(draw),
        "feature_rows": _features(draw),
        "prediction_runs": runs,
        "loaded_predictions": [
            *draw.choices(runs, k=len(runs)),
            {"customerid": "lost"},
        ],
        "churn_outcomes": _generate_reviews(draw),
        "orders": _generate_orders(draw),
    }


def _random_customer_id(draw: random.Random) -> str | None:
    return HOUSE_ACCOUNT if draw.random() < 1 / 3 else draw.choice(EDGE_CASE_IDS)


def _random_customer(draw: random.Random) -> dict:
    dirt = draw.choice([0, 0, 0.05, 0.5])

    def pick(usual: list, odd: list):
        return draw.choice(odd if draw.random() < dirt else usual)

    return make_customer(
        customerid=_random_customer_id(draw),
        gender=pick(["Male", "Female"], EDGE_CASE_FLAGS),
        seniorcitizen=pick(["0", "1"], EDGE_CASE_NUMBERS),
        **{name: pick(["Yes", "No"], EDGE_CASE_FLAGS) for name in schema.FLAGS},
        **{
            name: pick(["0", "12", "60"], EDGE_CASE_NUMBERS) for name in schema.MEASURES
        },
        **{
            name: pick(list(usual), EDGE_CASE_CATEGORIES)
            for name, usual in schema.EXPECTED_CATEGORIES.items()
        },
    )


def _number_and_shuffle(draw: random.Random, rows: list[dict]) -> list[dict]:
    numbered = [row | {"row_id": 3 * number - 10} for number, row in enumerate(rows)]
    return draw.sample(numbered, len(numbered))


def _generate_customer_deliveries(draw: random.Random) -> list[dict]:
    def delivered(drop_ts: datetime, record: dict) -> dict:
        exported_at = draw.choice([None, *(drop_ts - delay for delay in DELAYS)])
        return {"drop_ts": drop_ts, "exported_at": exported_at} | record

    rows = [
        delivered(drop_ts, _random_customer(draw))
        for drop_ts in TIMES[:4]
        for _ in range(70)
    ]
    rows += [
        delivered(
            draw.choice(TIMES[:4]), make_customer(customerid=_random_customer_id(draw))
        )
        for _ in range(60)
    ]
    rows += [row | {"drop_ts": TIMES[3]} for row in draw.sample(rows, 60)]
    first = [row for row in rows if row["drop_ts"] == TIMES[0]]
    rows += [row | {"drop_ts": TIMES[4]} for row in reversed(first)]
    rows += [row | {"drop_ts": TIMES[5]} for row in [*first, first[0]]]
    rows += [
        delivered(TIMES[6], make_customer(totalcharges=" ", monthlycharges="1e300"))
    ]
    standard = [
        {
            name: usual[i % len(usual)]
            for name, usual in schema.EXPECTED_CATEGORIES.items()
        }
        for i in range(4)
    ]
    return rows + [
        delivered(TIMES[7], make_customer(customerid=str(2**31 + i), **categories))
        for i, categories in enumerate(standard)
    ]


def _generate_csv_lines(draw: random.Random) -> list[dict]:
    standard = ",".join(schema.CUSTOMER_COLUMNS)
    headers = {
        "standard.csv": standard,
        "_marked.csv": '\ufeff"CustomerID",TENURE,gender',
        "repeats.csv": 'tenure,customerid,Tenure,,"a,""b",,İ, gender',
        "keyless.csv": "gender,tenure",
        "broken.csv": 'customerid,"tenure',
        "empty_header.csv": "",
        "one_column.csv": "customerid",
    }
    fields = [
        "",
        '""',
        "007",
        " x ",
        '"a,b"',
        '"say ""hi"""',
        "a\\",
        '"a\\"',
        'a"b',
        '"a"b',
    ]
    fields += ['"', "é", '""""', '"' + 'long, ""text"" ' * 2000 + '"', "\ufeffx"]
    rows = [{"file_name": "only_header.csv", "line_no": 5, "line_text": standard}]
    for name, header in headers.items():
        data = [
            ",".join(draw.choices(fields, k=draw.choice([1, 2, 3, 3, 8])))
            for _ in range(40)
        ]
        texts = [
            header,
            *data,
            "",
            header,
            "\ufeff" + header,
            ",".join(make_customer().values()),
        ]
        rows += [
            {"file_name": name, "line_no": 2 * i - 3, "line_text": text}
            for i, text in enumerate(texts)
        ]
    return draw.sample(rows, len(rows))


def _features(draw: random.Random) -> list[dict]:
    def value(name: str):
        if name in schema.MEASURES:
            odd = draw.choice([None, math.nan, math.inf, -math.inf, -0.5, 40.0])
            return odd if draw.random() < 0.06 else draw.random()
        return None if draw.random() < 0.005 else draw.choice([0, 1])

    rows = [{name: value(name) for name in schema.FEATURES} for _ in range(120)]
    return [
        row | {"customerid": _random_customer_id(draw)}
        for row in [*rows, *rows[:30], *[rows[0]] * 30]
    ]


def _runs(draw: random.Random) -> list[dict]:
    def probability(run_ts: datetime) -> float | None:
        usual = [
            None,
            0.0,
            0.5,
            0.5,
            0.5,
            1.0,
            -1.0,
            1.25,
            1e-300,
            draw.random(),
            draw.random(),
        ]
        return None if run_ts == TIMES[3] else draw.choice(usual)

    return [
        {
            "run_ts": run_ts,
            "customerid": _random_customer_id(draw),
            "prediction": draw.choice([0, 0, 1, 1, 1, 1, 2, None]),
            "churn_probability": probability(run_ts),
        }
        for run_ts in TIMES
        for _ in range(1 if run_ts == TIMES[5] else 60)
    ]


def _generate_reviews(draw: random.Random) -> list[dict]:
    rows = []
    for _ in range(90):
        after = (
            timedelta(days=draw.choice([0, 3, 30]))
            + draw.choice([-1, 0, 1]) * ONE_MICROSECOND
        )
        observed_at = draw.choice(TIMES) + after
        rows.append(
            {
                "customerid": _random_customer_id(draw),
                "observed_at": None if draw.random() < 0.05 else observed_at,
                "reported_at": observed_at + draw.choice(DELAYS),
                "churned": draw.choice([0, 0, 0, 0, 1, 1, 2, None]),
            }
        )
    return [*rows, *rows[:20]]


def _generate_orders(draw: random.Random) -> list[dict]:
    return [
        {
            "o_orderkey": 100 - number,
            "o_custkey": draw.choice([None, *range(25)]),
            "o_orderstatus": draw.choice(["F", "O", "P", "f", None]),
            "o_totalprice": draw.choice(
                [None, math.nan, math.inf, -3.0, 100 * draw.random()]
            ),
            "o_orderpriority": draw.choice(EDGE_CASE_CATEGORIES),
        }
        for number in range(60)
    ]
