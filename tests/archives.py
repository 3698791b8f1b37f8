"""Builders for small test archives. All names, contact details and malformed lines are synthetic."""

from __future__ import annotations

import json
import math
import os
import random
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from bankstrata.feeds import FEEDS, Feed

NAN, INF = math.nan, math.inf
SPRING = datetime(2024, 3, 1)
MIDYEAR = datetime(2024, 7, 1)
AUTUMN = datetime(2024, 10, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_archive(
    folder: Path,
    files: Sequence[tuple[str, datetime, str]] = (),
    **tables: Sequence[dict],
) -> str:
    """Write an archive from the given rows for each feed. Omitted feeds are empty and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, feed in FEEDS.items():
        pq.write_table(
            archive_table(feed, tables.get(name, ())),
            folder / f"{feed.archive_name}.parquet",
        )
    file_rows = [
        dict(zip(("file_id", "path", "modified_at", "content"), (n, *file)))
        for n, file in enumerate(files)
    ]
    types = {
        "file_id": pa.int64(),
        "path": pa.string(),
        "modified_at": pa.timestamp("us"),
        "content": pa.string(),
    }
    pq.write_table(
        pa.Table.from_pylist(file_rows, pa.schema(types)),
        folder / "bronze_files.parquet",
    )
    return str(folder)


def archive_table(feed: Feed, rows: Sequence[dict]) -> pa.Table:
    """Build a feed's archive table. Rows default to a single ``source_file`` and a ``landed_at`` of ``SPRING``."""
    types = {field.name: _ARROW_TYPES[field.type] for field in feed.fields}
    schema = pa.schema(
        types | {"source_file": pa.string(), "landed_at": pa.timestamp("us")}
    )
    return pa.Table.from_pylist(
        [{"source_file": "feed.csv", "landed_at": SPRING} | row for row in rows], schema
    )


def write_file(path: Path, content: str, modified_at: datetime | None = None) -> None:
    """Write a bronze file verbatim, optionally setting its modification time (interpreted as UTC)."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())
    if modified_at is not None:
        mtime_ns = round(modified_at.replace(tzinfo=UTC).timestamp() * 1000) * 1_000_000
        os.utime(path, ns=(mtime_ns, mtime_ns))


def csv_text(feed: Feed, *lines: str) -> str:
    """Return CSV text with the feed's declared header followed by the given lines."""
    return "\n".join([",".join(field.declared for field in feed.fields), *lines]) + "\n"


def write_bronze_folder(folder: Path, modified_at: datetime) -> None:
    """Write one small file per feed: two customers with the same name, each with an account and one with a loan."""
    lines_by_feed = {
        "customers": [
            "C1,ann vale,ann@bank.test,1/5/1990,2000000001",
            "C2,ANN VALE,,,5550001234",
        ],
        "branches": ["B1,vale bank,R1,vel", "B2,idle bank,,ule"],
        "accounts": [
            "A1,C1,Savings,100,1/5/2024,B1,1/5/2020",
            "A2,C2,,12.50,,B1,",
            ",C1,Current,5,,B1,",
        ],
        "transactions": [
            "T1,A1,fee,debit,2025-01-01 10:00:00,10",
            "T2,A2,,credit,,20",
            ",A2,,,,7",
        ],
        "loans": ["L1,C1,900,Short Term,9000,1 year,Own,,500"] * 2,
    }
    for name, lines in lines_by_feed.items():
        write_file(
            folder / name / "first.csv", csv_text(FEEDS[name], *lines), modified_at
        )
    write_file(
        folder / "credits/first.json",
        '{"Customer_id": "C1", "Annual Income": 12000}\n',
        modified_at,
    )


_EDGE_CASE_TEXTS = [
    "",
    " ",
    "\t",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash,\\",
    "\\",
    "#1",
    "null",
    "\xa0",
]
_DAYS = [
    "1/5/2020",
    "01/05/2020",
    "12/31/2022",
    "1/1/2023",
    "3/9/2024",
    "2/29/2024",
    "2/30/2020",
    "13/1/2020",
]
_DAYS += [
    "001/5/2020",
    "1/5/20",
    " 1/5/2020",
    "1/5/2020 10:00",
    "2020-01-05",
    "1/1/1900",
    "n/a",
]
_NUMBERS = [
    0.0,
    -0.0,
    1.005,
    -2.675,
    12.0,
    300.0,
    849.5,
    850.0,
    7200.0,
    48000.0,
    1e15,
    NAN,
    INF,
    -INF,
]
_LANDING_TIMES = [
    datetime(2024, 1, 1),
    SPRING,
    datetime(2024, 3, 31),
    datetime(2024, 4, 1),
    datetime(2024, 6, 1),
    MIDYEAR,
]
_LANDING_TIMES += [
    MIDYEAR + timedelta(microseconds=1),
    datetime(2024, 7, 31),
    AUTUMN,
    datetime(2025, 1, 1),
]
_TIMES = [
    start + timedelta(minutes=5 * step, microseconds=step % 5 // 4)
    for start in (
        datetime(1969, 12, 31, 23, 40),
        datetime(2024, 6, 30, 23, 30),
        datetime(2024, 12, 31, 23, 50),
    )
    for step in range(12)
]
_VALUES = {
    "customer_id": ["C1"] * 14
    + [f"C{n}" for n in range(2, 26)]
    + ["c1", "C2 ", "007", "7", ""],
    "account_id": ["A1"] * 18 + [f"A{n}" for n in range(2, 36)] + ["a1", " A2", ""],
    "branch_id": ["B1"] * 4 + [f"B{n}" for n in range(2, 9)] + ["b1", ""],
    "transaction_id": [f"T{n}" for n in range(250)] + [""],
    "loan_id": [f"L{n}" for n in range(70)] + [""],
    "full_name": [
        "mARY-ann o'NEIL",
        "Mary-Ann O'Neil",
        " zoë  groß ",
        "zoe groß",
        "砚舟",
        "\U0001d49c b",
        "Ａ b",
    ],
    "customer_email": [f"u{n}@bank.test" for n in range(90)]
    + ["U1@Bank.Test (old)", "a@b", "a@@b.c", " a@b.c"],
    "customer_phone": [
        *range(2_000_000_000, 2_000_000_090),
        2147483647,
        -123456789,
        12345,
        0,
    ],
    "bank_name": ["quill bank", " Quill Bank ", "große bank"],
    "bank_city": ["port élv-on-ule", "PORT VEL\t"],
    "account_type": [
        "Savings",
        "Current",
        "Business",
        "savings",
        "Current ",
        "Fixed.Deposit",
    ]
    * 2,
    "balance": [
        0,
        -5,
        120,
        99_999_999,
        100_000_000,
        -100_000_000,
        2147483647,
        -2147483648,
    ],
    "transaction_operation": ["Deposit", " deposit", "Card Payment\t", "unknown"] * 3,
    "transaction_type": ["Credit", " debit ", "DEBIT", "credit\t"] * 6,
    "transaction_date": _TIMES,
    "current_loan_amount": [
        "812.50",
        " 900 ",
        "+7",
        "-3",
        "12,500",
        "$900",
        "NA",
        "1e3",
        ".5",
        "5.",
        "Infinity",
    ],
    "term": ["Short Term", "Long Term", "short term"] * 5,
    "home_ownership": ["Rent", " rent", "Own"] * 6,
    **dict.fromkeys(
        ["dob", "last_kyc_updated", "account_created", "loan_sanctioned_date"], _DAYS
    ),
}


def generate_edge_case_rows(feed: Feed, count: int, rng: random.Random) -> list[dict]:
    """Generate rows with nulls, NaN, ties, boundary values and hot keys, plus a third as many duplicates."""

    def random_value(name: str, data_type: str) -> object:
        choices = _VALUES.get(name, _NUMBERS if data_type == "double" else ["x"])
        is_free_text = data_type == "string" and not name.endswith("_id")
        if rng.random() < 0.1:
            return None
        return rng.choice(
            _EDGE_CASE_TEXTS if is_free_text and rng.random() < 0.2 else choices
        )

    def random_metadata() -> dict:
        return {
            "source_file": f"{feed.name}/{rng.randrange(30)}.csv",
            "landed_at": rng.choice(_LANDING_TIMES),
        }

    rows = [
        {field.name: random_value(field.name, field.type) for field in feed.fields}
        | random_metadata()
        for _ in range(count)
    ]
    duplicates = [
        row | rng.choice([{}, random_metadata()])
        for row in rng.choices(rows, k=count // 3)
    ]
    return [*rows, *duplicates, random_metadata()]


def generate_edge_case_files(rng: random.Random) -> list[tuple[str, datetime, str]]:
    """Generate raw files with edge-case names, timestamps, headers, line endings and values, plus unrelated files."""
    mtimes = [
        datetime(2025, 1, 2),
        datetime(2025, 1, 5, 6),
        datetime(2025, 1, 20),
        datetime(2025, 1, 30),
    ]
    mtimes.append(datetime(2025, 1, 31))
    raw_values = [
        "",
        '""',
        " ",
        '"a,b"',
        r'"say \"hi\""',
        "12",
        "+7",
        " 12",
        "12.505",
        "-0.005",
        "99999999.995",
        "1e3",
    ]
    raw_values += [
        "3000000000",
        "0001234567",
        "$5",
        '"1,250.00"',
        "NaN",
        "Infinity",
        "5d",
        "1/5/2025",
        "1/5/2025 10:00",
    ]
    raw_values += [
        "2025-01-05 10:00:00",
        "2025-01-05T10:00:00.25",
        "2025-02-30 10:00:00",
        "2025",
    ]

    def random_line(feed: Feed) -> str:
        if rng.random() < 0.1:
            return rng.choice(["", "  ", "\t"])
        if feed.file_format == "json":
            record = {
                field.declared: rng.choice([1, 712.5, 0, None, "712", "NaN", True])
                for field in feed.fields
            }
            text = json.dumps(
                record
                | {rng.choice(["Customer_id", "customer_id"]): f"C{rng.randrange(5)}"}
            )
            return rng.choice(
                [text] * 8
                + [text[:-1], "not json", "{}", "12", "{'Customer_id': 'C1'}"]
            )
        ids = {
            name: f"{name[0].upper()}{rng.randrange(5)}"
            for name in feed.columns
            if name.endswith("_id")
        }
        values = [
            ids.get(name) or rng.choice(raw_values) for name in [*feed.columns, "extra"]
        ]
        return ",".join(values[: rng.choice([-1] * 6 + [-2, 1, None])])

    files = [
        ("accounts_old/a.csv", mtimes[2], "x\n1\n"),
        ("cards/last_run/deep/a.csv", mtimes[2], ""),
    ]
    for name, feed in FEEDS.items():
        columns, extension = [field.declared for field in feed.fields], feed.file_format
        base_header = ",".join(columns)
        headers = [
            base_header,
            "\ufeff" + base_header.upper(),
            f"\n \n{base_header}",
            f"{base_header}\n{base_header}",
            f"{base_header},Channel,{base_header}",
        ]
        headers += [
            ",".join(columns[::-1]),
            ",".join(f'"{column}"' for column in columns[:-1]),
        ]
        paths = [
            "a",
            "2025/01/b (1)",
            "manual upload/c+d%20e",
            "x/last_run/f",
            "k=v/é",
            "last_run_2/g",
            "h",
        ]
        for path, header in zip(paths, headers):
            lines = [header] * (extension == "csv") + [
                random_line(feed) for _ in range(rng.choice([1, 2, 25]))
            ]
            text = rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(["", "\n"])
            files.append((f"{name}/{path}.{extension}", rng.choice(mtimes), text))
        files.append((f"{name}/copy of h.{extension}", mtimes[2], text))
        files += [
            (f"{name}/{filename}", mtimes[2], text)
            for filename in (f"i.{extension.upper()}", f"j.{extension}.tmp")
        ]
        files += [
            (f"{name}/empty.{extension}", mtimes[2], ""),
            (f"{name}/blank.{extension}", mtimes[3], " \r\n\n"),
        ]
        last_run_values = [
            "2024-12-08T06:00:00.000Z",
            "2024-12-09T06:00:00,x",
            "2031",
            "never",
        ]
        files.append(
            (
                f"{name}/last_run/a.csv",
                mtimes[2],
                "\n".join(["last_run", *rng.sample(last_run_values, 2)]),
            )
        )
    return files


def write_edge_case_archive(folder: Path, seed: int = 1) -> str:
    """Write an archive of small tables filled with edge cases for each column type."""
    rng = random.Random(seed)
    row_counts = {"transactions": 450, "branches": 24}
    tables = {
        name: generate_edge_case_rows(feed, row_counts.get(name, 90), rng)
        for name, feed in FEEDS.items()
    }
    return write_archive(folder, generate_edge_case_files(rng), **tables)
