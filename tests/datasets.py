"""Test variants of the sample tables. All data corruption in them is synthetic."""

import gzip
import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# The first column is not unique in these tables; rows with the same value are exact duplicates.
LOG_TABLES = ("claim_feed", "claim_scores", "signal_scores")
TABLES = ("vehicle_claims", "claim_lines", "signal_events", "signal_lines", *LOG_TABLES)

# To simulate skew, a third of each table's rows are given the same value in these columns.
SKEWED_COLUMNS = (
    "household_id",
    "row_id",
    "blind_make",
    "probability",
    "raw_line",
    "m_jj",
)

EDGE_CASE_VALUES = {
    pa.float64(): [None, math.nan, math.inf, -math.inf, -0.0, 0.5, 1.0, -1.0, 250.0],
    pa.int32(): [None, -1, 0, 2**31 - 1],
    pa.int64(): [None, -1, 0],
    pa.string(): [
        None,
        "?",
        "",
        " ?",
        "a",
        "it's",
        "\\",
        "${x}",
        "é",
        "é",
        "？",
        "\U0001f697",
    ],
    pa.timestamp("us"): [
        None,
        datetime(1999, 12, 31, 23, 59, 59),
        datetime(2024, 2, 29),
    ],
}
EDGE_CASE_FIELDS = [
    "",
    " ",
    " 7 ",
    "+7",
    "7.",
    ".5",
    "1E3",
    "1e999",
    "NaN",
    "0x1F",
    "1d",
    "٣",
    "3000000000",
    "1,2",
]


def read(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def append_parquet_file(data_dir: Path, name: str, rows: pa.Table) -> Path:
    """Append a new Parquet part file to a table."""
    folder = data_dir / f"{name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / f"part-{len(list(folder.iterdir()))}.parquet"
    pq.write_table(rows, path)
    return path


def write_raw_files(
    data_dir: str, name: str, target_dir: Path, compress: bool = False
) -> str:
    """Reconstruct the CSV files from a table of raw lines. Null lines are written as empty lines."""
    target_dir.mkdir()
    lines = read(data_dir, name).to_pandas().sort_values("line_id").fillna("")
    for index, (_, file_lines) in enumerate(lines.groupby("file_name")):
        content = "".join(f"{line}\n" for line in file_lines.raw_line).encode()
        (target_dir / f"{index}.csv{'.gz' * compress}").write_bytes(
            gzip.compress(content) if compress else content
        )
    return str(target_dir)


def write_empty_tables(source_dir: str, target_dir: Path) -> str:
    for name in TABLES:
        append_parquet_file(target_dir, name, read(source_dir, name).slice(0, 0))
    return str(target_dir)


def write_adversarial_tables(source_dir: str, target_dir: Path) -> str:
    """Write each table with hot keys, edge-case values and redeliveries, shuffled across three files."""
    for name in TABLES:
        source = read(source_dir, name)
        rows = _corrupt_rows(source, random.Random(name), is_log=name in LOG_TABLES)
        for part in range(3):
            append_parquet_file(
                target_dir, name, pa.Table.from_pylist(rows[part::3], source.schema)
            )
    return str(target_dir)


def _corrupt_rows(source: pa.Table, rng: random.Random, is_log: bool) -> list[dict]:
    rows = list(
        {row[source.column_names[0]]: row for row in source.to_pylist()}.values()
    )
    mutable_fields = [
        field for field in list(source.schema)[1:] if field.name != "file_name"
    ]
    for row in rows[2::3]:
        row.update(
            {
                field.name: rows[1][field.name]
                for field in mutable_fields
                if field.name in SKEWED_COLUMNS
            }
        )
    for row in rng.sample(rows[1:], len(rows) // 3):
        field = rng.choice(mutable_fields)
        if field.name != "raw_line":
            row[field.name] = rng.choice(EDGE_CASE_VALUES[field.type])
        elif row["raw_line"] and '"' not in row["raw_line"]:
            csv_fields = row["raw_line"].split(",")
            csv_fields[rng.randrange(len(csv_fields))] = rng.choice(EDGE_CASE_FIELDS)
            row["raw_line"] = ",".join(csv_fields)
    if is_log:
        rows += rng.choices(rows, k=len(rows) // 4)
    rng.shuffle(rows)
    return rows
