"""Tests for the CSV reader. The malformed records are synthetic."""

import gzip
import re
from pathlib import Path

import pytest
from pyspark.sql.types import StructType
from tablelearn.operators.sampling import sample_rows
from tablelearn.sources.csv_schema import read_csv
from tests.support import assert_rows, values

SCHEMA = StructType().add("id", "integer").add("name", "string").add("x", "double")


def test_headerless_csv_uses_most_common_field_count_and_positional_column_names(
    spark, tmp_path
):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"9\n1,2.5e0\n0,\n"))
    df = read_csv(spark, str(tmp_path))
    assert df.select("_c0", "_c1").dtypes == [("_c0", "int"), ("_c1", "double")]
    assert_rows(
        df.select("_c0", "_c1", "reason"),
        [(None, None, "field_count"), (1, 2.5, None), (0, None, None)],
    )
