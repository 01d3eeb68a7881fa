"""Check the physical plan properties that determine job performance at scale."""

import re

import pytest

from tablelearn.plans.claims import features, prepare, profile
from tablelearn.plans.claims.dataset import RECORD_SCHEMA
from tablelearn.sources.tables import read_table
from tests.support import get_query_plan

# The JVM interprets methods above this size instead of JIT-compiling them.
MAX_METHOD_BYTES = 8000


def assert_single_codegen_stage(df):
    plan = get_query_plan(df, "codegen")
    assert not re.search("Exchange|Python", get_query_plan(df))
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan))) <= MAX_METHOD_BYTES
    )


def columns_per_scan(df):
    return [
        re.findall(r"(\w+):", scan)
        for scan in re.findall(
            r"ReadSchema: struct<(.*)>", get_query_plan(df, "formatted")
        )
    ]


def test_cleaning_uses_column_pruning_and_predicate_pushdown(spark, tiny_dir):
    clean_df = prepare.claims_clean(spark, tiny_dir)
    [columns] = columns_per_scan(clean_df)
    assert set(columns) == {*clean_df.drop("claim").columns, "var8"}
    assert "Not(EqualTo(cat3,?))" in get_query_plan(clean_df, "formatted")


def test_screening_reads_each_column_once(spark, tiny_dir):
    scans = columns_per_scan(profile.claims_screen_columns(spark, tiny_dir))
    assert sorted(name for scan in scans for name in scan) == sorted(
        RECORD_SCHEMA.names
    )
