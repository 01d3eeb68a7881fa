"""Check file ingestion and the tables and reports that jobs write to their output folder."""

import csv
import math

import pytest
from tablelearn.plans.claims import duckdb_sql as claims_sql
from tablelearn.plans.claims.ingest import claims_ingest, claims_merge_feed
from tablelearn.plans.claims.prepare import claims_prepare, claims_screen_then_clean
from tests import datasets
from tests.support import assert_matches_sql, assert_rows, run_sql, values


def test_claim_records_round_trip_through_csv(spark, tiny_dir, tmp_path):
    claims = datasets.read(tiny_dir, "vehicle_claims")
    rows = [
        [None if value == "" else value for value in row.values()]
        for row in claims.to_pylist()
    ]
    with open(tmp_path / "claims.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([claims.column_names, *rows])
    finite_rows = [
        row
        for row in rows
        if all(math.isfinite(value) for value in row if isinstance(value, float))
    ]
    assert_rows(claims_ingest(spark, str(tmp_path)), finite_rows)


def test_prepare_overwrites_existing_splits_and_reports_shape(
    spark, tiny_dir, hostile_dir, folder
):
    claims_prepare(spark, tiny_dir, folder.path)
    assert_matches_sql(
        claims_prepare(spark, hostile_dir, folder.path),
        claims_sql.PREPARED_RECORDS,
        hostile_dir,
    )
    raw = datasets.read(hostile_dir, "vehicle_claims")
    clean = run_sql(claims_sql.CLEAN_RECORDS, hostile_dir)
    assert folder.read_report("shape") == {
        "raw": {"n_rows": raw.num_rows, "n_cols": raw.num_columns},
        "clean": {"n_rows": clean.num_rows, "n_cols": clean.num_columns},
    }


def test_screening_reports_reason_for_each_dropped_column(spark, tiny_dir, folder):
    claims_screen_then_clean(spark, tiny_dir, folder.path)
    report = folder.read_report("screening")
    verdicts = (
        run_sql(claims_sql.SCREENING_VERDICTS, tiny_dir)
        .to_pandas()
        .set_index("column_name")
        .verdict
    )
    assert (
        report["dropped"] | dict.fromkeys(report["kept"], "keep") == verdicts.to_dict()
    )


def test_merge_is_idempotent_and_quarantines_null_keys(spark, hostile_dir, folder):
    claims_merge_feed(spark, hostile_dir, folder.path)
    assert_matches_sql(
        claims_merge_feed(spark, hostile_dir, folder.path),
        claims_sql.MERGED_RECORDS,
        hostile_dir,
    )
    expected_ids = run_sql("FROM claim_feed WHERE row_id IS NULL", hostile_dir)[
        "delivery_id"
    ].to_pylist()
    assert expected_ids and sorted(
        values((folder / "quarantine").read_table(), "delivery_id")
    ) == sorted(expected_ids)
