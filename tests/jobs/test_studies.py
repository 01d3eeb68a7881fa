"""End-to-end tests of the study jobs, from raw files to test-set metrics."""

import pytest
from tablelearn.plans.claims.study import claims_study
from tests import datasets
from tests.support import collect_by_key


def rows_without_timings(report):
    return collect_by_key(report.drop("fit_seconds"), "model")


def test_claims_study_meets_quality_thresholds_on_large_files(
    spark, large_dir, tmp_path
):
    raw_files = datasets.write_raw_files(large_dir, "claim_lines", tmp_path / "files")
    report = rows_without_timings(claims_study(spark, raw_files, grid={"n_trees": [1]}))
    assert report["two_part"].n_test >= 500 and report["two_part"].gate_accuracy > 0.68
    assert report["two_part"].mae < report["gamma"].mae
