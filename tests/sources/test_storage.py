import random
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tablelearn.sources.folders import resolve_job_folder
from tablelearn.sources.keyed_table import KeyedTable
from tests.support import assert_rows, get_query_plan, values

VERSIONED_SCHEMA = "key int, version int, value int"


def make_failing_df(spark):
    failing_expr = "int(if(id = 3, raise_error('stop'), id))"
    return spark.range(4).selectExpr(
        "int(id) AS key", "0 AS version", f"{failing_expr} AS value"
    )


def test_failed_write_does_not_create_table(spark, folder):
    with pytest.raises(Exception, match="stop"):
        folder.write_table(make_failing_df(spark))
    assert not folder.has_table()
    with pytest.raises(FileNotFoundError):
        folder.read_table()


def test_truncated_json_is_treated_as_missing(folder):
    folder.write_json("note.json", {"level": "é"})
    assert folder.read_json("note.json") == {"level": "é"}
    Path(folder.path, "cut.json").write_text('{"level": ')
    assert folder.read_json("cut.json") is None


def test_default_job_folders_are_unique(spark):
    assert (
        resolve_job_folder(spark, None, "job").path
        != resolve_job_folder(spark, None, "job").path
    )


def test_job_folder_must_be_empty_or_initialized_by_a_job(spark, tmp_path):
    resolve_job_folder(spark, str(tmp_path / "mine"), "job").write_json("note.json", 1)
    assert (
        resolve_job_folder(spark, str(tmp_path / "mine"), "job").read_json("note.json")
        == 1
    )
    with pytest.raises(FileExistsError):
        resolve_job_folder(spark, str(tmp_path), "job")


def test_upserts_match_reference_dict_across_deletes_and_compactions(table, folder):
    keyed_table = KeyedTable(
        folder, StructType.fromDDL(VERSIONED_SCHEMA), ["key"], ["version"]
    )
    assert keyed_table.read().isEmpty()
    rng = random.Random(0)
    rows = [
        (rng.randrange(12), version, rng.randrange(-2, 5))
        for version in rng.sample(range(70), 70)
    ]

    def get_expected_rows(n_upserts):
        latest_by_key = {row[0]: row for row in sorted(rows[: 10 * n_upserts])}
        return [row for row in latest_by_key.values() if row[2] >= 0]

    for batch_id in range(7):
        keyed_table.upsert(
            table(VERSIONED_SCHEMA, rows[10 * batch_id : 10 * batch_id + 10]),
            remove_where="value < 0",
        )
        assert_rows(keyed_table.read(), get_expected_rows(batch_id + 1))
    assert_rows(keyed_table.read(before=5), get_expected_rows(5))
    assert_rows(
        keyed_table.read(keys=table("key int", range(6))),
        [row for row in get_expected_rows(7) if row[0] < 6],
    )
    assert [int(Path(path).name) for path in keyed_table.superseded()] == [0, 1, 2, 4]
    assert {
        int(Path(file).parent.name) for file in keyed_table.read().inputFiles()
    } == {3, 5, 6}
    assert get_query_plan(keyed_table.read()).count(
        "FileScan"
    ) == 3 and "Exchange" not in get_query_plan(keyed_table.versions())


def test_upsert_is_atomic_and_idempotent(spark, table, folder):
    keyed_table = KeyedTable(
        folder, StructType.fromDDL(VERSIONED_SCHEMA), ["key"], ["version"]
    )
    keyed_table.upsert(table(VERSIONED_SCHEMA, [(9, 0, 1)]), number=0)
    with pytest.raises(Exception, match="stop"):
        keyed_table.upsert(make_failing_df(spark), number=1)
    assert_rows(keyed_table.read(), [(9, 0, 1)])
    keyed_table.upsert(table(VERSIONED_SCHEMA, [(9, 1, 2)]), number=1)
    keyed_table.upsert(make_failing_df(spark), number=1)
    assert_rows(keyed_table.read(), [(9, 1, 2)])
    with pytest.raises(ValueError, match="cannot follow"):
        keyed_table.upsert(table(VERSIONED_SCHEMA, [(9, 2, 3)]), number=3)
