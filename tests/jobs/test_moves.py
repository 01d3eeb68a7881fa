from datetime import datetime

from tablelearn.streaming.batches import for_each_batch
from tablelearn.streaming.moves import stream_group_deltas

SCHEMA = "id bigint, changed_at timestamp, serial bigint, shelf string"


def read_group_deltas(spark, path):
    return stream_group_deltas(
        spark.readStream.schema(SCHEMA).parquet(str(path)),
        "id",
        "changed_at",
        "serial",
        ["shelf"],
    )


def test_group_deltas_track_state_without_pandas_udf(spark, tmp_path, capsys):
    read_group_deltas(spark, tmp_path).explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "FlatMapGroupsInPandas" not in plan


def test_only_newer_versions_emit_group_deltas(spark, table, tmp_path, folder):
    def append_and_collect_deltas(*versions):
        table(SCHEMA, versions).write.mode("append").parquet(str(tmp_path / "feed"))
        deltas = []
        for_each_batch(
            read_group_deltas(spark, tmp_path / "feed"),
            folder,
            lambda batch_df, _: deltas.extend(batch_df.collect()),
        )
        return sorted(map(tuple, deltas), key=str)

    earlier = datetime(2024, 1, 1)
    later = datetime(2024, 1, 2)
    first = append_and_collect_deltas(
        (1, earlier, 1, "x"),
        (1, earlier, 2, "a"),
        (2, None, 3, "b"),
        (3, later, 4, "c"),
        (None, later, 5, "x"),
    )
    assert first == [("a", 1), ("b", 1), ("c", 1)]
    second = append_and_collect_deltas(
        (1, earlier, 2, "a"),
        (2, earlier, 6, None),
        (3, earlier, 7, "x"),
        (3, None, 8, "x"),
    )
    assert second == [("b", -1), (None, 1)]
    assert append_and_collect_deltas((2, later, 9, "x"), (2, later, 10, "d")) == [
        ("d", 1),
        (None, -1),
    ]
