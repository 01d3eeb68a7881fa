"""Check that streaming results are unaffected by restarts or by how the input is split across runs."""

import gzip
import os
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tablelearn.models import Boosting, TwoPart
from tablelearn.plans.claims.costs import claims_score_feed
from tablelearn.plans.claims.dataset import COST_SPEC, load_claim_splits
from tablelearn.plans.claims.duckdb_sql import LATEST_VERSIONS
from tablelearn.plans.signal.duckdb_sql import VALIDATED_LINES
from tablelearn.sources.folders import resolve_job_folder
from tablelearn.streaming.batches import deduplicate_stream
from tablelearn.streaming.claims import stream_score_claims
from tablelearn.streaming.signal import stream_score_signal, stream_signal_files
from tests import datasets
from tests.jobs.test_against_sql import REFERENCE_SQL
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_query_plan,
    collect_by_key,
    run_sql,
    values,
)


def backdate(path, years):
    os.utime(path, (time.time() - years * 365 * 86_400,) * 2)


def deliver_increment(source_dir, target_dir, increment, table_names=datasets.TABLES):
    """Append a third of each table. Each increment is dated a year before the previous one to simulate a backfill."""
    for name in table_names:
        rows = datasets.read(source_dir, name)
        backdate(
            datasets.append_parquet_file(
                target_dir, name, rows.take(list(range(increment, len(rows), 3)))
            ),
            years=increment,
        )


def run_and_stop_before_commit(job, *args):
    """Interrupt a job after it writes a micro-batch, but before Spark commits that batch to the checkpoint."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def patched_foreach_batch(writer, write_batch):
        def write_and_interrupt(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise InterruptedError("stopped by the test")

        return original_foreach_batch(writer, write_and_interrupt)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)
        job(*args)


def run_incrementally(
    job, spark, source_dir, input_dir, output_dir, table_names=datasets.TABLES
):
    deliver_increment(source_dir, input_dir, 0, table_names)
    job(spark, str(input_dir), output_dir)
    deliver_increment(source_dir, input_dir, 1, table_names)
    run_and_stop_before_commit(job, spark, str(input_dir), output_dir)
    deliver_increment(source_dir, input_dir, 2, table_names)
    return job(spark, str(input_dir), output_dir)


@pytest.mark.parametrize(
    "job", [job for job in REFERENCE_SQL if job.__name__.startswith("stream_")]
)
def test_incremental_runs_with_interruption_match_reference_sql(
    spark, job, hostile_dir, tmp_path, folder
):
    assert_matches_sql(
        run_incrementally(job, spark, hostile_dir, tmp_path, folder.path),
        REFERENCE_SQL[job],
        hostile_dir,
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(spark):
    plan = get_query_plan(deduplicate_stream(spark.range(9).selectExpr("id % 2 AS id")))
    assert plan.index("Exchange") < plan.index("partial_min")


def test_feed_scoring_uses_saved_model_and_processes_each_delivery_once(
    spark, hostile_dir, tmp_path, folder
):
    model = TwoPart(gate=Boosting(n_trees=2)).fit(
        load_claim_splits(spark, hostile_dir).train, COST_SPEC
    )
    stream_folder, batch_folder = (
        resolve_job_folder(spark, (folder / name).path, name)
        for name in ("stream", "batch")
    )
    for output_folder in (stream_folder, batch_folder):
        model.save(output_folder / "model")

    stream_scores = run_incrementally(
        stream_score_claims,
        spark,
        hostile_dir,
        tmp_path / "a",
        stream_folder.path,
        ["claim_feed"],
    )
    predictions = collect_by_key(
        spark.read.parquet((stream_folder / "predictions").path), "delivery_id"
    )
    assert set(predictions) == set(
        datasets.read(hostile_dir, "claim_feed")["delivery_id"].to_pylist()
    )
    quarantined = {
        key: row.reason
        for key, row in predictions.items()
        if row.status == "quarantined"
    }
    assert quarantined and set(quarantined.values()) <= set(model.inputs)
    assert sorted(values(stream_scores, "delivery_id")) == sorted(
        set(predictions) - set(quarantined)
    )

    for increment in range(3):
        deliver_increment(hostile_dir, tmp_path / "b", increment, ["claim_feed"])
        batch_scores = claims_score_feed(spark, str(tmp_path / "b"), batch_folder.path)
    latest_ids = run_sql(f"WITH {LATEST_VERSIONS} FROM current", hostile_dir)[
        "delivery_id"
    ].to_pylist()
    columns = ["row_id", "delivery_id", "claim_amount_pred"]
    assert_rows(
        batch_scores.select(columns),
        [[predictions[key][name] for name in columns] for key in latest_ids],
    )


def test_signal_stream_fits_one_model_and_scores_each_line_once(
    spark, data_dir, tmp_path, folder, monkeypatch
):
    fit_calls, original_fit = [], Boosting.fit
    monkeypatch.setattr(
        Boosting, "fit", lambda *args: fit_calls.append(1) or original_fit(*args)
    )
    datasets.append_parquet_file(
        tmp_path, "signal_events", datasets.read(data_dir, "signal_events")
    )
    scores = run_incrementally(
        stream_score_signal, spark, data_dir, tmp_path, folder.path, ["signal_lines"]
    ).toPandas()

    scorable_sql = f"WITH {VALIDATED_LINES} FROM checked WHERE is_accepted AND list_count(numbers[2:]) = 28"
    assert (
        len(fit_calls) == 1
        and scores.line_id.is_unique
        and len(scores) == len(run_sql(scorable_sql, data_dir))
    )
    assert (scores.prediction == scores.label).mean() > 0.65
    stored_ids = values(spark.read.parquet((folder / "predictions").path), "line_id")
    assert sorted(stored_ids) == sorted(
        datasets.read(data_dir, "signal_lines")["line_id"].to_pylist()
    )


def test_event_files_are_ingested_incrementally(spark, tmp_path, folder):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    assert stream_signal_files(spark, str(input_dir), folder.path).isEmpty()

    # Synthetic lines: a valid event, an unlabelled event and a truncated event.
    lines = "\n".join(["1" + ",0.5" * 28, ",0.5" * 28, "1,0.5"])
    (input_dir / "a.csv.gz").write_bytes(gzip.compress(lines.encode()))
    run_and_stop_before_commit(stream_signal_files, spark, str(input_dir), folder.path)
    (input_dir / "b.csv").write_text(f"{lines}\n{lines}")
    backdate(input_dir / "b.csv", years=1)
    for _ in range(2):
        counts = stream_signal_files(spark, str(input_dir), folder.path)
        assert_rows(counts.drop("file_name"), [(3, 2, 1, 1), (6, 4, 2, 2)])
    events = spark.read.parquet((folder / "events").path)
    assert values(events.where("status = 'quarantined'"), "raw_line") == ["1,0.5"] * 3
    assert values(events.where("status = 'accepted'"), "m_wwbb") == [0.5] * 6
