"""Streaming jobs that ingest and classify events from CSV lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, expr

from tablelearn.functions.cells import first_unusable_column
from tablelearn.models import Classifier, score
from tablelearn.plans.signal.dataset import (
    EVENT_CSV,
    EVENT_SCHEMA,
    FEATURES,
    IS_VALID,
    LABEL,
    SPEC,
    load_valid_events,
)
from tablelearn.plans.signal.presets import BOOSTING
from tablelearn.sources.csv_files import (
    FILE_NAME,
    keep_bad_text,
    parse_lines,
    stream_lines,
)
from tablelearn.sources.folders import StorageFolder, resolve_job_folder
from tablelearn.sources.quarantine import REASON, accepted
from tablelearn.sources.tables import stream_table
from tablelearn.streaming.batches import for_each_batch
from tablelearn.streaming.sinks import AppendOnlyTable, SummaryTable


def stream_signal_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest well-formed ``signal_lines`` rows as events, and return line counts per file.

    Malformed lines are quarantined with their file name.
    """
    return _ingest(
        stream_table(spark, data_dir, "signal_lines"),
        resolve_job_folder(spark, output_dir, "stream_signal_ingest"),
    )


def stream_signal_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new plain or gzipped CSV files from ``input_dir`` in the same way as ``stream_signal_ingest``."""
    return _ingest(
        stream_lines(spark, input_dir),
        resolve_job_folder(spark, output_dir, "stream_signal_files"),
    )


def stream_score_signal(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify incoming lines with boosted trees trained on all valid stored events.

    The model is saved on the first run and never retrained. Labels are optional, but lines that are
    malformed or missing a feature are quarantined.
    """
    folder = resolve_job_folder(spark, output_dir, "stream_score_signal")
    model = Classifier.load_or_fit(
        folder / "model", lambda: BOOSTING.fit(load_valid_events(spark, data_dir), SPEC)
    )
    events_df = parse_lines(
        stream_table(spark, data_dir, "signal_lines"), EVENT_SCHEMA, EVENT_CSV
    )
    validated_df = events_df.withColumn(
        REASON, coalesce(REASON, expr(first_unusable_column(EVENT_SCHEMA, FEATURES)))
    )
    scored_df = score(model, keep_bad_text(validated_df)).drop("is_scored", *FEATURES)
    predictions_table = AppendOnlyTable(folder / "predictions", scored_df.schema)
    for_each_batch(scored_df, folder, predictions_table.append)
    return accepted(predictions_table.read()).select("line_id", LABEL, *model.outputs)


def _ingest(lines_df: DataFrame, folder: StorageFolder) -> DataFrame:
    parsed_df = keep_bad_text(parse_lines(lines_df, EVENT_SCHEMA, EVENT_CSV))
    validated_df = parsed_df.withColumn(
        "is_usable", col(REASON).isNull() & expr(IS_VALID)
    )
    events_table = AppendOnlyTable(folder / "events", validated_df.schema)
    counts_table = SummaryTable(folder / "counts", _count_per_file(validated_df).schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Counting the stored rows reads three narrow columns instead of parsing the lines again.
        counts_table.add(
            _count_per_file(events_table.append(batch_df, batch_id)),
            [FILE_NAME],
            batch_id,
        )

    for_each_batch(validated_df, folder, write_batch)
    return counts_table.read()


def _count_per_file(validated_df: DataFrame) -> DataFrame:
    return validated_df.groupBy(FILE_NAME).agg(
        count("*").alias("n_lines"),
        count_if(col(REASON).isNull()).alias("n_accepted"),
        count(REASON).alias("n_rejected"),
        count_if("is_usable").alias("n_usable"),
    )
