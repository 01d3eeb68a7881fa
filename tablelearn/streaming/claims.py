"""Streaming jobs that prepare, count, profile and score claim records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tablelearn.functions.amounts import nonzero_label
from tablelearn.functions.cells import (
    finite_or_null,
    first_unusable_column,
    is_complete,
    is_missing,
)
from tablelearn.models import score
from tablelearn.operators.cleaning import rename_columns
from tablelearn.operators.correlation import target_correlations
from tablelearn.operators.profiling import class_balance
from tablelearn.operators.reshaping import COLUMN_NAME, aggregate_per_column
from tablelearn.operators.sampling import SPLIT
from tablelearn.operators.screening import MAX_MISSING_SHARE
from tablelearn.plans.claims.costs import load_or_train_cost_model
from tablelearn.plans.claims.dataset import (
    ALL_NUMERIC_FEATURES,
    AMOUNT,
    DRAWS,
    FEED_VERSION_COLUMNS,
    KEY,
    LABEL,
    PREPARATION,
    RECORD_SCHEMA,
    YEAR,
)
from tablelearn.plans.claims.presets import COST_COLUMNS
from tablelearn.sources.folders import resolve_job_folder
from tablelearn.sources.keyed_table import KeyedTable
from tablelearn.sources.quarantine import REASON, accepted
from tablelearn.sources.tables import stream_table
from tablelearn.streaming.batches import deduplicate_stream, for_each_batch
from tablelearn.streaming.moves import CHANGE, stream_group_deltas
from tablelearn.streaming.sinks import (
    AppendOnlyTable,
    SummaryTable,
    update_running_sums,
)


def stream_claims_prepare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the cleaned, rebalanced training and test rows from the claim feed.

    Only the latest version of a record is used, so a correction can insert, update or delete its row.
    """
    folder = resolve_job_folder(spark, output_dir, "stream_claims_prepare")
    split_df = PREPARATION.split(
        PREPARATION.labelled(stream_table(spark, data_dir, "claim_feed")), DRAWS
    )
    is_excluded = f"NOT ({is_complete(split_df.schema, PREPARATION.required)} AND {PREPARATION.is_sampled(DRAWS)})"
    schema = split_df.select(
        KEY, *FEED_VERSION_COLUMNS, SPLIT, *PREPARATION.columns
    ).schema
    table = KeyedTable(folder / "prepared", schema, [KEY], FEED_VERSION_COLUMNS)
    for_each_batch(
        split_df,
        folder,
        lambda df, batch_id: table.upsert(df, batch_id, remove_where=is_excluded),
    )
    return table.read().drop("changed_at")


def stream_class_balance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running counts and proportions of zero and nonzero claims per insured year.

    Spark's state store tracks each record's current group. A batch looks up only its own records,
    decrementing the count of each record's old group and incrementing that of its new group.
    """
    folder = resolve_job_folder(spark, output_dir, "stream_class_balance")
    group_cols = [YEAR, LABEL]
    label = expr(nonzero_label(finite_or_null(AMOUNT))).cast("int")
    versions_df = stream_table(spark, data_dir, "claim_feed").withColumn(LABEL, label)
    counts_df = update_running_sums(
        stream_group_deltas(versions_df, KEY, *FEED_VERSION_COLUMNS, group_cols),
        lambda df: df,
        group_cols,
        folder,
    )
    balance_df = class_balance(counts_df.dropna(), LABEL, by=[YEAR], weight=CHANGE)
    return rename_columns(balance_df, {"n_rows": "n_records"})


def stream_missing_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor each feed column's daily missing-value rate, and flag rates above 35%.

    Every version of a record is counted, but redeliveries are deduplicated.
    """
    folder = resolve_job_folder(spark, output_dir, "stream_missing_profile")
    date_col = "change_date"
    # A bitmask with one bit per column keeps the state per delivery small.
    missing_mask = " | ".join(
        f"if({is_missing(field)}, {2**bit}L, 0L)"
        for bit, field in enumerate(RECORD_SCHEMA)
    )
    feed_df = stream_table(spark, data_dir, "claim_feed").where(
        "changed_at IS NOT NULL"
    )
    deliveries_df = deduplicate_stream(
        feed_df.selectExpr(
            "delivery_id",
            f"to_date(changed_at) AS {date_col}",
            f"{missing_mask} AS gaps",
        )
    )
    count_exprs = {
        name: {"n_rows": "count(*)", "n_missing": f"count_if(bit_get(gaps, {bit}) = 1)"}
        for bit, name in enumerate(RECORD_SCHEMA.names)
    }
    return (
        update_running_sums(
            deliveries_df,
            lambda df: aggregate_per_column(df, count_exprs, by=[date_col]),
            [date_col, COLUMN_NAME],
            folder,
        )
        .withColumn("missing_share", col("n_missing") / col("n_rows"))
        .withColumn("is_sparse", col("missing_share") > MAX_MISSING_SHARE)
    )


def stream_target_correlations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each numeric feature's correlation with the claim amount per insured year.

    The state holds a few mergeable moments per year and column, regardless of the number of records.
    """
    folder = resolve_job_folder(spark, output_dir, "stream_target_correlations")
    claims_df = stream_table(spark, data_dir, "vehicle_claims").where(
        col(YEAR).isNotNull()
    )
    correlations_df = target_correlations(
        claims_df, AMOUNT, ALL_NUMERIC_FEATURES, by=[YEAR]
    )
    table = SummaryTable(folder / "correlations", correlations_df.schema)
    for_each_batch(correlations_df, folder, table.write, mode="complete")
    return table.read()


def stream_score_claims(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the cost of each distinct feed delivery with a two-part model trained on the stored claims.

    The model is saved on the first run and never retrained. A delivery with a missing feature is
    quarantined with that feature as the reason.
    """
    folder = resolve_job_folder(spark, output_dir, "stream_score_claims")
    model = load_or_train_cost_model(folder / "model", data_dir)
    feed_df = stream_table(spark, data_dir, "claim_feed")
    scored_df = rename_columns(score(model, feed_df), COST_COLUMNS).selectExpr(
        "delivery_id",
        KEY,
        *COST_COLUMNS.values(),
        f"{first_unusable_column(feed_df.schema, model.inputs)} AS {REASON}",
    )
    predictions_table = AppendOnlyTable(folder / "predictions", scored_df.schema)
    for_each_batch(deduplicate_stream(scored_df), folder, predictions_table.append)
    return accepted(predictions_table.read())
