"""Jobs that ingest claim records from CSV files and merge updates from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablelearn.execution import cached
from tablelearn.operators.versions import current_versions, merge_records
from tablelearn.plans.claims.dataset import (
    FEED_VERSION_COLUMNS,
    KEY,
    RECORD_CSV,
    RECORD_SCHEMA,
    claim_feed,
    read_raw_claims,
)
from tablelearn.sources.csv_files import good_records, ingest_csv
from tablelearn.sources.csv_schema import (
    audit_files,
    column_names,
    infer_columns,
    read_csv,
)
from tablelearn.sources.folders import resolve_job_folder
from tablelearn.sources.quarantine import REASON
from tablelearn.sources.tables import read_table


def claims_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names, types and shape of the raw CSV data in ``claim_lines`` before ingestion."""
    lines_df = read_table(spark, data_dir, "claim_lines")
    return infer_columns(
        lines_df, column_names(lines_df, RECORD_CSV, order_by="line_id"), RECORD_CSV
    )


def claims_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file in ``claim_lines`` against its own header to detect malformed files and schema drift."""
    return audit_files(read_table(spark, data_dir, "claim_lines"), order_by="line_id")


def claims_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a folder of claim CSV files, each with a header, into a typed Parquet table.

    Malformed lines are quarantined alongside the table with their file name and rejection reason.
    """
    return ingest_csv(
        input_dir,
        resolve_job_folder(spark, output_dir, "claims_ingest") / "records",
        RECORD_SCHEMA,
        RECORD_CSV,
    )


def claims_read_inferred(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read claim CSV files with schema inference, taking names from the header and types from the data.

    Intended for exploring a new extract. A single malformed number causes its column to be inferred as
    string, and lines with the wrong number of fields are dropped.
    """
    return good_records(read_csv(spark, input_dir, RECORD_CSV))


def claims_merge_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed's inserts and updates with the claims table so retraining uses current amounts.

    A record's latest version replaces its entire row. The result is written to a new table with an
    ``origin`` column; the inputs are not modified, so the job is idempotent. Deliveries with a null
    ``row_id`` are quarantined.
    """
    folder = resolve_job_folder(spark, output_dir, "claims_merge_feed")
    feed_df = claim_feed(spark, data_dir)
    (folder / "quarantine").write_table(
        feed_df.where(col(KEY).isNull()).withColumn(REASON, lit(KEY))
    )
    with cached(current_versions(feed_df, [KEY], FEED_VERSION_COLUMNS)) as latest_df:
        return (folder / "merged").write_table(
            merge_records(read_raw_claims(spark, data_dir), latest_df, KEY)
        )
