"""Schema, feature definitions and loaders for the claims dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tablelearn.execution import checkpoint_to_shared_dir
from tablelearn.functions.draws import PortableSampler
from tablelearn.models import ModelSpec
from tablelearn.operators.cleaning import nullify_sentinels
from tablelearn.operators.preparation import PreparationConfig
from tablelearn.operators.sampling import SPLIT, TRAIN, Splits
from tablelearn.sources.csv_files import CsvLayout
from tablelearn.sources.tables import read_table


def _make_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _numbered_names(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{number}" for number in range(1, count + 1)]


# The 35 columns of a record, in file order.
RECORD_SCHEMA = StructType(
    _make_fields(LongType(), "row_id", "household_id")
    + _make_fields(IntegerType(), "vehicle", "calendar_year", "model_year")
    + _make_fields(
        StringType(),
        "blind_make",
        "blind_model",
        "blind_submodel",
        *_numbered_names("cat", 12),
        "ordcat",
    )
    + _make_fields(DoubleType(), *_numbered_names("var", 8))
    + _make_fields(StringType(), "nvcat")
    + _make_fields(DoubleType(), *_numbered_names("nvvar", 4), "claim_amount")
)
RECORD_CSV = CsvLayout(header_field="Row_ID")

KEY = "row_id"
IDENTIFIERS = (KEY, "household_id", "vehicle")
AMOUNT = "claim_amount"
LABEL = "claim"
YEAR = "calendar_year"

# The feed can contain multiple versions of a record; the latest sorts highest on these columns.
FEED_VERSION_COLUMNS = ("changed_at", "delivery_id")

# The 17 features. Other categoricals have too many missing values or high cardinality; var8 is for analysis only.
CATEGORICAL_FEATURES = ("model_year", "calendar_year", "cat3", "cat8", "cat9", "cat10")
VEHICLE_CODES = ("blind_make", "blind_model", "blind_submodel")
NUMERIC_FEATURES = (*_numbered_names("var", 7), *_numbered_names("nvvar", 4))
ALL_NUMERIC_FEATURES = (*_numbered_names("var", 8), *_numbered_names("nvvar", 4))

# Undersampling zero-amount records to 1.1% gives a ratio of about 60 non-claims to 40 claims.
PREPARATION = PreparationConfig(
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    AMOUNT,
    LABEL,
    zero_rate=0.011,
    also_required=["var8"],
)
DRAWS = PortableSampler(KEY)

COST_SPEC = ModelSpec(AMOUNT, NUMERIC_FEATURES, CATEGORICAL_FEATURES, KEY)
GATE_SPEC = ModelSpec(LABEL, NUMERIC_FEATURES, CATEGORICAL_FEATURES, KEY)
WIDE_COST_SPEC = ModelSpec(
    AMOUNT,
    NUMERIC_FEATURES,
    (*CATEGORICAL_FEATURES, *VEHICLE_CODES),
    KEY,
    optional=VEHICLE_CODES,
)


def read_raw_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicle_claims")


def claim_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "claim_feed")


def load_clean_claims(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Load records with all required values, selecting the key, modelling columns and ``extra_columns``."""
    return PREPARATION.clean(
        read_raw_claims(spark, data_dir), keep=[KEY, *extra_columns]
    )


def load_claims_with_vehicle_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load clean records with their vehicle codes, replacing missing-value sentinels with null."""
    return nullify_sentinels(load_clean_claims(spark, data_dir, *VEHICLE_CODES))


def load_prepared_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load clean records, undersample the zero amounts and add a ``split`` column."""
    return PREPARATION.rebalance_and_split(load_clean_claims(spark, data_dir), DRAWS)


def load_claim_splits(spark: SparkSession, data_dir: str) -> Splits:
    """Load the prepared train/test splits. They are only 2% of the table, so they are checkpointed to avoid rescans."""
    return Splits.of(
        checkpoint_to_shared_dir(
            load_prepared_claims(spark, data_dir).hint("rebalance")
        )
    )


def add_training_flag(clean_df: DataFrame) -> DataFrame:
    """Add ``is_training`` to clean records."""
    is_training = expr(PREPARATION.is_sampled(DRAWS)) & (col(SPLIT) == TRAIN)
    return (
        PREPARATION.split(clean_df, DRAWS)
        .withColumn("is_training", is_training)
        .drop(SPLIT)
    )
