"""Feature encoding jobs for clean claim records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from tablelearn.operators.cleaning import nullify_sentinels
from tablelearn.operators.encoding import (
    assemble_features,
    index_categories,
    level_index,
    one_hot_categories,
    sparse_features,
)
from tablelearn.operators.reshaping import COLUMN_NAME, LEVEL_NAME, unpivot_categorical
from tablelearn.plans.claims.dataset import (
    AMOUNT,
    CATEGORICAL_FEATURES,
    KEY,
    NUMERIC_FEATURES,
    WIDE_COST_SPEC,
    claim_feed,
    load_clean_claims,
    load_claims_with_vehicle_codes,
    add_training_flag,
)


def claims_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each categorical feature's levels from 0 in descending order of frequency."""
    return level_index(load_clean_claims(spark, data_dir), CATEGORICAL_FEATURES).drop(
        "n_levels"
    )


def claims_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each categorical feature, dropping its least frequent level."""
    clean_df = load_clean_claims(spark, data_dir)
    encoded_df = one_hot_categories(
        index_categories(clean_df, clean_df, CATEGORICAL_FEATURES),
        CATEGORICAL_FEATURES,
        drop_last=True,
    )
    return encoded_df.select(KEY, *(f"{name}_ohe" for name in CATEGORICAL_FEATURES))


def claims_linear_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build linear-model feature vectors for all clean records: one-hot training levels, then numeric features."""
    return _features(
        one_hot_categories(_load_indexed_claims(spark, data_dir), CATEGORICAL_FEATURES),
        "ohe",
    )


def claims_sparse_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sparse linear-model feature vectors for all clean records, including high-cardinality vehicle codes.

    These are the features that ``Ridge`` and ``Gamma`` are fitted on under ``WIDE_COST_SPEC``. A missing or
    unseen code is encoded as all zeros.
    """
    claims_df = add_training_flag(load_claims_with_vehicle_codes(spark, data_dir))
    categorical_columns = WIDE_COST_SPEC.categorical
    indexed_df = index_categories(
        claims_df, claims_df.where("is_training"), categorical_columns
    )
    return sparse_features(indexed_df, categorical_columns, NUMERIC_FEATURES).select(
        KEY, "is_training", "n_slots", "slots", "slot_values"
    )


def claims_tree_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build tree-model feature vectors for all clean records: training level indices, then numeric features."""
    return _features(_load_indexed_claims(spark, data_dir), "index")


def claims_unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the categorical levels absent from the training data of the ``gate`` or ``size`` model.

    The severity (``size``) model trains on positive amounts only, so it covers fewer levels. Each level is
    reported with its counts of clean stored records and distinct feed deliveries.
    """
    group_keys = [COLUMN_NAME, LEVEL_NAME]
    flagged_df = add_training_flag(load_clean_claims(spark, data_dir)).withColumns(
        {"gate": col("is_training"), "size": col("is_training") & (col(AMOUNT) > 0)}
    )
    stored_counts_df = (
        unpivot_categorical(flagged_df, CATEGORICAL_FEATURES, keep=["gate", "size"])
        .groupBy(group_keys)
        .agg(
            count("*").alias("n_rows"),
            count_if("gate").alias("gate"),
            count_if("size").alias("size"),
        )
    )
    deliveries_df = nullify_sentinels(
        claim_feed(spark, data_dir).select("delivery_id", *CATEGORICAL_FEATURES)
    ).distinct()
    feed_counts_df = (
        unpivot_categorical(deliveries_df, CATEGORICAL_FEATURES)
        .groupBy(group_keys)
        .agg(count("*").alias("n_deliveries"))
    )

    count_columns = ["n_rows", "n_deliveries"]
    return (
        stored_counts_df.unionByName(feed_counts_df, allowMissingColumns=True)
        .groupBy(group_keys)
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in [*count_columns, "gate", "size"]
            )
        )
        .unpivot([*group_keys, *count_columns], ["gate", "size"], "model", "n_training")
        .where(col("n_training") == 0)
        .select("model", *group_keys, *count_columns)
    )


def _load_indexed_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    clean_df = add_training_flag(load_clean_claims(spark, data_dir))
    return index_categories(
        clean_df, clean_df.where("is_training"), CATEGORICAL_FEATURES
    )


def _features(encoded_df: DataFrame, encoding: str) -> DataFrame:
    input_columns = [
        *(f"{name}_{encoding}" for name in CATEGORICAL_FEATURES),
        *NUMERIC_FEATURES,
    ]
    return assemble_features(encoded_df, input_columns).select(
        KEY, "is_training", "features"
    )
