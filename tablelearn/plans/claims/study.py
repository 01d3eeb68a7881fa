"""End-to-end claims pipeline, from raw CSV ingestion to cost model evaluation."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tablelearn.functions.draws import SeededSampler
from tablelearn.models.comparison import evaluate_hard_predictions, tune_then_refit
from tablelearn.models.tuning import FITS_AT_ONCE, Grid, expand_grid
from tablelearn.operators.correlation import rank_correlations
from tablelearn.operators.profiling import class_balance, profile_missing_values
from tablelearn.operators.sampling import ROW_KEY, SPLIT, TRAIN
from tablelearn.plans.claims.costs import compare_cost_models, fit_cost_models
from tablelearn.plans.claims.dataset import (
    ALL_NUMERIC_FEATURES,
    AMOUNT,
    COST_SPEC,
    GATE_SPEC,
    LABEL,
    PREPARATION,
)
from tablelearn.plans.claims.ingest import claims_ingest
from tablelearn.plans.claims.presets import GATE, GATE_GRID
from tablelearn.sources.csv_files import keyed_records
from tablelearn.sources.folders import StorageFolder, resolve_job_folder
from tablelearn.sources.splits import stored_splits

# IDs in raw files can be missing or duplicated, so sampling is keyed on the source file and line.
DRAWS = SeededSampler(ROW_KEY)


def claims_study(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    grid: Grid = GATE_GRID,
    fits_at_once: int = FITS_AT_ONCE,
) -> DataFrame:
    """Load, profile, clean, rebalance and split claim CSV files, then fit and evaluate the cost models.

    Returns one row each for ``linear``, ``gamma`` and ``two_part``. The gate classifier is also tuned over ``grid``;
    the best candidate is reported but does not replace the fitted gate. Records, splits and reports are written
    to ``output_dir``, and a rerun resumes from the saved splits without rereading the input files.
    """
    expand_grid(GATE, grid)
    folder = resolve_job_folder(spark, output_dir, "claims_study")
    splits = stored_splits(
        folder / "splits", lambda: _profile_and_prepare(input_dir, folder)
    )
    folder.report(
        "class_shares",
        class_balance((folder / "splits").read_table(), LABEL, by=[SPLIT]),
    )

    linear, two_part = fit_cost_models(splits.train, replace(COST_SPEC, key=ROW_KEY))
    folder.report(
        "gamma_fit", {"n_negative_left_out": two_part.size.n_negative_left_out}
    )
    tune_then_refit(
        folder,
        splits,
        replace(GATE_SPEC, key=ROW_KEY),
        GATE,
        grid,
        DRAWS,
        fits_at_once=fits_at_once,
    )

    gate_accuracy = lit(
        evaluate_hard_predictions(two_part.gate, splits.test, LABEL)["accuracy"]
    ).cast("double")
    model_col = col("model")
    return (
        compare_cost_models(linear, two_part, splits.test)
        .where(model_col != "zero")
        .select(
            model_col,
            *(
                lit(count).cast("bigint").alias(name)
                for name, count in _read_stage_counts(folder).items()
            ),
            "n_test",
            "mse",
            "mae",
            when(model_col == "two_part", gate_accuracy).alias("gate_accuracy"),
            "fit_seconds",
        )
    )


def _profile_and_prepare(input_dir: str, folder: StorageFolder) -> DataFrame:
    """Ingest the raw records, write the profiling reports, and return the cleaned, rebalanced and split rows."""
    raw_df = claims_ingest(folder.spark, input_dir, folder.path)
    folder.report("missing_values", profile_missing_values(raw_df))

    clean_df = PREPARATION.clean(raw_df, keep=["var8"])
    folder.report(
        "correlations",
        rank_correlations(clean_df, AMOUNT, [*ALL_NUMERIC_FEATURES, AMOUNT]),
    )
    keyed_df = PREPARATION.clean(keyed_records(folder / "records"), keep=[ROW_KEY])
    return PREPARATION.rebalance_and_split(keyed_df, DRAWS).hint("rebalance")


def _read_stage_counts(folder: StorageFolder) -> dict[str, int]:
    """Read each pipeline stage's row count from the saved reports to avoid rescanning the data."""
    class_counts = folder.read_report("class_shares")
    return {
        "n_raw": folder.read_report("missing_values")[0]["n_rows"],
        "n_clean": folder.read_report("correlations")[0]["n_pairs"],
        "n_nonzero": sum(row["n_rows"] for row in class_counts if row[LABEL] == 1),
        "n_train": sum(row["n_rows"] for row in class_counts if row[SPLIT] == TRAIN),
    }
