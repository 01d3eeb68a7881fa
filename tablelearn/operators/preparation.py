"""Prepare labelled, rebalanced and split training data from a raw table with a zero-inflated amount."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tablelearn.functions.amounts import nonzero_label
from tablelearn.functions.draws import Sampler
from tablelearn.functions.sql import Sql, column, quoted
from tablelearn.operators.cleaning import cast_columns, drop_incomplete
from tablelearn.operators.sampling import (
    SPLIT,
    TEST,
    TRAIN_SHARE,
    is_sampled,
    assign_train_test_split,
)


@dataclass(frozen=True)
class PreparationConfig:
    """Column roles and the rebalancing and train/test split settings for a raw table.

    Rows must be complete in the features, the ``amount`` and the ``also_required`` columns. Missing values
    in other columns are allowed. Every step is a filter or a projection, so nothing is shuffled.
    """

    categorical: Sequence[str]
    numeric: Sequence[str]
    amount: str
    label: str
    zero_rate: float
    also_required: Sequence[str] = ()
    train_share: float = TRAIN_SHARE

    @property
    def required(self) -> list[str]:
        return [*self.categorical, *self.numeric, *self.also_required, self.amount]

    @property
    def columns(self) -> list[str]:
        """The modelling columns of a prepared row."""
        return [*self.categorical, *self.numeric, self.amount, self.label]

    def labelled(self, raw_df: DataFrame) -> DataFrame:
        """Cast categorical columns to strings and add the 0/1 label, keeping all rows."""
        cast_df = cast_columns(raw_df, dict.fromkeys(self.categorical, "string"))
        return cast_df.withColumn(self.label, expr(nonzero_label(quoted(self.amount))))

    def clean(self, raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Drop incomplete rows, add the label and select the ``keep`` and modelling columns."""
        complete_df = drop_incomplete(raw_df, self.required)
        return self.labelled(complete_df).select(*map(column, [*keep, *self.columns]))

    def is_sampled(self, sampler: Sampler) -> Sql:
        """Build a predicate that keeps all label-1 rows and samples label-0 rows at ``zero_rate``."""
        return is_sampled(self.label, {0: self.zero_rate, 1: 1.0}, sampler)

    def split(self, clean_df: DataFrame, sampler: Sampler) -> DataFrame:
        """Add the ``split`` column, placed before the modelling columns."""
        other_cols = [name for name in clean_df.columns if name not in self.columns]
        return assign_train_test_split(clean_df, sampler, self.train_share).select(
            *map(column, [*other_cols, SPLIT, *self.columns])
        )

    def rebalance_and_split(
        self,
        clean_df: DataFrame,
        sampler: Sampler,
        rebalance: Literal["all", "train"] = "all",
    ) -> DataFrame:
        """Undersample zero-amount rows and assign the train/test split.

        With ``rebalance="train"`` all test rows are kept, so test errors reflect the true class distribution.
        """
        if rebalance not in ("all", "train"):
            raise ValueError(f"rebalance must be 'all' or 'train', not {rebalance!r}")
        in_sample = expr(self.is_sampled(sampler))
        return self.split(clean_df, sampler).where(
            in_sample if rebalance == "all" else (col(SPLIT) == TEST) | in_sample
        )
