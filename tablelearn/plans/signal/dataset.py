"""Schema of the detector events dataset and helpers to read, sample and split it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit, when
from pyspark.sql.types import DoubleType, StructField, StructType

from tablelearn.execution import limit_codegen_method_size
from tablelearn.functions.cells import is_binary, is_complete
from tablelearn.functions.draws import Sampler, PortableSampler
from tablelearn.functions.sql import all_of
from tablelearn.models import ModelSpec
from tablelearn.operators.sampling import (
    Splits,
    compute_sample_fraction,
    assign_train_test_split,
)
from tablelearn.sources.csv_files import CsvLayout
from tablelearn.sources.tables import read_table

KEY = "event_no"
LABEL = "label"
DATASET = "dataset"

# The 28 features, in file order: the lepton, the missing energy, four jets and seven derived masses.
FEATURES = (
    "lepton_pt",
    "lepton_eta",
    "lepton_phi",
    "missing_energy_magnitude",
    "missing_energy_phi",
    *(
        f"jet_{jet}_{measure}"
        for jet in (1, 2, 3, 4)
        for measure in ("pt", "eta", "phi", "b_tag")
    ),
    "m_jj",
    "m_jjj",
    "m_lv",
    "m_jlv",
    "m_bb",
    "m_wbb",
    "m_wwbb",
)

EVENT_SCHEMA = StructType(
    [StructField(name, DoubleType()) for name in (LABEL, *FEATURES)]
)
EVENT_CSV = CsvLayout(quoted=False)

# True for an event with a 0/1 label and 28 finite features. Never null.
IS_VALID = all_of([is_complete(EVENT_SCHEMA, EVENT_SCHEMA.names), is_binary(LABEL)])

SPEC = ModelSpec(LABEL, FEATURES, key=KEY)
DRAWS = PortableSampler(KEY)

# Tuning samples 1% of the events, or more if that would be too few rows to compare candidates reliably.
TUNING_FRACTION = 0.01
MIN_TUNING_ROWS = 2_000


def read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "signal_events")


def load_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_codegen_method_size(spark)
    return read_raw_events(spark, data_dir).where(IS_VALID)


def load_event_splits(spark: SparkSession, data_dir: str) -> Splits:
    """Load the valid events and split them 70/30 into training and test sets."""
    return Splits.of(assign_train_test_split(load_valid_events(spark, data_dir), DRAWS))


def compute_tuning_fraction(valid_df: DataFrame) -> float:
    return compute_sample_fraction(valid_df, TUNING_FRACTION, MIN_TUNING_ROWS)


def build_full_and_sample_datasets(
    valid_df: DataFrame, sampler: Sampler, fraction: float
) -> DataFrame:
    """Assign each event a ``split`` with ``dataset`` set to ``full``, and duplicate a ``fraction`` as ``sample``.

    A sampled event has the same split in both datasets, so final test rows never leak into training during tuning.
    """
    is_sampled = expr(sampler.below("sample", fraction))
    datasets = when(is_sampled, lit(["full", "sample"])).otherwise(lit(["full"]))
    return assign_train_test_split(valid_df, sampler).withColumn(
        DATASET, explode(datasets)
    )
