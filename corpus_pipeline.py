"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are written to storage and read back, so losing an
executor recomputes at most part of one stage.

Every stage processes texts of any length without truncation and returns an empty table for empty input. All
stages except the last preserve every input column, regardless of its name or null values.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tablelearn.llm import jobs
from tablelearn.llm.columns import unique_column_name
from tablelearn.llm.exact_dedup import drop_exact_duplicates
from tablelearn.llm.mixing import mix_sources
from tablelearn.llm.near_dedup import drop_near_duplicates
from tablelearn.llm.sketches import SimilarityConfig
from tablelearn.sources.folders import resolve_job_folder
from tablelearn.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    Texts that are null or have no words are dropped. The score threshold is inclusive. Duplicate rows and rows
    with a null id are each scored on their text alone.
    """
    model = jobs.train_quality_model(spark, sf_dir)
    score_col = unique_column_name(docs, "score")
    return (
        model.score(docs, score_col)
        .where(col(score_col) >= jobs.QUALITY_THRESHOLD)
        .drop(score_col)
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id.

    Null, empty and blank texts are treated as equal, so only one is kept. Duplicate rows are also reduced to
    one. Null ids sort last.
    """
    return drop_exact_duplicates(docs, prefer=length)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates that share 80% of their five-word shingles and keep the smallest id per cluster.

    The similarity threshold is inclusive. Texts that are null or have no words match nothing and are kept.
    Duplicate rows are kept at most once, and null ids sort last.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Oversampled documents are repeated with their original id.

    A null source is treated as its own source, and rows with a null id are sampled by text. Texts that are null
    or have no words are dropped. Duplicate rows get the same random value, so they are kept or dropped together.
    """
    return mix_sources(docs, jobs.MIX_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including duplicates, into 4,096-token sequences.

    A null or empty text yields only the EOS token, texts longer than a sequence are split into chunks, and null
    ids are preserved. Equal-length chunks are packed in storage order. Other columns are dropped.
    """
    return jobs.build_sequence_layout(docs)


STAGES = [
    ("quality_classifier", keep_good),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Reuse ``output_dir`` to resume an interrupted run."""
    job_folder = resolve_job_folder(spark, output_dir, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = job_folder / name
        docs = (
            table.read_table()
            if table.has_table()
            else table.write_table(stage(spark, docs, sf_dir))
        )
    return docs
