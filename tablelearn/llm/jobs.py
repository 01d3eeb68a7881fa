"""Jobs that run each corpus operator on a full stored table: ``documents`` (with ``labels`` for training) or ``pages``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    octet_length,
)

from tablelearn.llm.columns import text_or_empty
from tablelearn.llm.exact_dedup import find_exact_duplicates
from tablelearn.llm.html_extraction import fit_extractor
from tablelearn.llm.language_id import fit_language_model
from tablelearn.llm.mixing import MixConfig, plan_mix
from tablelearn.llm.near_dedup import find_near_duplicates
from tablelearn.llm.packing import (
    SequenceCapacity,
    pack_chunks,
    pack_sequences,
    tokenize_into_chunks,
)
from tablelearn.llm.quality_classifier import QualityModel, fit_quality_model
from tablelearn.llm.quality_rules import apply_rules
from tablelearn.llm.sketches import SimilarityConfig
from tablelearn.llm.token_counts import count_tokens
from tablelearn.llm.tokenization import resolve_tokenizer_path
from tablelearn.llm.toxicity import fit_toxicity_model
from tablelearn.sources.tables import read_table

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3
MIX_CONFIG = MixConfig(weights=(1, 2, 3), total=1.0, max_copies=3)

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024

PACKING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SEQUENCE_CAPACITY = SequenceCapacity(tokens=4096)


def is_held_out() -> Column:
    """Flag the 25% holdout split, which is excluded from training. CRC32 makes it reproducible on any system."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def load_training_labels(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Load column ``name`` of the ``labels`` table as ``label``, excluding held-out documents."""
    return (
        read_table(spark, tables, "labels")
        .where(~is_held_out())
        .select("doc_id", col(name).alias("label"))
    )


def train_quality_model(spark: SparkSession, tables: str) -> QualityModel:
    """Train the quality classifier on the labelled documents in the ``tables`` directory."""
    return fit_quality_model(
        read_table(spark, tables, "documents"),
        load_training_labels(spark, tables, "quality"),
    )


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a checksum replacing its token ids."""
    return pack_chunks(
        _chunk_documents(docs, tokenizer_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids"),
        SEQUENCE_CAPACITY,
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 80% of their two-word shingles, and keep the smallest id in each group."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(
        docs, SimilarityConfig(shingle_words=2, percent=80)
    ).drop("row_key")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents and predict each document's probability of being high quality."""
    return _threshold_scores(
        train_quality_model(spark, data_dir).score(
            read_table(spark, data_dir, "documents")
        ),
        QUALITY_THRESHOLD,
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the documents with a language label and identify the languages of every document."""
    docs = read_table(spark, data_dir, "documents")
    predictions = fit_language_model(docs.where(~is_held_out())).identify(docs)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "languages"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace, and keep the longest in each group."""
    groups = find_exact_duplicates(
        read_table(spark, data_dir, "documents"), prefer=length
    )
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample sources with round-robin weights of 1, 2 and 3, and report the sampled word count per document."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents and predict each document's probability of being toxic."""
    docs = read_table(spark, data_dir, "documents")
    return _threshold_scores(
        fit_toxicity_model(docs, load_training_labels(spark, data_dir, "toxic")).score(
            docs
        ),
        TOXICITY_THRESHOLD,
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the standard quality rules on every document and list the rules it fails."""
    n_words = col("n_words")
    base_failed = (n_words < 50) | (100 * col("n_repeat_words") > 50 * n_words)
    return apply_rules(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize all documents and pack them into as few sequences of 4,096 tokens as possible."""
    return build_sequence_layout(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack all documents, and return each sequence's token ids and document boundaries."""
    return pack_sequences(
        _chunk_documents(read_table(spark, data_dir, "documents"), tokenizer_dir),
        SEQUENCE_CAPACITY,
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, using a model fitted on pages with an identifiable article region."""
    pages = read_table(spark, data_dir, "pages")
    extracted = fit_extractor(pages).extract(pages)
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in every document, and flag documents over 1,024 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(
        docs, resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def _chunk_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    return tokenize_into_chunks(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        EOS_TOKEN_ID,
        SEQUENCE_CAPACITY,
    )


def _threshold_scores(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
