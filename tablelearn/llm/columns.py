"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    replace,
    shiftrightunsigned,
    struct,
    xxhash64,
)

# Space, tab, line feed, vertical tab, form feed and carriage return. A word is a sequence of any other characters.
WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def remove_chars(text: Column, characters: str) -> Column:
    """Remove the given characters. ``replace`` operates on bytes, whereas a regex would decode the text first."""
    for character in characters:
        text = replace(text, lit(character))
    return text


def row_key() -> Column:
    """Build a composite key that handles null or duplicate ids. Only rows with the same id and text share a key."""
    return struct(col("doc_id"), xxhash64(text_or_empty()).alias("text_hash"))


def hash_to_uniform(*values: Column) -> Column:
    """A number strictly between 0 and 1 that looks random but depends only on the values."""
    return (shiftrightunsigned(xxhash64(*values), 12) + 0.5) / 2.0**52


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
