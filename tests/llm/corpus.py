"""Synthetic test documents and pure-Python reference implementations for the operators."""

import random
import re
from collections.abc import Hashable, Iterable

import pandas as pd
from pyspark.sql import DataFrame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "en": "th er on an ing ly sh wh ea".split(),
    "de": "sch ung ein ach keit tz pf ü ß".split(),
    "ru": "ст но ра ни ко ть ый же щи".split(),
}


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate synthetic words, twelve per line, with a real stop word at every ninth position."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]
    words[3::9] = [{"en": "the", "de": "und", "ru": "и"}[lang]] * len(words[3::9])
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


LONG_TEXT = generate_text(0, 90_000)

EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, " \t\r\n\v\f", "de", None),
    (4, "one", "en", None),
    (5, "x" * 30_000, None, "b"),
    (6, LONG_TEXT, "en", "b"),
    (7, generate_text(1, 80), "en", "a"),
    (7, generate_text(1, 80), "en", "a"),
    (-8, generate_text(2, 80, "de"), "de", ""),
    (None, generate_text(2, 80, "de"), "de", "b"),
    (None, generate_text(3, 70, "ru"), "ru", None),
    (None, None, None, None),
    (9, "12 \U0001f697   \x00 --", "en", "é"),
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, width: int) -> frozenset:
    tokens = words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return frozenset(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def held_out_rows(result: DataFrame, data_dir: str, table_name: str) -> pd.DataFrame:
    """Join a job's result to a stored table on ``doc_id`` and return the held-out rows."""
    joined = result.toPandas().merge(
        pd.read_parquet(f"{data_dir}/{table_name}.parquet"), on="doc_id"
    )
    return joined[joined.held_out]


def assert_preserves_input(
    result: DataFrame, docs: DataFrame, output_cols: Iterable[str]
) -> None:
    """Assert that the result preserves the input rows and columns, differing only in ``output_cols``."""
    assert set(result.columns) == {*docs.columns, *output_cols}
    assert sorted(map(repr, result.drop(*output_cols).collect())) == sorted(
        map(repr, docs.drop(*output_cols).collect())
    )
