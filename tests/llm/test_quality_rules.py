import random
import re
from collections import Counter

import pytest

from tablelearn.llm.quality_rules import COUNT_METRICS, Rule, apply_rules
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_input,
    generate_text,
    words,
)
from tests.support import assert_rows, get_query_plan, values

BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def plain_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(texts):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "A",
        "#",
        "\U0001f697",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\v",
        " ",
    ]
    corpus = ["".join(rng.choices(fragments, k=size)) for size in range(0, 600, 2)] + [
        "a a a",
        "a a a a",
    ]
    assert_rows(
        apply_rules(texts(corpus)).select(BASE_METRICS), map(plain_counts, corpus)
    )


def test_each_quality_defect_fails_only_the_matching_rule(texts):
    valid_text = generate_text(0, 120)
    # Synthetic low-quality examples, all derived from the same valid text.
    expected = {
        valid_text: [],
        generate_text(0, 50): [],
        generate_text(0, 49): ["n_words"],
        valid_text.replace(" the ", "# the# "): ["symbols_per_word"],
        re.sub(r"\bthe\b", "", valid_text): ["stop_word_share"],
        valid_text.replace("th", "thhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhh")
        + " the and of": ["mean_word_length"],
        f"{valid_text} {valid_text}": ["repeat_word_share"],
        valid_text + "\nok" * 15: ["dup_line_share"],
        "- " + valid_text.replace("\n", "\n• "): ["bullet_line_share"],
        valid_text.replace("\n", "...\n"): ["ellipsis_line_share"],
    }
    result_df = apply_rules(texts(expected))
    assert_rows(
        result_df.select("text", "failed_rules", "kept"),
        [(text, failures, not failures) for text, failures in expected.items()],
    )


def test_stop_words_ignore_case_and_ellipses_match_only_at_line_end(texts):
    docs = texts(["FÜR Für für fürs THE then", "a...\nb… \r\nc... d\ne.."])
    assert_rows(
        apply_rules(docs).select("n_stop_words", "n_ellipsis_lines"), [(4, 0), (0, 2)]
    )
    assert values(apply_rules(docs, stop_words=()), "n_stop_words") == [0, 0]


def test_custom_rules_compile_to_projections(spark):
    docs = spark.range(4).selectExpr("repeat('ja nee ', int(id)) AS text")
    result_df = apply_rules(
        docs,
        [Rule("n_words", 2, 4), Rule("stop_word_share", at_least=0.5)],
        stop_words={"ja"},
    )
    assert values(result_df, "kept") == [False, True, True, False]
    assert not re.search("Exchange|Python|Generate|Join", get_query_plan(result_df))
    with pytest.raises(ValueError, match="Unknown measures"):
        apply_rules(docs, [Rule("beauty")])


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    result_df = apply_rules(odd_docs)
    assert_rows(
        result_df.select(BASE_METRICS),
        [plain_counts(text) for _, text, *_ in EDGE_CASE_ROWS],
    )
    assert_preserves_input(
        result_df, odd_docs, [*COUNT_METRICS, "failed_rules", "kept"]
    )
    assert_rows(
        result_df.where("kept").select("doc_id"), [(6,), (7,), (7,), (-8,), (None,)]
    )
    assert apply_rules(no_docs).isEmpty()
