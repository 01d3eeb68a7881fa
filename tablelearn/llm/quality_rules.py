"""Rule-based quality filtering: a table of thresholds compiled into one projection of built-in functions."""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tablelearn.llm.columns import (
    WORD_PATTERN,
    unique_column_name,
    text_or_empty,
    split_words,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦▪]\s"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*$"

# The most common function words in English, German, Spanish and French.
STOP_WORDS = frozenset("""
    a an and are as at be by for from have in is it not of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    al con de del el en es la las los no para por que se su un una y
    au avec dans du est et il le les par pas pour qui sur une
    """.split())

COUNT_METRICS = (
    *("n_words", "word_chars", "n_symbols", "n_stop_words", "n_repeat_words"),
    *("n_lines", "n_dup_lines", "n_bullet_lines", "n_ellipsis_lines"),
)

# Maps each ratio metric to its (numerator, denominator) counts.
RATIO_METRICS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


class Rule(NamedTuple):
    """Inclusive bounds that a text must meet on ``measure``, a metric from ``COUNT_METRICS`` or ``RATIO_METRICS``."""

    measure: str
    at_least: float = 0.0
    at_most: float = float("inf")


RULES = (
    Rule("n_words", at_least=50),
    Rule("mean_word_length", at_least=3, at_most=12),
    Rule("symbols_per_word", at_most=0.1),
    Rule("stop_word_share", at_least=0.02),
    Rule("repeat_word_share", at_most=0.5),
    Rule("dup_line_share", at_most=0.5),
    Rule("bullet_line_share", at_most=0.9),
    Rule("ellipsis_line_share", at_most=0.3),
)

_POSITION_MASK = 2**31 - 1


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``COUNT_METRICS`` of each ``text``, the metrics that violate a rule as ``failed_rules``, and ``kept``.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Lines are split on line
    feeds and counted only if they contain a word; ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any trigram that occurs more than once.

    Each row is evaluated independently and in full, in O(n log n) time in its length, so duplicate rows get the
    same result and empty input stays empty. Null text is treated as empty, and a ratio with a zero denominator
    is 0. Existing output columns are overwritten; other columns pass through, including nulls.
    """
    unknown_metrics = [
        rule.measure
        for rule in rules
        if rule.measure not in (*COUNT_METRICS, *RATIO_METRICS)
    ]
    if unknown_metrics:
        raise ValueError(
            f"Unknown measures {unknown_metrics}; choose from {[*COUNT_METRICS, *RATIO_METRICS]}"
        )

    def evaluate_rules(counts: Column) -> Column:
        violations = (
            when(~_metric_column(counts, name).between(low, high), name)
            for name, low, high in rules
        )
        return counts.withField(
            "failed_rules", array_compact(array(*violations).cast("array<string>"))
        )

    result_col = unique_column_name(docs, "verdict")
    outputs = {name: col(result_col)[name] for name in (*COUNT_METRICS, "failed_rules")}
    return (
        docs.withColumn(
            result_col,
            _let(_compute_counts(text_or_empty(), stop_words), evaluate_rules),
        )
        .withColumns({**outputs, "kept": size(outputs["failed_rules"]) == 0})
        .drop(result_col)
    )


def _metric_column(counts: Column, name: str) -> Column:
    if name in COUNT_METRICS:
        return counts[name]
    numerator, denominator = RATIO_METRICS[name]
    return counts[numerator] / greatest(counts[denominator], lit(1))


def _compute_counts(text: Column, stop_words: Collection[str]) -> Column:
    def build_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(sorted(stop_words)))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN))
            ),
        }
        return struct(
            *(counts[name].cast("long").alias(name) for name in COUNT_METRICS)
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _let(
        struct(split_words(text).alias("words"), lines.alias("lines")), build_counts
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting integers is much faster than sorting strings, so each trigram's hash and position are packed into
    one integer. Only trigrams with a duplicate hash are then sorted and compared as strings.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(3)]

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(_POSITION_MASK).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("window"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - 3)
    packed = transform(
        starts,
        lambda start: xxhash64(*get_trigram(start)).bitwiseAND(~_POSITION_MASK) + start,
    )
    candidates = _find_duplicate_items(
        packed, lambda value: value.bitwiseAND(~_POSITION_MASK)
    )
    duplicates = _find_duplicate_items(
        transform(candidates, unpack_trigram), lambda trigram: trigram["window"]
    )
    covered_positions = flatten(
        transform(
            duplicates, lambda trigram: array(*(trigram["start"] + i for i in range(3)))
        )
    )
    return when(size(words) > 3, size(array_distinct(covered_positions))).otherwise(0)


def _find_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must make equal keys adjacent."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
            ),
        )

    return _let(sort_array(items), keep_adjacent_duplicates)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it on every lambda call."""
    return transform(array(value), func)[0]
