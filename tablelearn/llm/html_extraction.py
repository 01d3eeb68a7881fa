"""Extract the main text of a web page using maximum subsequence segmentation.

The probability that each token kind falls within the main content is estimated from labelled pages. Words are
scored with that probability (positive) and tags with its logarithm (negative). Paragraphs therefore raise the
score, tags between them incur a small penalty, and tags around the content incur a large one. A single linear
scan finds the highest-scoring token span.

If a page has an identifiable article region, from semantic markup or the element enclosing its headline,
probabilities are also conditioned on whether the token is inside or outside that region. Other pages fall back
to probabilities pooled over all labelled pages.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tablelearn.llm.markup import BLOCK_TAGS, Token, tokenize
from tablelearn.llm.tables import sample_n_rows
from tablelearn.llm.tasks import map_texts, make_text_udf

# Custom tags make the vocabulary unbounded. Only the most frequent kinds are learned; the rest use their prior.
MAX_TOKEN_KINDS = 10_000

# Prior content probabilities by region, and the weight of the prior as a pseudo-count.
_PRIORS = {"inside": 0.99, "outside": 0.01, "anywhere": 0.5}
_LINK_PRIOR = 0.1
_PRIOR_WEIGHT = 2

_BLOCK_BOUNDARY_TAGS = frozenset(
    template.format(name)
    for name in BLOCK_TAGS
    for template in ("<{}>", "</{}>", "<{} furniture>")
)
_COUNTS_SCHEMA = pa.schema(
    [
        ("place", pa.string()),
        ("kind", pa.string()),
        ("n_content", pa.int64()),
        ("n", pa.int64()),
    ]
)


@dataclass(frozen=True)
class ContentExtractor:
    """Main-text extractor holding content probabilities keyed by token region and kind."""

    probabilities: Mapping[tuple[str, str], float]

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add a ``text`` column with the main content of ``html``, without truncation or a shuffle.

        Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
        newlines. Boilerplate such as menus, ads, forms and comments is removed even inside an article.

        Null, empty and content-free pages yield an empty string. Ties between spans go to the first one.
        Duplicate rows are preserved, and empty input yields empty output. An existing ``text`` column is
        overwritten; all other columns pass through unchanged, including nulls.
        """

        def extract_batch(batch: pa.Array) -> pa.Array:
            return pa.array(
                [self.main_text(page or "") for page in batch.to_pylist()], pa.string()
            )

        extract_udf = make_text_udf(pages.sparkSession, extract_batch, "string")
        return pages.withColumn("text", extract_udf(col("html").cast("string")))

    def main_text(self, page: str) -> str:
        tokens = tokenize(page)
        content_span = find_max_subarray(
            list(map(self._score, tokens, _places(tokens)))
        )
        return "\n".join(text for text, _ in _iter_text_blocks(tokens[content_span]))

    def _score(self, token: Token, region: str) -> float:
        probability = self.probabilities.get((region, token.kind)) or _get_prior(
            region, token.kind
        )
        return (
            math.log(probability)
            if token.text is None
            else probability * len(token.text.split())
        )


def fit_extractor(
    pages: DataFrame, label: str | None = None, sample_size: int = 20_000
) -> ContentExtractor:
    """Fit content probabilities on a random sample of about ``sample_size`` pages.

    ``label`` names a column with each page's ground-truth main text, one block per line. If omitted, labels are
    derived from each page's article region. Pages with neither a label nor an article region are ignored.
    """

    def count_token_kinds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_content, n_total = Counter(), Counter()
        for batch in batches:
            for page, ground_truth in zip(
                batch["text"].to_pylist(), batch["truth"].to_pylist(), strict=True
            ):
                for key, is_content in _examples(tokenize(page or ""), ground_truth):
                    n_content[key] += is_content
                    n_total[key] += 1
        rows = [
            dict(
                zip(
                    _COUNTS_SCHEMA.names,
                    (*key, n_content[key], n_total[key]),
                    strict=True,
                )
            )
            for key in n_total
        ]
        yield pa.RecordBatch.from_pylist(rows, _COUNTS_SCHEMA)

    label_col = col(label) if label else lit(None)
    labelled = pages.where(label_col.isNotNull()) if label else pages
    sample = sample_n_rows(labelled, sample_size).select(
        col("html").cast("string").alias("text"),
        label_col.cast("string").alias("truth"),
    )
    counts = map_texts(
        sample, count_token_kinds, "place string, kind string, n_content long, n long"
    )
    totals = counts.groupBy("place", "kind").agg(
        F.sum("n_content"), F.sum("n").alias("n")
    )
    return ContentExtractor(
        {
            (region, kind): (n_content + _PRIOR_WEIGHT * _get_prior(region, kind))
            / (n_total + _PRIOR_WEIGHT)
            for region, kind, n_content, n_total in totals.orderBy(
                desc("n"), "place", "kind"
            ).take(MAX_TOKEN_KINDS)
        }
    )


def find_max_subarray(scores: Sequence[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm), or an empty slice if no sum is positive."""
    best_span = slice(0, 0)
    best_total = 0.0
    start = 0
    total = 0.0
    for end, score in enumerate(scores, start=1):
        total += score
        if total > best_total:
            best_span, best_total = slice(start, end), total
        elif total <= 0:
            start, total = end, 0.0
    return best_span


def _get_prior(region: str, kind: str) -> float:
    return _LINK_PRIOR if (region, kind) == ("anywhere", "a") else _PRIORS[region]


def _places(tokens: list[Token]) -> list[str]:
    """Label each token as ``inside`` or ``outside`` the article region, or ``anywhere`` if the page has none.

    Teasers and comments can also be marked up as articles, so the main article must contain the headline or,
    failing that, more than a fifth of the page's text.
    """
    text_lengths, headline_articles = Counter(), set()
    for token in tokens:
        if token.text:
            text_lengths[token.article] += len(token.text.strip())
        elif token.kind == "<h1>":
            headline_articles.add(token.article)
    min_length = text_lengths.total() / 5
    candidates = [
        article
        for article in text_lengths
        if article
        and (article in headline_articles or text_lengths[article] > min_length)
    ]
    if candidates:
        main_article = max(
            candidates,
            key=lambda article: (article in headline_articles, text_lengths[article]),
        )
        return [
            "inside" if token.article == main_article else "outside" for token in tokens
        ]
    if any(token.main for token in tokens):
        return ["inside" if token.main else "outside" for token in tokens]
    section = _find_headline_section(tokens)
    if section:
        return ["inside" if i in section else "outside" for i in range(len(tokens))]
    return ["anywhere"] * len(tokens)


def _find_headline_section(tokens: list[Token]) -> range | None:
    """Return the token range of the headline's nearest ancestor with over a fifth of the non-headline text.

    Return None if there is no such element, or if it looks like a whole page (all the text, or high link density).
    """
    start = end = next(
        (i for i, token in enumerate(tokens) if token.kind == "<h1>"), None
    )
    if start is None:
        return None
    text_lengths = [
        len(token.text.strip()) if token.text and token.kind != "h1" else 0
        for token in tokens
    ]
    prefix_sums = list(accumulate(text_lengths, initial=0))
    for depth in range(tokens[start].depth, 1, -1):
        while start > 0 and tokens[start - 1].depth >= depth:
            start -= 1
        while end < len(tokens) and tokens[end].depth >= depth:
            end += 1
        if (section_length := prefix_sums[end] - prefix_sums[start]) > prefix_sums[
            -1
        ] / 5:
            link_length = sum(
                text_lengths[i] for i in range(start, end) if tokens[i].kind == "a"
            )
            return (
                range(start, end)
                if section_length < prefix_sums[-1] and link_length < section_length / 5
                else None
            )
    return None


def _examples(
    tokens: list[Token], ground_truth: str | None
) -> Iterator[tuple[tuple[str, str], bool]]:
    """Yield ``((region, kind), is_content)`` training examples for a page's tokens."""
    regions = _places(tokens)
    if ground_truth is None:
        content_indices = [i for i, region in enumerate(regions) if region == "inside"]
    else:
        lines = set(ground_truth.split("\n"))
        content_indices = [
            i
            for text, indices in _iter_text_blocks(tokens)
            if text in lines
            for i in indices
        ]
    if content_indices:
        for i, (token, region) in enumerate(zip(tokens, regions, strict=True)):
            if not (token.text or "").isspace():
                for region_key in {region, "anywhere"}:
                    yield (region_key, token.kind), content_indices[
                        0
                    ] <= i <= content_indices[-1]


def _iter_text_blocks(tokens: list[Token]) -> Iterator[tuple[str, list[int]]]:
    """Yield the text and token indices of each non-empty block."""
    indices: list[int] = []
    for i, token in enumerate([*tokens, Token("</body>", None)]):
        if token.text is not None:
            indices.append(i)
        elif indices and token.kind in _BLOCK_BOUNDARY_TAGS:
            if text := " ".join("".join(tokens[j].text for j in indices).split()):
                yield text, indices
            indices = []
