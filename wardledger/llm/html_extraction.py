"""Extract the main text of web pages as a maximum-scoring subsequence of their tokens.

This follows Pasternack and Roth, "Extracting article text from the web with maximum subsequence
segmentation" (2009). Labelled pages give a content rate for each token kind and zone: the fraction
of those tokens that belong to the article. Words are rewarded in proportion to that rate, and tags
are penalized in proportion to its complement. A linear scan then finds the contiguous region with
the highest total score.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.llm.corpus import bounded_sample, uniform_draw
from wardledger.llm.page_tokens import (
    BLOCK_TAG,
    DENSE,
    FURNITURE,
    HEADLINE_WORD,
    INLINE_TAG,
    LAYOUT_TAG,
    LINK_WORD,
    MARKED,
    SPARSE,
    UNMARKED,
    WORD,
    Page,
    Token,
)
from wardledger.llm.text_batches import Batches, slice_batches

# Score per word or tag, keyed by (kind, zone).
Weights = Mapping[tuple[str, str], float]

# The score of a word at a content rate of 1, and of a tag at a content rate of 0.
_WORD_BASE_WEIGHTS = {HEADLINE_WORD: 2, WORD: 1, LINK_WORD: 0.1}
_TAG_BASE_WEIGHTS = {INLINE_TAG: -1, BLOCK_TAG: -1, LAYOUT_TAG: -8}

# The prior content rate per zone, and the prior's strength as a pseudocount of labelled tokens.
_PRIOR_CONTENT_RATES = {
    MARKED: 0.999,
    DENSE: 0.95,
    SPARSE: 0.1,
    UNMARKED: 0.001,
    FURNITURE: 0.001,
}
_PRIOR_TOKEN_COUNT = 50


def label_by_markup(
    pages: DataFrame, sample_size: int = 2000, html: str = "html"
) -> DataFrame:
    """Generate training labels from pages whose markup identifies the article.

    Samples up to `sample_size` pages and, for those with article markup, returns the `html` and
    the article text as `main_text`.
    """
    sources = pages.select(F.col(html).cast("string").alias("html")).dropna()
    sample = bounded_sample(sources, sample_size, uniform_draw(0, "html"))
    return sample.mapInArrow(_label_batches, "html string, main_text string")


def fit_weights(labelled_pages: DataFrame) -> Weights:
    """Fit token weights from `html` and its ground-truth `main_text`, skipping rows with nulls.

    Each page is counted twice, with and without its article markup, so the weights generalize to
    unmarked pages. Weights for rare tokens stay close to the priors, and empty input uses only
    the priors.
    """
    partition_counts = (
        labelled_pages.select("html", "main_text")
        .dropna()
        .mapInArrow(
            _count_content_tokens,
            "kind string, zone string, content bigint, tokens bigint",
        )
    )
    totals = partition_counts.groupBy("kind", "zone").sum("content", "tokens").collect()
    observed_counts = {
        (kind, zone): (n_content, n_tokens)
        for kind, zone, n_content, n_tokens in totals
    }
    weights = {}
    for kind, base_weight in (_WORD_BASE_WEIGHTS | _TAG_BASE_WEIGHTS).items():
        for zone, prior_rate in _PRIOR_CONTENT_RATES.items():
            n_content, n_tokens = observed_counts.get((kind, zone), (0, 0))
            content_rate = (n_content + prior_rate * _PRIOR_TOKEN_COUNT) / (
                n_tokens + _PRIOR_TOKEN_COUNT
            )
            weights[kind, zone] = base_weight * (
                content_rate if base_weight > 0 else 1 - content_rate
            )
    return weights


def extract_main_text(
    pages: DataFrame, weights: Weights, html: str = "html"
) -> DataFrame:
    """Add the article as a `text` column, without markup, scripts, menus, ads, forms or comments.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single
    space. Null or empty pages, and pages without an article, produce an empty string. Pages are
    parsed in full regardless of length or nesting depth, and ties go to the first region. All rows
    are preserved, no other column is read, and an existing `text` column is overwritten.
    """

    @F.arrow_udf("string")
    def extract(sources: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(source.as_py(), weights) for source in sources),
            pa.string(),
        )

    return pages.withColumn("text", extract(F.col(html).cast("string")))


def extract_page_text(source: str | None, weights: Weights) -> str:
    """Return the full text of every block that overlaps the page's highest-scoring region."""
    tokens = _remove_boilerplate(Page(source or "").tokens())
    region = find_best_region(
        weights[token.kind, token.zone] * _get_token_size(token) for token in tokens
    )
    return " ".join(
        text
        for positions, text in _iter_text_blocks(tokens)
        if positions[0] < region.stop and positions[-1] >= region.start
    )


def find_best_region(scores: Iterable[float]) -> range:
    """Return the range of the first maximum-sum subarray, which is empty if no score is positive."""
    best_region = range(0)
    best_total = 0.0
    start = 0
    total = 0.0
    for position, score in enumerate(scores):
        if total <= 0:
            start, total = position, 0.0
        total += score
        if total > best_total:
            best_region = range(start, position + 1)
            best_total = total
    return best_region


def _get_token_size(token: Token) -> int:
    return token.words if token.kind in _WORD_BASE_WEIGHTS else 1


def _remove_boilerplate(tokens: Sequence[Token]) -> list[Token]:
    """Remove boilerplate text.

    Inside the article, each boilerplate run is collapsed to one empty token so that its tags
    don't split the article.
    """
    filtered_tokens = []
    for is_boilerplate, run in groupby(tokens, lambda token: token.zone == FURNITURE):
        if not is_boilerplate:
            filtered_tokens.extend(run)
        elif filtered_tokens and filtered_tokens[-1].zone in (MARKED, DENSE):
            filtered_tokens.append(
                next(run)._replace(zone=filtered_tokens[-1].zone, text="", words=0)
            )
        else:
            filtered_tokens.extend(token for token in run if not token.text)
    return filtered_tokens


def _iter_text_blocks(tokens: Sequence[Token]) -> Iterator[tuple[list[int], str]]:
    """Split on block and layout tags, yielding each block's token positions and normalized text."""
    is_boundary = [token.kind in (BLOCK_TAG, LAYOUT_TAG) for token in tokens]
    for _, run in groupby(range(len(tokens)), is_boundary.__getitem__):
        positions = list(run)
        if text := " ".join(
            "".join(tokens[position].text for position in positions).split()
        ):
            yield positions, text


def _label_batches(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "html"):
        for source in batch["html"].to_pylist():
            if (page := Page(source)).marks_its_article:
                article_tokens = [
                    token
                    for token in _remove_boilerplate(page.tokens())
                    if token.zone == MARKED
                ]
                text = " ".join(text for _, text in _iter_text_blocks(article_tokens))
                yield pa.record_batch({"html": [source], "main_text": [text]})


def _count_content_tokens(batches: Batches) -> Batches:
    content_counts = Counter()
    total_counts = Counter()
    for batch in slice_batches(batches, "html"):
        for source, expected_text in zip(
            batch["html"].to_pylist(), batch["main_text"].to_pylist()
        ):
            page = Page(source)
            for tokens in (
                _remove_boilerplate(page.tokens(use_markup))
                for use_markup in (True, False)
            ):
                region = _find_labelled_region(tokens, " ".join(expected_text.split()))
                for position, token in enumerate(tokens):
                    # Skip the tags enclosing the article so they don't bias the content rates.
                    if (
                        position in region
                        or token.words
                        or token.zone not in (MARKED, DENSE)
                    ):
                        total_counts[token.kind, token.zone] += _get_token_size(token)
                        content_counts[token.kind, token.zone] += _get_token_size(
                            token
                        ) * (position in region)
    for (kind, zone), count in total_counts.items():
        row = {
            "kind": kind,
            "zone": zone,
            "content": content_counts[kind, zone],
            "tokens": count,
        }
        yield pa.RecordBatch.from_pylist([row])


def _find_labelled_region(tokens: Sequence[Token], expected_text: str) -> range:
    """Return the token range whose blocks best match the ground-truth text."""
    blocks = list(_iter_text_blocks(tokens))
    block_range = find_best_region(
        len(text) * (1 if text in expected_text else -1) for _, text in blocks
    )
    positions = [
        position for block_index in block_range for position in blocks[block_index][0]
    ]
    return range(positions[0], positions[-1] + 1) if positions else range(0)
