"""Main text extraction from web pages using gradient-boosted trees over DOM nodes.

The trees estimate the probability that a node contains main text given that its parent does. A node's marginal
probability is the product of these along its path from the root, so dropping a node also drops all its descendants.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, lit, sequence, size, xxhash64

from herdstats.llm.arrays import from_list_array
from herdstats.llm.boosted_trees import Tree, fit_trees, predict_log_odds
from herdstats.llm.dom import Forest
from herdstats.llm.frames import staged, with_arrow_columns
from herdstats.llm.page_layouts import PageLayout
from herdstats.llm.text import iter_chunks
from herdstats.operators.distribution import spread

# Maximum paragraph length in a synthetic page. Longer blocks are split into several paragraphs.
PARAGRAPH_CHARS = 2_000
# A page is assumed to contain an article if any of its text nodes has at least this probability.
LIKELY_ENOUGH = 0.1

# Log-probabilities are quantized to this step before summing, so a page's result is independent of its batch.
_LOG_STEP = 2.0**-20


def _parse_pages(pages: pa.Array) -> Iterator[Forest]:
    for chunk in iter_chunks(pages):
        yield Forest(page.decode(errors="replace") for page in chunk.texts())


def _extract_paragraphs(pages: pa.Array) -> Iterator[dict]:
    for row in range(len(pages)):
        texts = next(_parse_pages(pages[row : row + 1])).texts.values()
        splits = (
            (text, start)
            for text in texts
            for start in range(0, len(text), PARAGRAPH_CHARS)
        )
        blocks = [
            text[start : start + PARAGRAPH_CHARS].strip() for text, start in splits
        ]
        yield {
            "paragraphs": [
                [block for block in blocks if block.count(" ") >= 2] or blocks
            ]
        }


def _render_layouts(paragraphs: pa.Array, seeds: pa.Array) -> Iterator[dict]:
    for page_paragraphs, seed in zip(paragraphs, seeds):
        layout = PageLayout(page_paragraphs.as_py(), seed.as_py())
        yield {"html": [layout.html], "main_text": ["\n".join(layout.main)]}


def _sample_by_hash(pages: DataFrame, count: int) -> DataFrame:
    """Return a deterministic sample of distinct pages. Hashes are ranked first so only sampled pages are shuffled."""
    hashed = pages.filter(col("html").isNotNull()).withColumn(
        "hash", xxhash64(*pages.columns)
    )
    sampled_hashes = hashed.select("hash").distinct().orderBy("hash").limit(count)
    return hashed.join(broadcast(sampled_hashes), "hash").dropDuplicates(["hash"])


def compose_labelled_pages(pages: DataFrame, count: int = 2_000) -> DataFrame:
    """Generate up to ``count`` labelled pages (``html``, ``main_text``) by rendering sampled text in new layouts."""
    sample = spread(_sample_by_hash(pages.select("html"), count), "hash")
    texts = with_arrow_columns(
        sample, "paragraphs array<string>", _extract_paragraphs, col("html")
    )
    texts = staged(texts.filter(size("paragraphs") > 0).drop("html"))
    copy_index = explode(sequence(lit(1), lit(count // max(texts.count(), 1))))
    replicated = spread(texts.withColumn("copy", copy_index), "hash", "copy")
    inputs = col("paragraphs"), xxhash64("hash", "copy")
    rendered = with_arrow_columns(
        replicated, "html string, main_text string", _render_layouts, *inputs
    )
    return staged(rendered.select("html", "main_text"))


def _label_nodes(
    per_page: int, pages: pa.Array, main_texts: pa.Array
) -> Iterator[dict]:
    for row, main_text in enumerate(main_texts.fill_null("").to_pylist()):
        forest, lines = next(_parse_pages(pages[row : row + 1])), set(
            main_text.split("\n")
        )
        is_main = np.zeros(len(forest), bool)
        nodes_per_block = Counter(block for block, _ in forest.places.values())
        for node, text in forest.texts.items():
            is_main[node] = text in (
                lines if nodes_per_block[forest.places[node][0]] == 1 else main_text
            )
        contains_main = forest.below(is_main) > 0
        train_nodes = np.flatnonzero(
            (forest.depths == 1) | (forest.depths > 1) & contains_main[forest.parents]
        )
        train_nodes = np.random.default_rng(0).permutation(train_nodes)[:per_page]
        yield {
            "features": [forest.features().T[train_nodes].ravel()],
            "labels": [contains_main[train_nodes].astype(np.int8)],
        }


def train_extractor(
    labelled: DataFrame,
    max_pages: int = 2_000,
    max_nodes: int = 600_000,
    trees: int = 60,
    depth: int = 6,
) -> list[Tree]:
    """Train on at most ``max_pages`` pages whose ``main_text`` lists the target blocks of ``html``, one per line.

    Training uses at most ``max_nodes`` labelled nodes, sampled at random with an equal quota per page.
    Pages may be labelled by hand or come from ``compose_labelled_pages``. With no training data, all text is kept.
    """
    sample = spread(
        _sample_by_hash(labelled.select("html", "main_text"), max_pages), "hash"
    )
    schema = "features array<float>, labels array<tinyint>"
    label_nodes = partial(_label_nodes, max_nodes // max_pages)
    nodes = with_arrow_columns(
        sample, schema, label_nodes, col("html"), col("main_text")
    )
    nodes = nodes.select("hash", "features", "labels").toArrow().sort_by("hash")
    (features, _), (labels, _) = from_list_array(nodes["features"]), from_list_array(
        nodes["labels"]
    )
    return (
        fit_trees(features.reshape(len(labels), -1).T.copy(), labels, trees, depth)
        if len(labels)
        else []
    )


def decode(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return a mask of nodes whose main text probability exceeds half that of their page's most likely text node."""
    quantized_log_probs = np.rint(-np.logaddexp(0, -log_odds) / _LOG_STEP) * (
        forest.depths > 0
    )
    probabilities = np.exp(forest.above(quantized_log_probs) * _LOG_STEP)
    page_max_probs = np.full(len(forest.roots), LIKELY_ENOUGH)
    text_nodes = list(forest.texts)
    np.maximum.at(page_max_probs, forest.pages[text_nodes], probabilities[text_nodes])
    return probabilities > page_max_probs[forest.pages] / 2


def _extract(trees: list[Tree], pages: pa.Array) -> Iterator[dict]:
    for forest in _parse_pages(pages):
        log_odds = (
            predict_log_odds(trees, forest.features())
            if trees
            else np.full(len(forest), np.inf)
        )
        yield {"text": forest.joined(decode(forest, log_odds))}


def extract_main_text(pages: DataFrame, trees: list[Tree]) -> DataFrame:
    """Add a ``text`` column with the article extracted from the full ``html``, one block per line in document order.

    Character references are decoded and whitespace within a block is collapsed to one space; ``<br>`` ends a block.
    Null, empty and boilerplate-only pages yield an empty string. Rows are processed independently without a shuffle,
    so duplicates are preserved and empty input gives empty output. An existing ``text`` column is replaced; all other
    columns pass through.
    """
    return with_arrow_columns(
        pages, "text string", partial(_extract, trees), col("html")
    )
