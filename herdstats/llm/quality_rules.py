"""Flag low-quality documents using count-based heuristics and per-language n-gram perplexity bands.

Each language uses the modified Kneser-Ney model from ``word_ngrams``, so even the rarest words contribute. Shuffled
text, gibberish and corrupted words score above the band, while repetitive lists score below it. In navigation menus,
rare words and predictable separators average out to a normal perplexity, so markup is flagged separately.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    median,
    percentile,
    sqrt,
    struct,
)

from herdstats.llm.arrays import mix64, sums
from herdstats.llm.frames import (
    arrow_struct_column,
    staged,
    staging,
    flatten_struct,
    temp_column_name,
    with_arrow_columns,
)
from herdstats.llm.ngrams import language_index, distinct_languages
from herdstats.llm.text import WHITE_SPACE, Words, iter_chunks
from herdstats.llm.word_keys import Repeats
from herdstats.llm.word_ngrams import WordNgramModel, train_word_ngrams

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

# Leading bytes of word characters: everything except whitespace and UTF-8 continuation bytes.
_WORD_CHARACTERS = bytes(
    byte for byte in range(256) if WHITE_SPACE[byte] != ord(" ") and byte >> 6 != 0b10
)
_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_NORMAL_IQR = 1.349
_MIN_SPREAD = 0.2


def _count_repeated_words(words: Words) -> np.ndarray:
    hashes, starts = words.windows(range(REPEAT_WINDOW))
    hashes += mix64(np.arange(len(words.counts)))[words.owners[starts]]
    starts = starts[Repeats.of(hashes.view(np.int64)).at]
    is_repeated = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[starts + offset] = True
    return sums(is_repeated, words.offsets)


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _compute_counts(texts: pa.Array) -> Iterator[dict]:
    for chunk in iter_chunks(texts):
        words = chunk.words(WHITE_SPACE)
        yield {
            "n_words": words.counts,
            "word_chars": chunk.count(_WORD_CHARACTERS),
            "n_symbols": chunk.count(SYMBOLS),
            "n_dup_lines": [_count_duplicate_lines(text) for text in chunk.texts()],
            "n_repeat_words": _count_repeated_words(words),
        }


def _fails_base_rules(min_words: int, max_repeat_percent: int) -> Column:
    n_words = col("n_words")
    return (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )


def with_rule_counts(
    docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30
) -> DataFrame:
    """Add count metrics for ``text``, tokenized on ASCII whitespace, and the ``base_failed`` flag.

    The metrics are ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words in an 8-gram that occurs more than once in the text).
    A text fails if it is too short or too repetitive. All counts are 0 for null text.
    """
    counts_df = with_arrow_columns(docs, _COUNTS_SCHEMA, _compute_counts, col("text"))
    return counts_df.withColumn(
        "base_failed", _fails_base_rules(min_words, max_repeat_percent)
    )


def _language() -> Column:
    return coalesce(col("lang").cast("string"), lit("und"))


@dataclass(frozen=True)
class WordModel:
    """A word n-gram model for each language."""

    languages: list[str]
    ngrams: WordNgramModel

    @property
    def language(self) -> Column:
        return language_index(self.languages, _language())

    def with_entropy(
        self, docs: DataFrame, name: str, keep_text: bool = True, **extra_cols: Column
    ) -> DataFrame:
        """Add a struct of ``symbols`` (word count plus one end-of-text symbol) and ``bits`` (mean bits per symbol).

        Its ``borrowed`` field is the extra bits per symbol needed without word-order information from other texts.
        """
        temp_col = temp_column_name()
        scored_df = self.ngrams.with_code_lengths(
            docs, temp_col, self.language, keep_text=keep_text, **extra_cols
        )
        symbols = col(temp_col).symbols
        means = (
            (col(temp_col).bits[i] / symbols).alias(field)
            for i, field in enumerate(("bits", "borrowed"))
        )
        return scored_df.withColumn(
            name, struct(symbols.alias("symbols"), *means)
        ).drop(temp_col)


@dataclass(frozen=True)
class PerplexityBands:
    """A model and, per language, log2 perplexity ``centre`` and ``spread`` and median ``length`` and ``borrowed``."""

    model: WordModel
    bands: DataFrame


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for the count rules and for perplexity deviation from the language median, in units of ``spread``.

    The upper bound is tighter than the lower because shuffled prose scores only three to four spreads above the median.
    """

    spreads_below: float = 4.0
    spreads_above: float = 3.0
    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbol_percent: int = 30


def _train_word_model(
    docs: DataFrame, order: int, store: Callable = staged, own_texts_only: bool = False
) -> WordModel:
    languages = distinct_languages(docs, _language())
    language_idx = language_index(languages, _language())
    return WordModel(
        languages, train_word_ngrams(docs, order, language_idx, store, own_texts_only)
    )


def _with_quality_metrics(
    docs: DataFrame, model: WordModel, entropy_col: str, keep_text: bool = True
) -> DataFrame:
    counts_col = temp_column_name()
    counts = arrow_struct_column(_COUNTS_SCHEMA, _compute_counts, col("text"))
    return flatten_struct(
        model.with_entropy(docs, entropy_col, keep_text, **{counts_col: counts}),
        counts_col,
    )


def _estimate_bands(
    scored_df: DataFrame, model: WordModel, entropy: Column
) -> PerplexityBands:
    quartiles = percentile(F.round(entropy.bits, 3), [0.25, 0.5, 0.75])
    eligible_df = scored_df.filter((model.language >= 0) & (entropy.symbols > 1))
    bands_df = eligible_df.groupBy(model.language.alias("language")).agg(
        quartiles[1].alias("centre"),
        greatest((quartiles[2] - quartiles[0]) / _NORMAL_IQR, lit(_MIN_SPREAD)).alias(
            "spread"
        ),
        median(entropy.symbols).alias("length"),
        median(F.round(entropy.borrowed, 3)).alias("borrowed"),
    )
    return PerplexityBands(
        model, scored_df.sparkSession.createDataFrame(bands_df.toArrow())
    )


def _with_quality_flags(
    metrics_df: DataFrame,
    fitted: PerplexityBands,
    limits: QualityLimits,
    entropy_col: str,
) -> DataFrame:
    band_col = temp_column_name()
    bands_df = broadcast(fitted.bands.select(struct("*").alias(band_col)))
    band = col(band_col)
    symbols = col(entropy_col).symbols
    spread = band.spread * sqrt(greatest(band.length / symbols, lit(1.0)))
    overlap_allowance = greatest(col(entropy_col).borrowed - band.borrowed, lit(0.0))
    is_in_band = col("perplexity").between(col("min_perplexity"), col("max_perplexity"))
    return (
        metrics_df.join(bands_df, fitted.model.language == band.language, "left")
        .withColumns(
            {
                "base_failed": _fails_base_rules(
                    limits.min_words, limits.max_repeat_percent
                ),
                "is_markup": 100 * col("n_symbols")
                > limits.max_symbol_percent * col("n_words"),
                "perplexity": 2 ** col(entropy_col).bits,
                "min_perplexity": 2
                ** (band.centre - limits.spreads_below * spread - overlap_allowance),
                "max_perplexity": 2 ** (band.centre + limits.spreads_above * spread),
            }
        )
        .withColumn("kept", ~col("base_failed") & coalesce(is_in_band, lit(True)))
        .drop(entropy_col, band_col)
    )


def fit_perplexity_bands(
    docs: DataFrame, reference: DataFrame | None = None, order: int = 3
) -> PerplexityBands:
    """Train a modified Kneser-Ney model per ``lang`` on all of ``reference`` and fit perplexity bands on all ``docs``.

    ``reference`` is an optional cleaner corpus and defaults to ``docs``. The bands are always estimated from ``docs``,
    and documents seen in training are scored as if held out. The bands use the exact median and quartiles of scores
    rounded to 0.001 bits, so most documents must be of good quality. A null language is treated as ``und``.
    """
    model = _train_word_model(
        (docs if reference is None else reference).select("text", "lang"), order
    )
    return _estimate_bands(
        model.with_entropy(docs.select("text", "lang"), "code", keep_text=False),
        model,
        col("code"),
    )


def apply_quality_rules(
    docs: DataFrame, fitted: PerplexityBands, limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """Add the ``with_rule_counts`` columns, ``perplexity``, ``min_perplexity``, ``max_perplexity`` and two flags.

    ``kept`` is true if a document passes the count rules and its perplexity is within its language's band. Separately,
    ``is_markup`` is true if its symbol-to-word ratio is too high. Texts shorter than the median get a wider band because
    their perplexity varies more. The lower bound is reduced by any ``borrowed`` bits above the language median, so that
    a text is not rejected for having many near-duplicates. For languages with no fitted band, only the count rules apply.

    Null text is treated as empty. Rows are evaluated independently and without truncation, and empty input gives empty
    output. Existing columns with the output names are overwritten.
    """
    entropy_col = temp_column_name()
    return _with_quality_flags(
        _with_quality_metrics(docs, fitted.model, entropy_col),
        fitted,
        limits,
        entropy_col,
    )


def evaluate_corpus_quality(
    docs: DataFrame, order: int = 3, limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """Fit a model and bands on ``docs`` and return the output of ``apply_quality_rules`` without the ``text`` column.

    Each text is scored only once, into a narrow staged table used to compute both the bands and the flags. The
    staged model is deleted afterwards.
    """
    with staging(docs.sparkSession) as stage:
        entropy_col = temp_column_name()
        model = _train_word_model(
            docs.select("text", "lang"), order, stage, own_texts_only=True
        )
        metrics_df = staged(
            _with_quality_metrics(docs, model, entropy_col, keep_text=False)
        )
    return _with_quality_flags(
        metrics_df,
        _estimate_bands(metrics_df, model, col(entropy_col)),
        limits,
        entropy_col,
    )
