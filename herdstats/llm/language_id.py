"""Language identification using interpolated Kneser-Ney character models, with calibrated confidence and rejection."""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    ceil,
    coalesce,
    col,
    element_at,
    exp,
    lit,
    log,
    percentile,
    pmod,
    shiftright,
    sqrt,
    when,
    xxhash64,
)

from herdstats.llm.frames import staging, temp_column_name
from herdstats.llm.kneser_ney import (
    CharacterModels,
    count_character_ngrams,
    train_kneser_ney,
)
from herdstats.llm.ngrams import language_index, distinct_languages
from herdstats.sources.workspace import run_concurrently

UNDETERMINED = "und"
# Confidence is a softmax over negative cross-entropies, scaled by sqrt(length) and the best of these values.
INVERSE_TEMPERATURES = (0.05, 0.1, 0.2, 0.5, 1.0, 2.0)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and the cross-entropy thresholds above which they reject a text."""

    languages: list[str]
    model: CharacterModels
    limits: list[float]
    sharpness: float


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _log_confidence(scores: Column, bits: Column, inv_temperature: float) -> Column:
    """Return the log confidence of the language whose code length is ``bits``."""
    scale = inv_temperature / sqrt(scores.symbols)
    min_bits = array_min(scores.bits)
    total = aggregate(
        scores.bits, lit(0.0), lambda acc, x: acc + exp(scale * (min_bits - x))
    )
    return scale * (min_bits - bits) - log(total)


def train_language_id(
    labelled: DataFrame, order: int = 4, acceptance: float = 0.995
) -> LanguageIdentifier:
    """Train one model per language on all rows with a non-null ``lang`` and a ``text`` containing a letter.

    Rejection and confidence are calibrated by two-fold cross-validation, with duplicate texts in the same fold.
    A language's rejection threshold is the ``acceptance`` quantile of its out-of-fold cross-entropies, and the inverse
    temperature is chosen to minimize log loss.
    """
    texts = labelled.filter(col("lang").isNotNull() & _has_letter()).select(
        "text", "lang"
    )
    languages = distinct_languages(texts, col("lang"))
    language_id = language_index(languages, col("lang"))
    fold = pmod(xxhash64("text"), lit(2)).cast("int")
    with staging(labelled.sparkSession) as stage:
        counts = stage(count_character_ngrams(texts, order, 2 * language_id + fold))
        counts = counts.withColumns(
            {"half": col("group") % 2, "group": shiftright("group", 1)}
        )
        splits = counts, counts.filter("half = 1"), counts.filter("half = 0")
        model, *fold_models = run_concurrently(
            labelled.sparkSession,
            *(partial(train_kneser_ney, split, order) for split in splits)
        )
        holdouts = (texts.filter(fold == i) for i in (0, 1))
        out_of_fold = (
            fold_model.with_code_lengths(holdout, "code", compared=len(languages))
            for holdout, fold_model in zip(holdouts, fold_models)
        )
        scored = stage(
            DataFrame.union(*out_of_fold).select(language_id.alias("language"), "code")
        )

        scores = col("code")
        label_bits = col("code").bits[col("language")]
        losses = (
            -F.sum(_log_confidence(scores, label_bits, inv_temperature))
            for inv_temperature in INVERSE_TEMPERATURES
        )
        limit = percentile(
            ceil(label_bits / scores.symbols, 3).cast("double"), acceptance
        )
        stats = sorted(
            scored.groupBy("language")
            .agg(limit.alias("limit"), array(*losses).alias("losses"))
            .collect()
        )
    best_index = np.argmin(
        sum(
            (np.array(row.losses) for row in stats), np.zeros(len(INVERSE_TEMPERATURES))
        )
    )
    return LanguageIdentifier(
        languages, model, [row.limit for row in stats], INVERSE_TEMPERATURES[best_index]
    )


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, min_confidence: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, its ``cross_entropy`` in bits per character, the confidence ``score``, and ``accepted``.

    The prediction is the language with the lowest cross-entropy over the full ``text``, with ties broken by name. It
    is accepted if the cross-entropy is within the language's limit and the confidence is at least ``min_confidence``.
    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if there was no training data.
    Rows are scored independently, so duplicates get the same result and empty input gives empty output. Existing
    columns with the output names are replaced.
    """
    temp_name = temp_column_name()
    scores = col(temp_name)
    min_bits = array_min(col(temp_name).bits)
    best_index = when(_has_letter(), array_position(scores.bits, min_bits).cast("int"))
    language = element_at(lit(identifier.languages).cast("array<string>"), best_index)
    limit = element_at(lit(identifier.limits).cast("array<double>"), best_index)
    confidence = when(
        best_index.isNotNull(),
        exp(_log_confidence(scores, min_bits, identifier.sharpness)),
    )
    accepted = (min_bits / scores.symbols <= limit) & (confidence >= min_confidence)
    scored = identifier.model.with_code_lengths(
        docs, temp_name, compared=len(identifier.languages)
    )
    return scored.withColumns(
        {
            "lang_pred": coalesce(language, lit(UNDETERMINED)),
            "cross_entropy": when(best_index.isNotNull(), min_bits / scores.symbols),
            "score": coalesce(confidence, lit(0.0)),
            "accepted": coalesce(accepted, lit(False)),
        }
    ).drop(temp_name)
