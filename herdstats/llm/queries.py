"""Corpus jobs that run each operator with production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    log2,
    octet_length,
    sha2,
    size,
)

from herdstats.llm.decontamination import find_contamination, index_benchmark
from herdstats.llm.html_extraction import (
    compose_labelled_pages,
    extract_main_text,
    train_extractor,
)
from herdstats.llm.jaccard_join import similarity_components
from herdstats.llm.language_id import identify_languages, train_language_id
from herdstats.llm.mixing import mix_sources
from herdstats.llm.near_duplicates import duplicate_classes
from herdstats.llm.partial_matching import (
    score_partial_matching,
    train_partial_matching,
)
from herdstats.llm.quality_classifier import score_quality, train_quality
from herdstats.llm.quality_rules import evaluate_corpus_quality
from herdstats.llm.toxicity import score_toxicity, train_toxicity
from herdstats.llm.unigrams import score_unigrams
from herdstats.llm.url_filter import build_rule_index, classify_urls
from herdstats.operators.distribution import ensure_min_partitions

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
# Minimum scores to classify a document as high quality or toxic. Both are biased towards keeping documents.
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "documents"), "doc_id")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def quality_metadata() -> list[Column]:
    """Return the log2 document size bucket as a feature. Language and source are excluded to avoid bias."""
    return [floor(log2(coalesce(octet_length("text"), lit(0)) + 1))]


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample and shuffle documents so that each source's share is proportional to the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching URL rule and verdict."""
    index = build_rule_index(
        spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    )
    return classify_urls(read_table(spark, data_dir, "pages"), index).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules and its language's perplexity bounds."""
    evaluated = evaluate_corpus_quality(
        read_documents(spark, data_dir).select("doc_id", "text", "lang")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    perplexity_cols = ("perplexity", "min_perplexity", "max_perplexity")
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", *perplexity_cols, "is_markup"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, 4)
    predictions = identify_languages(docs, train_language_id(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "accepted",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(
        ensure_min_partitions(pages, "page_id"),
        train_extractor(compose_labelled_pages(pages)),
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under the byte model and a unigram baseline.

    A seventh of the documents are held out of training.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    held_out = _in_fold(2, 7)
    train_docs = docs.filter(~held_out)
    scored = score_unigrams(
        score_partial_matching(docs, train_partial_matching(train_docs)), train_docs
    )
    baseline_cols = ("n_tokens", "n_known", "train_tokens", "base_score")
    return scored.select(
        "doc_id", held_out.alias("held_out"), *baseline_cols, "score", "bits_per_byte"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. A fifth of the labels are held out."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    model = train_quality(
        docs,
        read_labels(spark, data_dir, "quality").filter(~held_out),
        quality_metadata(),
    )
    return _select_predictions(score_quality(docs, model), held_out, QUALITY_THRESHOLD)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarise the matching benchmark items."""
    index = index_benchmark(read_table(spark, data_dir, "benchmark"))
    return find_contamination(read_documents(spark, data_dir), index).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into classes of exact and near duplicates, and flag the one to keep from each class."""
    classes = duplicate_classes(read_documents(spark, data_dir))
    return classes.select(
        "doc_id", "class_id", col("doc_id").eqNullSafe(col("class_id")).alias("kept")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic. A third of the labels are held out."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    model = train_toxicity(
        docs, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _select_predictions(
        score_toxicity(docs, model), held_out, TOXICITY_THRESHOLD
    )


def ngram_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct 4-gram count and its connected component at Jaccard similarity >= 0.85."""
    return similarity_components(
        read_documents(spark, data_dir), threshold=0.85, ngram_words=4
    )
