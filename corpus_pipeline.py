"""Build a training mixture: quality and toxicity filtering, near-deduplication, decontamination and source mixing.

Each stage takes the previous stage's output and the directory containing the ``documents``, ``labels`` and
``benchmark`` tables. The classifiers are trained on that directory's labelled documents. Each operator documents how
it handles nulls, duplicates and other edge cases; every stage accepts an empty table and drops any extra columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, when

from herdstats.llm.decontamination import index_benchmark, remove_contamination
from herdstats.llm.mixing import mix_sources
from herdstats.llm.near_duplicates import drop_near_duplicates
from herdstats.llm.quality_classifier import score_quality, train_quality
from herdstats.llm.queries import (
    QUALITY_THRESHOLD,
    TOXICITY_THRESHOLD,
    quality_metadata,
    read_documents,
    read_labels,
    read_table,
)
from herdstats.llm.toxicity import score_toxicity, train_toxicity
from herdstats.sources.workspace import resolve_output_folder, write_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents whose quality score is below the threshold.

    Each text is scored independently and in full, with null treated as empty, so duplicates get the same result.
    """
    model = train_quality(
        read_documents(spark, sf_dir),
        read_labels(spark, sf_dir, "quality"),
        quality_metadata(),
    )
    return (
        score_quality(docs, model)
        .filter(col("score") >= QUALITY_THRESHOLD)
        .select(*COLUMNS)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents whose toxicity score is at or above the threshold.

    Scores use term frequencies over the full text, with null treated as empty. Duplicate rows get the same result.
    """
    model = train_toxicity(
        read_documents(spark, sf_dir), read_labels(spark, sf_dir, "toxic")
    )
    return (
        score_toxicity(docs, model)
        .filter(col("score") < TOXICITY_THRESHOLD)
        .select(*COLUMNS)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates.

    Duplicate rows are reduced to one. Rows with a null text or ID never count as duplicates. Long texts are not truncated.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages, drop mostly contaminated documents, and recompute ``n_chars`` for modified ones.

    All other rows pass through unchanged, including null, empty, very long and duplicate ones.
    """
    sized_df = docs.select(*COLUMNS, octet_length("text").alias("bytes_before"))
    cleaned_df = remove_contamination(
        sized_df, index_benchmark(read_table(spark, sf_dir, "benchmark"))
    )
    n_chars = when(
        octet_length("text") < col("bytes_before"), length("text")
    ).otherwise(col("n_chars"))
    return cleaned_df.withColumn("n_chars", n_chars).select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and shuffle the documents so that each source's share is proportional to the square root of its size.

    Null sources form their own group, texts pass through unchanged, and duplicate rows are upsampled equally.
    """
    return mix_sources(docs.select(*COLUMNS))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, write each output under its stage name, and return the final one."""
    output_root = resolve_output_folder(spark, output_dir, "corpus_pipeline")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs
