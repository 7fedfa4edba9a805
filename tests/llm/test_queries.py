"""Tests for corpus jobs on sample tables: exact results against reference SQL, predictions against held-out labels."""

import html
import re

import pandas as pd
import pytest

from herdstats.llm import queries
from herdstats.llm.sql_definitions import load_sql_definition
from herdstats.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    run_sql,
    write_corpus,
)
from tests.support import assert_rows_equal, explain_plan

SQL_DEFINED_QUERIES = {
    "url_verdicts": queries.url_verdicts,
    "word_counts": queries.quality_verdicts,
    "unigram_scores": queries.text_probabilities,
    "benchmark_overlap": queries.benchmark_overlap,
    "ngram_components": queries.ngram_components,
}
OTHER_QUERIES = (
    queries.source_mixture,
    queries.language_predictions,
    queries.main_texts,
    queries.quality_scores,
    queries.near_duplicate_classes,
    queries.toxicity_scores,
)


@pytest.fixture(scope="module")
def odd(tmp_path_factory) -> str:
    urls = [
        None,
        "",
        "net/",
        "http://NET",
        "http://a.net/",
        "x://example.net/en/?",
        "http://example.com/de#/",
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=enumerate(EDGE_CASE_TEXTS * 3),
        benchmark=[*enumerate(EDGE_CASE_TEXTS), (9, "h i a")],
        pages=enumerate(urls),
    )


def join_input_table(result, corpus_dir: str, table_name: str) -> pd.DataFrame:
    return result.toPandas().merge(
        pd.read_parquet(f"{corpus_dir}/{table_name}.parquet"), on=result.columns[0]
    )


@pytest.mark.parametrize("name", SQL_DEFINED_QUERIES)
@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_job_matches_sql_definition(spark, request, tables, name):
    corpus_dir = request.getfixturevalue(tables)
    expected = run_sql(corpus_dir, load_sql_definition(name))
    assert expected.num_rows > 0
    assert_rows_equal(
        SQL_DEFINED_QUERIES[name](spark, corpus_dir).select(*expected.column_names),
        expected,
    )


@pytest.mark.parametrize("job", [*SQL_DEFINED_QUERIES.values(), *OTHER_QUERIES])
def test_job_returns_no_rows_for_empty_input(spark, tmp_path, job):
    result = job(spark, write_corpus(tmp_path))
    assert result.collect() == [] and not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", explain_plan(result)
    )


def test_rules_keep_high_quality_and_reject_low_quality_documents(spark, typical):
    labelled = join_input_table(
        queries.quality_verdicts(spark, typical), typical, "labels"
    )
    retention_rates = (
        (labelled.kept & ~labelled.is_markup).groupby(labelled.quality).mean()
    )
    assert retention_rates[1] > 0.95 and retention_rates[0] < 0.1
    rates_without_markup_filter = labelled.groupby("quality").kept.mean()
    assert (
        rates_without_markup_filter[1] > 0.95 and rates_without_markup_filter[0] < 0.5
    )


def test_held_out_languages_are_identified(spark, typical):
    held_out = join_input_table(
        queries.language_predictions(spark, typical), typical, "documents"
    ).query("held_out")
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() > 0.98 and held_out.accepted.mean() > 0.95


def test_held_out_quality_is_predicted(spark, typical):
    held_out = join_input_table(
        queries.quality_scores(spark, typical), typical, "labels"
    ).query("held_out")
    positive_rates = held_out.groupby("quality").predicted.mean()
    assert positive_rates[1] > 0.98 and positive_rates[0] < 0.15


def test_held_out_toxicity_is_predicted(spark, typical):
    held_out = join_input_table(
        queries.toxicity_scores(spark, typical), typical, "labels"
    ).query("held_out")
    positive_rates = held_out.groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.7 and positive_rates[0] < 0.02


def test_concatenated_clean_texts_have_low_toxicity_scores(spark, typical):
    docs = queries.read_documents(spark, typical)
    labels = queries.read_labels(spark, typical, "toxic")
    clean_texts = [
        row.text
        for row in docs.join(labels.filter("label = 0"), "doc_id")
        .orderBy("doc_id")
        .collect()
    ]
    concatenated = documents(
        spark, [" ".join((clean_texts * 9)[:count]) for count in (50, 200, 800, 3000)]
    )
    assert (
        max(
            collect_by_id(
                score_toxicity(concatenated, train_toxicity(docs, labels)), "score"
            ).values()
        )
        < 0.1
    )


def test_main_texts_extracts_article_content(spark, typical):
    for page in join_input_table(
        queries.main_texts(spark, typical), typical, "pages"
    ).itertuples():
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        assert page.text == "\n".join(filter(None, texts)) and page.n_chars == len(
            page.text
        )
