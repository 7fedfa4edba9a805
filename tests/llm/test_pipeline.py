"""End-to-end and per-stage tests for the corpus pipeline."""

from collections import Counter
from itertools import pairwise

import pandas as pd
import pytest

import corpus_pipeline
from corpus_pipeline import COLUMNS, STAGES
from herdstats.llm.sql_definitions import load_sql_definition
from tests.llm.support import (
    SCHEMAS,
    make_edge_case_documents,
    run_sql,
    with_colliding_columns,
    write_corpus,
)
from tests.support import make_dataframe


def test_pipeline_applies_every_stage(spark, typical, tmp_path):
    mixture = corpus_pipeline.run(spark, typical, str(tmp_path)).toPandas()
    raw, labels, benchmark = (
        pd.read_parquet(f"{typical}/{name}.parquet")
        for name in ("documents", "labels", "benchmark")
    )
    high_quality, non_toxic, deduped, decontaminated = (
        pd.read_parquet(tmp_path / name) for name, _ in STAGES[:-1]
    )
    for before, after in pairwise(
        [raw, high_quality, non_toxic, deduped, decontaminated]
    ):
        assert (
            after.dtypes.equals(raw.dtypes)
            and after.doc_id.is_unique
            and set(after.doc_id) <= set(before.doc_id)
        )

    retention_rates = (
        labels.doc_id.isin(non_toxic.doc_id)
        .groupby([labels.quality, labels.toxic])
        .mean()
    )
    assert retention_rates[1, 0] > 0.99 and retention_rates.drop((1, 0)).max() < 0.1
    assert (
        deduped.text.is_unique
        and 0.97 * non_toxic.text.nunique() < len(deduped) < non_toxic.text.nunique()
    )

    def find_contaminated_ids(docs: pd.DataFrame) -> set[int]:
        corpus_dir = write_corpus(
            tmp_path,
            documents=docs.to_dict("records"),
            benchmark=benchmark.to_dict("records"),
        )
        return set(
            run_sql(corpus_dir, load_sql_definition("benchmark_overlap"))
            .to_pandas()
            .query("contaminated")
            .doc_id
        )

    changed_ids = set(deduped.doc_id) - set(deduped.merge(decontaminated).doc_id)
    assert (
        changed_ids
        == find_contaminated_ids(deduped)
        != find_contaminated_ids(decontaminated)
        == set()
    )
    assert (decontaminated.n_chars == decontaminated.text.str.len()).all()
    assert (
        len(mixture.merge(decontaminated))
        == len(mixture)
        == pytest.approx(len(decontaminated), rel=0.15)
    )
    assert mixture["copy"].max() > 1


@pytest.mark.parametrize("name, stage", STAGES)
def test_stage_handles_edge_case_rows(spark, tiny, name, stage):
    labelled = pd.read_parquet(f"{tiny}/documents.parquet").merge(
        pd.read_parquet(f"{tiny}/labels.parquet")
    )
    clean_text = labelled.query(
        "quality == 1 and toxic == 0 and n_chars > 1000"
    ).text.iloc[0]
    duplicate_docs = with_colliding_columns(
        make_dataframe(spark, SCHEMAS["documents"], [(200, clean_text)] * 2)
    )
    docs = make_edge_case_documents(spark).union(duplicate_docs)
    result = stage(spark, docs, tiny)
    assert result.columns[: len(COLUMNS)] == list(COLUMNS)

    input_counts, output_counts = (
        Counter(df.select(*COLUMNS).collect()) for df in (docs, result)
    )
    id_counts = Counter(row.doc_id for row in output_counts.elements())
    assert output_counts and set(output_counts) <= set(input_counts)
    if name in ("quality_classifier", "toxicity"):
        assert (
            id_counts[200] == 2
            and id_counts[100] in (0, 2)
            and id_counts[0] == id_counts[1]
            and id_counts[10] == id_counts[11]
        )
    if name in ("toxicity", "decontamination"):
        assert output_counts == input_counts
    if name == "near_duplicates":
        assert sorted(
            row.doc_id for row in (input_counts - output_counts).elements()
        ) == [11, 100, 200]
    if name == "source_mixing":
        assert id_counts[100] % 2 == id_counts[200] % 2 == 0


def test_empty_input_returns_empty_mixture(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
