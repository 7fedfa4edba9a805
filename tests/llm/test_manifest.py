"""Test Merkle manifests against a reference implementation that builds each tree and traverses it per leaf."""

import pytest
from pyspark.sql.functions import lit

from herdstats.llm import manifest
from herdstats.llm.manifest import build_manifest, verify_rows
from tests.llm.brute_force import fold_merkle_proof, leaf_hash, manifest_of
from tests.llm.support import (
    SCHEMAS,
    make_edge_case_documents,
    collect_by_id,
    documents,
)
from tests.support import make_dataframe, rows


def make_documents_by_source(spark, sizes: dict[str | None, int]):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return make_dataframe(
        spark,
        SCHEMAS["documents"],
        [(-7 * i, f"text {i}", "en", source) for i, source in enumerate(sources)],
    )


def assert_manifest_matches_reference(docs, fanout: int = 3) -> None:
    doc_manifest = build_manifest(docs, fanout=fanout)
    root, expected = manifest_of([row.asDict() for row in docs.collect()], fanout)
    entries = [
        (
            entry.doc_id,
            entry.leaf,
            entry.subroot,
            [(step.before.hex(), step.after.hex()) for step in entry.proof],
        )
        for entry in doc_manifest.entries.collect()
    ]
    assert doc_manifest.root == root and sorted(entries, key=repr) == sorted(
        expected, key=repr
    )
    assert rows(verify_rows(docs, doc_manifest), "folded_root", "verified") == [
        (root, True)
    ] * len(expected)


@pytest.mark.parametrize(
    "sizes, fanout",
    [
        ({"only": 1}, 3),
        ({"only": 10}, 3),
        ({"a": 1, "b": 1}, 3),
        ({"web": 250, None: 4, "": 1, "Z": 9, "é": 28, "￿": 2, "🙂": 3}, 3),
        ({"web": 70, "books": 2, "code": 17}, 2),
    ],
)
def test_manifest_matches_reference_across_tree_shapes(
    spark, monkeypatch, sizes, fanout
):
    monkeypatch.setattr(manifest, "LEAVES_PER_SALT", 5)
    assert_manifest_matches_reference(
        make_documents_by_source(spark, sizes).repartition(3), fanout
    )


def test_handles_nulls_long_texts_duplicate_rows_and_extra_columns(spark):
    assert_manifest_matches_reference(
        make_edge_case_documents(spark).withColumns(
            {"leaf": lit(1), "position": lit(2), "proof": lit(3)}
        )
    )


def test_only_modified_and_new_rows_fail_verification(spark):
    doc_manifest = build_manifest(documents(spark, ["a", "b", None, "d"]))
    results = collect_by_id(
        verify_rows(documents(spark, ["a", "B", "", "d", "new"]), doc_manifest),
        "verified",
        "folded_root",
    )
    assert {doc_id for doc_id, (verified, _) in results.items() if verified} == {0, 3}
    proof = [
        (step.before.hex(), step.after.hex())
        for step in collect_by_id(doc_manifest.entries, "proof")[1]
    ]
    assert results[1] == (
        False,
        fold_merkle_proof(leaf_hash(1, "web", "en", None, "B"), proof),
    )
    assert results[4] == (False, None)


def test_empty_manifest_has_no_root_and_verifies_no_rows(spark):
    doc_manifest = build_manifest(documents(spark, []))
    assert doc_manifest.root is None and doc_manifest.entries.count() == 0
    assert collect_by_id(
        verify_rows(documents(spark, ["a"]), doc_manifest), "verified"
    ) == {0: False}
