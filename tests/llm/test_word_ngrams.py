"""Tests that a pruned word n-gram model scores its training texts the same as the full model."""

import pytest
from pyspark.sql.functions import lit

from herdstats.llm.word_ngrams import train_word_ngrams
from tests.llm.support import documents
from tests.support import assert_rows_equal


@pytest.mark.parametrize("order", [1, 3])
def test_singleton_pruning_preserves_training_text_scores(spark, order):
    # Synthetic texts with a shared prefix followed by words unique to each text. One text is duplicated.
    texts = [
        f"the herd of the {i % 3} " + " ".join(f"w{i}x{j}" for j in range(20))
        for i in range(12)
    ]
    docs = documents(spark, [*texts, texts[0], "", None])
    full, pruned = (
        train_word_ngrams(docs, order, lit(0), own_texts_only=prune)
        for prune in (False, True)
    )
    columns = (
        "doc_id",
        "code.symbols",
        "code.bits[0] AS bits",
        "code.bits[1] AS borrowed",
    )
    assert_rows_equal(
        *(
            model.with_code_lengths(docs, "code").selectExpr(*columns)
            for model in (pruned, full)
        )
    )
    assert pruned.entries.count() < full.entries.count() / 10
