"""Count n-grams of small integer symbols with Spark, and score texts with models built from the counts.

An n-gram is packed into a 64-bit *key*: a leading 1 bit, followed by its symbols from last to first. Right-shifting
a key therefore drops the n-gram's first symbol and preserves sort order.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from herdstats.llm.arrays import offsets_to_group_ids, runs, to_list_array
from herdstats.llm.frames import (
    chunks_by_group,
    arrow_struct_column,
    count_keys,
    staged,
    temp_column_name,
)
from herdstats.llm.packs import (
    PACK_SCHEMA,
    REQUEST_DTYPE,
    PackedTable,
    as_records,
    as_table,
    group_by_bucket,
    pack,
    unpack,
)
from herdstats.llm.text import CHUNK_ROW_BITS, Chunk
from herdstats.operators import distribution

# End-of-text symbol, also used as padding before the start of a text.
BOUNDARY = 0
# Key of the empty n-gram.
EMPTY = 1
# When the model is too large to broadcast, texts are scored in blocks of this size.
BLOCK_BYTES = 4 << 20
# Sample one in this many blocks first, to detect hot model buckets that need more than one task.
BLOCKS_PER_TRIAL = 32

_CODE_LENGTHS_SCHEMA = "bits array<double>, symbols long"


@dataclass(frozen=True)
class KeyPacking:
    """Bit-packing scheme for keys of up to ``order`` symbols, each from 0 to ``alphabet`` - 1."""

    order: int
    alphabet: int

    def __post_init__(self):
        if not 0 < self.order * self.bits < 64 - CHUNK_ROW_BITS:
            raise ValueError(
                f"{self.order} symbols of {self.bits} bits do not fit in a key"
            )

    @property
    def bits(self) -> int:
        return (self.alphabet - 1).bit_length()

    def keys(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the key of the highest-order n-gram ending at each symbol in a batch of texts."""
        keys = symbols.astype(np.int64) | EMPTY << self.bits
        lagged = symbols
        for _ in range(self.order - 1):
            lagged = np.roll(lagged, 1)
            lagged[offsets[:-1]] = BOUNDARY
            keys <<= self.bits
            keys |= lagged
        return keys

    def context(self, keys: np.ndarray | Column, size: int) -> np.ndarray | Column:
        """Return the context keys of n-grams of length ``size`` by dropping each n-gram's last symbol."""
        leading_bit = EMPTY << self.bits * (size - 1)
        return keys % leading_bit + leading_bit

    def levels(
        self, keys: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Return the distinct suffixes of sorted keys, from unigrams up, as (keys, contexts, previous-level indices)."""
        levels = []
        for size in range(self.order, 0, -1):
            suffixes = keys >> self.bits
            starts, sizes = runs(suffixes)
            levels.append(
                (
                    keys,
                    self.context(keys, size),
                    np.repeat(np.arange(len(starts)), sizes),
                )
            )
            keys = suffixes[starts]
        return levels[::-1]


class LookupTable(Protocol):
    """Model entries indexed for lookups within a task."""

    def probabilities(
        self, keys: np.ndarray, groups: Iterable[int]
    ) -> Iterator[np.ndarray]:
        """Yield P(last symbol | context) for sorted, distinct keys under each group's model."""


# Encodes a chunk of one group's texts as symbols, ending each text with a boundary. Returns the symbols and offsets.
Encoder = Callable[[Chunk, int], tuple[np.ndarray, np.ndarray]]


def distinct_languages(docs: DataFrame, language: Column) -> list[str]:
    """Return the sorted, distinct non-null languages. Each gets its own model, with no cap on their number."""
    return sorted(
        row[0]
        for row in docs.select(language.cast("string")).dropna().distinct().collect()
    )


def language_index(languages: list[str], language: Column) -> Column:
    """Return the 0-based index of ``language`` in ``languages``, or -1 if it is not listed."""
    position = array_position(
        lit(languages).cast("array<string>"), language.cast("string")
    )
    return (coalesce(position, lit(0)) - 1).cast("int")


def count_ngrams(
    docs: DataFrame, packing: KeyPacking, encode: Encoder, group: Column | None = None
) -> DataFrame:
    """Count n-grams of every ``size`` per ``group`` of texts, returning their ``key``, ``context`` and ``count``.

    Highest-order n-grams use occurrence counts. Lower orders count their distinct preceding symbols, which is the
    continuation count in Kneser-Ney smoothing and update exclusion in prediction by partial matching (PPM).
    """
    level = staged(
        count_keys(
            docs, lambda chunk, group_id: packing.keys(*encode(chunk, group_id)), group
        )
    )
    levels = []
    for size in range(packing.order, 0, -1):
        levels.append(
            level.withColumns(
                {"size": lit(size), "context": packing.context(col("key"), size)}
            )
        )
        level = level.groupBy(
            "group", shiftright("key", packing.bits).alias("key")
        ).count()
    return staged(reduce(DataFrame.unionByName, levels))


@dataclass(frozen=True)
class _Coder:
    """Computes each text's code length under its group's model, or under each of the first ``compared`` models."""

    packing: KeyPacking
    encode: Encoder
    compared: int | None

    def code_lengths(
        self, table: LookupTable, texts: pa.Array, groups: pa.Array
    ) -> dict:
        bits = np.zeros((len(texts), 1 if self.compared is None else self.compared))
        lengths = np.zeros(len(texts), np.int64)
        for group, rows, chunk in chunks_by_group(texts, groups):
            symbols, offsets = self.encode(chunk, group)
            lengths[rows] = np.diff(offsets)
            # Tag keys with their row index and sort once, so each distinct n-gram needs only one lookup.
            tagged_keys = (
                self.packing.keys(symbols, offsets) << CHUNK_ROW_BITS
                | offsets_to_group_ids(offsets)
            ).view(np.uint64)
            tagged_keys.sort()
            keys = (tagged_keys >> np.uint64(CHUNK_ROW_BITS)).view(np.int64)
            row_ids = tagged_keys.view(np.int64) & (1 << CHUNK_ROW_BITS) - 1
            starts, sizes = runs(keys)
            models = [group] if self.compared is None else range(self.compared)
            for model, probabilities in enumerate(
                table.probabilities(keys[starts], models)
            ):
                bits[rows, model] = np.bincount(
                    row_ids, np.repeat(-np.log2(probabilities), sizes), len(rows)
                )
        return {
            "bits": to_list_array(
                bits.ravel(), bits.shape[1] * np.arange(len(texts) + 1)
            ),
            "symbols": lengths,
        }

    def needed_keys(self, block: pa.Table) -> np.ndarray:
        chunks = chunks_by_group(block["text"], block["group"])
        max_order_keys = np.unique(
            np.concatenate(
                [np.unique(self.packing.keys(*self.encode(c, g))) for g, _, c in chunks]
            )
        )
        return np.concatenate(
            [
                keys
                for level in self.packing.levels(max_order_keys)
                for keys in level[:2]
            ]
        )


def _build_block_requests(coder: _Coder, n_buckets: int, block: pa.Table) -> pa.Table:
    """Build lookup requests for the distinct keys a block of texts needs, packed by model bucket."""
    keys = np.sort(coder.needed_keys(block))
    keys = keys[runs(keys)[0]]
    return pack(
        as_records(
            REQUEST_DTYPE, len(keys), key=keys, asker=block["bucket"][0].as_py()
        ),
        keys % n_buckets,
    )


def _estimate_bucket_loads(
    bucketed_docs: DataFrame,
    n_blocks: int,
    build_requests: Callable[[pa.Table], pa.Table],
) -> DataFrame:
    """Estimate ``n_requests`` per model bucket. Texts are assigned to blocks at random, so a small sample suffices."""
    n_sampled = math.ceil(n_blocks / BLOCKS_PER_TRIAL)
    sampled_blocks = group_by_bucket(
        bucketed_docs.filter(col("bucket") < n_sampled), n_sampled
    )
    request_counts = sampled_blocks.applyInArrow(
        lambda texts: build_requests(texts).drop_columns("records"),
        "bucket int, n_records long",
    )
    return request_counts.groupBy("bucket").agg(
        (F.sum("n_records") * n_blocks / n_sampled).alias("n_requests")
    )


def _code_with_broadcast(
    coder: _Coder, table: Broadcast, texts: pa.Array, groups: pa.Array
) -> Iterator[dict]:
    yield coder.code_lengths(table.value, texts, groups)


class StagedModel:
    """Base class for scoring texts with a model of any size, whose staged ``entries`` have a ``key`` column.

    ``store`` materializes the intermediate tables produced when scoring with a large model.
    """

    entries: DataFrame | PackedTable
    store: Callable[[DataFrame], DataFrame] = staticmethod(staged)

    def _coding(self, compared: int | None) -> tuple[_Coder, Callable]:
        """Return the coder that computes code lengths within a task, and the function that loads its entries."""
        raise NotImplementedError

    @cached_property
    def _broadcast(self) -> Broadcast | None:
        if self.entries.count() > distribution.MAX_BROADCAST_ROWS:
            return None
        _, load = self._coding(None)
        return self.entries.sparkSession.sparkContext.broadcast(
            load(self.entries.toArrow())
        )

    def with_code_lengths(
        self,
        docs: DataFrame,
        name: str,
        group: Column | None = None,
        compared: int | None = None,
        **extra_columns: Column,
    ) -> DataFrame:
        """Add a struct with the text's number of ``symbols``, including end-of-text, and its code length in ``bits``.

        ``bits`` has one element for the model of the row's ``group``, or one for each of the ``compared`` models.
        Small models are broadcast. For larger ones, each block of texts requests only the entries it needs from each
        model bucket, so nothing is pruned and the result is the same. ``extra_columns`` are added in the same
        projection, so Python UDFs share one worker and the text is transferred only once.
        """
        coder, load = self._coding(compared)
        group = lit(0) if group is None else group
        if self._broadcast is not None:
            score_texts = partial(_code_with_broadcast, coder, self._broadcast)
            return docs.withColumns(
                {
                    name: arrow_struct_column(
                        _CODE_LENGTHS_SCHEMA, score_texts, col("text"), group
                    ),
                    **extra_columns,
                }
            )

        entries = (
            self.entries
            if isinstance(self.entries, PackedTable)
            else PackedTable.of(self.entries)
        )
        row_id_col = temp_column_name()
        entry_dtype = entries.kind
        build_requests = partial(_build_block_requests, coder, entries.n_buckets)
        indexed_docs = self.store(
            docs.withColumns(
                {row_id_col: monotonically_increasing_id(), **extra_columns}
            )
        )
        total_bytes = indexed_docs.agg(
            count("*") + zeroifnull(F.sum(octet_length("text")))
        ).first()[0]
        n_blocks = max(
            math.ceil(total_bytes / BLOCK_BYTES),
            distribution.get_task_count(docs.sparkSession),
        )

        def score_block(texts: pa.Table, responses: pa.Table) -> pa.Table:
            lookup_table = load(as_table(unpack(responses, entry_dtype)))
            return pa.table(
                {row_id_col: texts[row_id_col]}
                | coder.code_lengths(lookup_table, texts["text"], texts["group"])
            )

        block_id = pmod(xxhash64(row_id_col), lit(n_blocks)).cast("int").alias("bucket")
        bucketed_docs = indexed_docs.select(
            row_id_col, "text", group.alias("group"), block_id
        )
        blocks = group_by_bucket(bucketed_docs, n_blocks)
        bucket_loads = self.store(
            _estimate_bucket_loads(bucketed_docs, n_blocks, build_requests)
        )
        responses = entries.look_up(
            blocks.applyInArrow(lambda texts: build_requests(texts), PACK_SCHEMA),
            bucket_loads,
        )
        scores = blocks.cogroup(group_by_bucket(responses, n_blocks)).applyInArrow(
            score_block, f"{row_id_col} long, {_CODE_LENGTHS_SCHEMA}"
        )
        scores = self.store(
            scores.select(row_id_col, struct("bits", "symbols").alias(name))
        )
        return indexed_docs.join(scores, row_id_col).drop(row_id_col)


@dataclass(frozen=True)
class NgramModel(StagedModel):
    """One n-gram model per group ID, with staged ``entries`` keyed by ``group`` and ``key``, and their loader."""

    packing: KeyPacking
    encode: Encoder
    entries: DataFrame
    load: Callable[[KeyPacking, pa.Table], LookupTable]

    def _coding(self, compared: int | None) -> tuple[_Coder, Callable]:
        return _Coder(self.packing, self.encode, compared), partial(
            self.load, self.packing
        )
