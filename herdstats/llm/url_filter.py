"""Allow or block URLs by host and path rules, stored as memory-mapped sorted arrays of 64-bit digests."""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    shiftright,
    size,
    translate,
    when,
    xxhash64,
)

from herdstats.llm.arrays import from_list_array, sizes_to_offsets, spans
from herdstats.llm.frames import staged, with_arrow_columns
from herdstats.llm.mapped import Arrays, MappedShards, build_shards

VERDICTS = ("allow", "block")
SHARD_BYTES = 16 << 20

_NO_RULE = -1
_ENTRY_BYTES = 32
# Must match the seed of Spark's xxhash64, because digests are computed in Spark and looked up from Python.
_SEED = 42


@dataclass(frozen=True)
class RuleIndex:
    """Sharded index with one entry per rule, keyed by host + path, and one per host listing its rules' path lengths."""

    shards: MappedShards
    shard_count: int
    longest_host: int
    digest_bits: int


def _lowercase_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the lowercased host and the path from a URL.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#``; the path then runs up to ``?`` or ``#``.
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return _lowercase_ascii(host), path


def _build_index_shard(entries: pa.Table) -> Arrays:
    entries = entries.sort_by("digest")
    keys = entries["key"].cast(pa.binary()).to_pylist()
    path_lengths, length_offsets = from_list_array(entries["path_lengths"])
    return {
        "digests": entries["digest"].to_numpy(),
        "keys": np.frombuffer(b"".join(keys), np.uint8),
        "key_offsets": sizes_to_offsets([len(key) for key in keys]),
        "verdicts": entries["verdict"].to_numpy().astype(np.int8),
        "path_lengths": path_lengths,
        "length_offsets": length_offsets,
    }


def build_rule_index(rules: DataFrame, digest_bits: int = 64) -> RuleIndex:
    """Index any number of rules with the columns ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).

    A null or empty path matches every path. If rules for the same host and path conflict, ``block`` takes precedence.
    Rules that have an unknown verdict, have no host, or cannot match any URL are ignored. Lowering ``digest_bits``
    causes more hash collisions but does not change the results.
    """
    host = _lowercase_ascii(col("host"))
    path = coalesce("path", lit(""))
    valid_rules = rules.filter(
        host.rlike(r"\A[^/]+\z")
        & path.rlike(r"\A(/|\z)")
        & col("verdict").isin(*VERDICTS)
    )
    verdict = array_position(lit(list(VERDICTS)), col("verdict")) - 1
    rule_entries = valid_rules.select(
        concat(host, path).alias("key"), verdict.alias("verdict")
    )
    host_entries = valid_rules.select(
        host.alias("key"), F.length(path).alias("path_length")
    )
    entries = staged(
        rule_entries.unionByName(host_entries, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            coalesce(F.max("verdict"), lit(_NO_RULE)).alias("verdict"),
            collect_set("path_length").alias("path_lengths"),
        )
        .withColumn("digest", shiftright(xxhash64("key"), 64 - digest_bits))
    )
    total_bytes, longest_host = entries.agg(
        F.sum(octet_length("key") + _ENTRY_BYTES),
        F.max(when(size("path_lengths") > 0, F.length("key"))),
    ).first()
    n_shards = math.ceil((total_bytes or 1) / SHARD_BYTES)
    shards = build_shards(
        entries.withColumn("shard", pmod("digest", lit(n_shards))),
        n_shards,
        _build_index_shard,
    )
    return RuleIndex(shards, n_shards, longest_host or 0, digest_bits)


def _probe(
    index: RuleIndex, shards: dict[int, Arrays], keys: list[str]
) -> Iterator[tuple[int, Arrays, int]]:
    """For each key found in the index, yield its position in ``keys``, its shard and its position in that shard."""
    encoded_keys = [key.encode() for key in keys]
    digests = np.array(
        [xxhash.xxh64_intdigest(key, _SEED) for key in encoded_keys], np.uint64
    ).view(np.int64)
    digests >>= 64 - index.digest_bits
    shard_ids = digests % index.shard_count
    for shard_id, shard in shards.items():
        probe_indices = np.flatnonzero(shard_ids == shard_id)
        starts = np.searchsorted(shard["digests"], digests[probe_indices], "left")
        n_matches = (
            np.searchsorted(shard["digests"], digests[probe_indices], "right") - starts
        )
        stored_keys = memoryview(shard["keys"])
        key_offsets = memoryview(shard["key_offsets"])
        for key_idx, entry_idx in zip(
            np.repeat(probe_indices, n_matches).tolist(),
            spans(starts, n_matches).tolist(),
        ):
            if (
                stored_keys[key_offsets[entry_idx] : key_offsets[entry_idx + 1]]
                == encoded_keys[key_idx]
            ):
                yield key_idx, shard, entry_idx


def _candidate_domains(host: str, max_length: int) -> list[str]:
    """Return the host and its parent domains, excluding any longer than ``max_length``, which cannot have a rule."""
    labels = host[-max_length - 1 :].split(".")
    return [
        ".".join(labels[start:]) for start in range(len(host) > max_length, len(labels))
    ]


def _match_rules(
    index: RuleIndex, default: str, hosts: pa.Array, paths: pa.Array
) -> Iterator[dict]:
    shards, hosts, paths = index.shards.open(), hosts.to_pylist(), paths.to_pylist()
    path_lengths_by_host = {host: [] for host in hosts}
    domains = [
        (host, domain)
        for host in path_lengths_by_host
        for domain in _candidate_domains(host, index.longest_host)
    ]
    for key_idx, shard, entry_idx in _probe(
        index, shards, [domain for _, domain in domains]
    ):
        host, domain = domains[key_idx]
        start, end = shard["length_offsets"][entry_idx : entry_idx + 2]
        path_lengths_by_host[host] += [
            (domain, length) for length in shard["path_lengths"][start:end].tolist()
        ]

    candidates = [
        (row, domain, domain + path[:length])
        for row, (host, path) in enumerate(zip(hosts, paths))
        for domain, length in path_lengths_by_host[host]
        if length <= len(path)
    ]
    best_matches = [(0, 0, None, default)] * len(hosts)
    for key_idx, shard, entry_idx in _probe(
        index, shards, [rule for *_, rule in candidates]
    ):
        row, domain, rule = candidates[key_idx]
        if (verdict := shard["verdicts"][entry_idx]) != _NO_RULE:
            best_matches[row] = max(
                best_matches[row], (len(rule), len(domain), rule, VERDICTS[verdict])
            )
    yield {
        "rule": [match[2] for match in best_matches],
        "verdict": [match[3] for match in best_matches],
    }


def classify_urls(
    pages: DataFrame, index: RuleIndex, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the best matching ``rule``, and the ``verdict``.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The longest host + path
    takes precedence, with ties broken by the longer host. If no rule matches, ``rule`` is null and the verdict is
    ``default``. The same applies to URLs that are null or lack ``://``, which get an empty host and path. Rows are
    classified independently and URL length is unlimited, so duplicates are preserved and empty input gives empty
    output. Existing columns with the same names as the output columns are overwritten.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}")
    host, path = parse_host_and_path(col("url"))
    parsed_pages = pages.withColumns({"host": host, "path": path})
    classify_batch = partial(_match_rules, index, default)
    return with_arrow_columns(
        parsed_pages,
        "rule string, verdict string",
        classify_batch,
        col("host"),
        col("path"),
    )
