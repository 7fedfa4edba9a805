"""Brute-force reference implementations of the exact operators."""

import re
from collections import defaultdict
from hashlib import sha256
from itertools import batched, combinations


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_hash(*fields) -> str:
    return digest(
        *(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def merkle_tree(
    leaves: list[str], fanout: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each leaf's proof: the left and right sibling hashes at every level."""
    level, positions, proofs = leaves, range(len(leaves)), [[] for _ in leaves]
    while len(level) > 1:
        groups = list(batched(level, fanout))
        for proof, position in zip(proofs, positions):
            siblings, offset = groups[position // fanout], position % fanout
            proof.append(("".join(siblings[:offset]), "".join(siblings[offset + 1 :])))
        level, positions = [digest(*siblings) for siblings in groups], [
            position // fanout for position in positions
        ]
    return level[0], proofs


def manifest_of(docs: list[dict], fanout: int = 3) -> tuple[str, list[tuple]]:
    """Return the Merkle root and each document's ID, leaf hash, subroot and proof."""
    by_source = defaultdict(list)
    for doc in docs:
        leaf = leaf_hash(
            *(doc[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
        )
        by_source[doc["source"]].append((doc["doc_id"], leaf))
    sources = sorted(
        by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    groups = [
        sorted(
            by_source[name], key=lambda row: (row[0] is not None, row[0] or 0, row[1])
        )
        for name in sources
    ]
    trees = [merkle_tree([leaf for _, leaf in group], fanout) for group in groups]
    root, source_proofs = merkle_tree([subroot for subroot, _ in trees], fanout)
    return root, [
        (doc_id, leaf, subroot, leaf_proof + source_proof)
        for group, (subroot, leaf_proofs), source_proof in zip(
            groups, trees, source_proofs
        )
        for (doc_id, leaf), leaf_proof in zip(group, leaf_proofs)
    ]


def fold_merkle_proof(leaf: str, proof: list[tuple[str, str]]) -> str:
    for left, right in proof:
        leaf = digest(left, leaf, right)
    return leaf


def periodic_runs(
    words: list, min_length: int, min_repeats: int
) -> list[tuple[int, int, int]]:
    """Return the start, length and smallest period of each periodic run, trying every period at every position."""
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if i + period - start >= max(min_length, min_repeats * period):
                    periods.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_positions)


def ngram_set(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = words_of((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    } - {()}


def jaccard_pairs(
    sets: dict[int, set], threshold_pct: int
) -> list[tuple[int, int, int, int]]:
    """Return both IDs, the intersection size and the union size of each pair that meets the Jaccard threshold."""
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    candidates = (
        (a, b, overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in overlaps
        if overlap
    )
    return [pair for pair in candidates if 100 * pair[2] >= threshold_pct * pair[3]]


def connected_components(ids, edges) -> dict[int, int]:
    labels = {node: node for node in ids}
    while unmerged_edges := [(a, b) for a, b, *_ in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
