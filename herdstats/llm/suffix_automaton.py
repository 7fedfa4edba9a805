"""A generalised suffix automaton over the word sequences of benchmark items, stored as flat arrays.

An item's *windows* are its word n-grams of a given length. Each window ends in one state, which is annotated with a
*mark* recording the window length and the items that contain it.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np

from herdstats.llm.arrays import sizes_to_offsets
from herdstats.llm.mapped import Arrays

_ROOT = 0


class _AutomatonBuilder:
    """Builds the automaton with the online algorithm of Blumer et al. (1985), restarting at the root for each item."""

    def __init__(self):
        self.edges = [{}]
        self.links = [-1]
        self.lengths = [0]

    def _new_state(self, length: int, link: int, edges: dict) -> int:
        self.edges.append(edges)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.edges) - 1

    def _solid_target(self, state: int, word: int) -> int:
        """Return the state whose longest string is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self.edges[state][word]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._new_state(
            self.lengths[state] + 1, self.links[target], dict(self.edges[target])
        )
        self.links[target] = clone
        while state >= 0 and self.edges[state].get(word) == target:
            self.edges[state][word] = clone
            state = self.links[state]
        return clone

    def extend(self, state: int, word: int) -> int:
        if word in self.edges[state]:
            return self._solid_target(state, word)
        new_state = self._new_state(self.lengths[state] + 1, _ROOT, {})
        while state >= 0 and word not in self.edges[state]:
            self.edges[state][word] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._solid_target(state, word)
        return new_state

    def window_states(self, words: Sequence[int], window_size: int) -> Iterator[int]:
        state = _ROOT
        for words_read, word in enumerate(words, 1):
            state = self.edges[state][word]
            while self.lengths[self.links[state]] >= window_size:
                state = self.links[state]
            if words_read >= window_size:
                yield state


def build(items: Sequence[Sequence[int]], window_sizes: Sequence[int]) -> Arrays:
    """Build the automaton from sequences of word hashes, marking windows of the size given for each item."""
    builder = _AutomatonBuilder()
    for words in items:
        state = _ROOT
        for word in words:
            state = builder.extend(state, word)

    items_by_window = defaultdict(set)
    for item_index, (words, window_size) in enumerate(zip(items, window_sizes)):
        for state in builder.window_states(words, window_size):
            items_by_window[state, window_size].add(item_index)
    marks_by_state = defaultdict(list)
    for mark, (state, _) in enumerate(items_by_window):
        marks_by_state[state].append(mark)

    # Each state points to a linked list of its own marks followed by those of its suffixes.
    first_marks = np.full(len(builder.edges), -1, np.int32)
    next_marks = np.full(len(items_by_window), -1, np.int32)
    for state in np.argsort(builder.lengths)[1:].tolist():
        head = first_marks[builder.links[state]]
        for mark in marks_by_state.get(state, ()):
            next_marks[mark], head = head, mark
        first_marks[state] = head

    edges = list(
        chain.from_iterable(sorted(out_edges.items()) for out_edges in builder.edges)
    )
    return {
        "edge_offsets": sizes_to_offsets(
            [len(out_edges) for out_edges in builder.edges]
        ),
        "edge_words": np.array([word for word, _ in edges], np.uint64),
        "edge_targets": np.array([target for _, target in edges], np.int32),
        "links": np.array(builder.links, np.int32),
        "lengths": np.array(builder.lengths, np.int32),
        "first_marks": first_marks,
        "next_marks": next_marks,
        "mark_lengths": np.array(
            [window_size for _, window_size in items_by_window], np.int32
        ),
        "holder_offsets": sizes_to_offsets(
            [len(item_indices) for item_indices in items_by_window.values()]
        ),
        "holders": np.fromiter(chain.from_iterable(items_by_window.values()), np.int32),
    }


class SuffixAutomaton:
    """A zero-copy view of the automaton arrays returned by ``build``."""

    def __init__(self, arrays: Arrays):
        def get_views(*names: str) -> list[memoryview]:
            return [memoryview(arrays[name]) for name in names]

        self._graph = get_views(
            "edge_offsets", "edge_words", "edge_targets", "links", "lengths"
        )
        self._marks = get_views("first_marks", "next_marks", "mark_lengths")
        self._holders = get_views("holder_offsets", "holders")

    def longest_matches(self, words: Sequence[int]) -> Iterator[tuple[int, int]]:
        """For each word, yield the state and length of the longest match with any item that ends at that word."""
        offsets, edge_words, targets, links, lengths = self._graph
        state, match_length = _ROOT, 0
        for word in words:
            while True:
                end = offsets[state + 1]
                edge = bisect_left(edge_words, word, offsets[state], end)
                if edge < end and edge_words[edge] == word:
                    state = targets[edge]
                    match_length = match_length + 1
                    break
                if state == _ROOT:
                    break
                state = links[state]
                match_length = lengths[state]
            yield state, match_length

    def windows(self, words: Sequence[int]) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, end, mark)`` for each matching window. Positions are word indices and ``end`` is exclusive."""
        first_marks, next_marks, mark_lengths = self._marks
        for end, (state, match_length) in enumerate(self.longest_matches(words), 1):
            mark = first_marks[state]
            while mark >= 0:
                if mark_lengths[mark] <= match_length:
                    yield end - mark_lengths[mark], end, mark
                mark = next_marks[mark]

    def items(self, mark: int) -> list[int]:
        offsets, item_indices = self._holders
        return item_indices[offsets[mark] : offsets[mark + 1]].tolist()
