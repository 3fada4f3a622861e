"""A generalised suffix automaton over sequences of word IDs (Blumer et al. 1985).

It accepts exactly the contiguous word sequences that occur in at least one item. Each state
represents the substrings with the same set of end positions. Its suffix link points to the state
of their longest suffix outside that equivalence class.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

ROOT = 0
# A transition is stored under the key ``state << WORD_BITS | word``.
WORD_BITS = 32


class SuffixAutomaton:
    """Searches a word stream for any ``window_sizes[i]`` consecutive words of ``items[i]``."""

    def __init__(self, items: Sequence[Sequence[int]], window_sizes: Sequence[int]):
        self.longest, self.link = [0], [-1]
        edges: list[dict[int, int]] = [{}]
        for item in items:
            state = ROOT
            for word in item:
                state = self._extend(edges, state, word)
        self.transitions = {
            state << WORD_BITS | word: target
            for state, out_edges in enumerate(edges)
            for word, target in out_edges.items()
        }
        self._mark_windows(items, window_sizes)

    def _add_state(
        self, edges: list[dict], out_edges: dict, max_length: int, link: int
    ) -> int:
        edges.append(out_edges)
        self.longest.append(max_length)
        self.link.append(link)
        return len(edges) - 1

    def _successor(self, edges: list[dict], state: int, word: int) -> int:
        """Return the state whose longest substring is that of ``state`` followed by ``word``.

        Clones the transition target if no such state exists yet.
        """
        target = edges[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            edges, dict(edges[target]), self.longest[state] + 1, self.link[target]
        )
        self.link[target] = clone
        while state >= 0 and edges[state].get(word) == target:
            edges[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, edges: list[dict], state: int, word: int) -> int:
        if word in edges[state]:
            return self._successor(edges, state, word)
        new_state = self._add_state(edges, {}, self.longest[state] + 1, ROOT)
        while state >= 0 and word not in edges[state]:
            edges[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._successor(edges, state, word)
        return new_state

    def _mark_windows(
        self, items: Sequence[Sequence[int]], window_sizes: Sequence[int]
    ) -> None:
        """Record each window's size and item indices on its state, then build the output links."""
        marks = defaultdict(dict)
        for item_idx, (item, window_size) in enumerate(zip(items, window_sizes)):
            state = ROOT
            for n_read, word in enumerate(item, 1):
                state = self.transitions[state << WORD_BITS | word]
                while self.longest[self.link[state]] >= window_size:
                    state = self.link[state]
                if n_read >= window_size:
                    marks[state].setdefault(window_size, []).append(item_idx)
        self.marks = dict(marks)
        self.nearest_mark = [ROOT] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.longest.__getitem__):
            inherited = self.nearest_mark[self.link[state]]
            self.nearest_mark[state] = state if state in marks else inherited

    def match(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word."""
        transitions = self.transitions
        state = ROOT
        length = 0
        for word in words:
            while (
                target := transitions.get(state << WORD_BITS | word)
            ) is None and state != ROOT:
                state = self.link[state]
                length = self.longest[state]
            state, length = (ROOT, 0) if target is None else (target, length + 1)
            yield state, length

    def find(self, words: Iterable[int]) -> Iterator[tuple[int, int, list[int]]]:
        """Yield ``(start, end, item_indices)`` for every occurrence of a window."""
        nearest_mark = self.nearest_mark
        for end, (state, length) in enumerate(self.match(words), 1):
            while (state := nearest_mark[state]) != ROOT:
                for window_size, item_indices in self.marks[state].items():
                    if window_size <= length:
                        yield end - window_size, end, item_indices
                state = self.link[state]
