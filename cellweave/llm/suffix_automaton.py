"""A generalised suffix automaton over the words of benchmark items (Blumer et al., 1985)."""

import math
from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Accepts every contiguous word sequence of any item. The state count is linear in the total word count.

    Each item has its own window length. :meth:`matches` reports where a text shares at least that many
    consecutive words with the item.
    """

    def __init__(self, items: Iterable[tuple[Hashable, Sequence[bytes], int]]):
        """Build the automaton from ``(label, words, window length)`` tuples."""
        self._moves = [{}]
        self._link = [-1]
        self._longest = [0]
        items = [(label, words, window) for label, words, window in items if words]
        for _, words, _ in items:
            state = 0
            for word in words:
                state = self._extend(state, word)

        # Index the windows that each state represents: state -> window length -> item labels.
        self._windows: dict[int, dict[int, set]] = {}
        for label, words, window in items:
            state = 0
            for n_read, word in enumerate(words, 1):
                state = self._moves[state][word]
                while self._longest[self._link[state]] >= window:
                    state = self._link[state]
                if n_read >= window:
                    self._windows.setdefault(state, {}).setdefault(window, set()).add(
                        label
                    )

        # Precompute the nearest state with windows and the minimum window length on each suffix link path.
        self._nearest, self._shortest = [0] * len(self._link), [math.inf] * len(
            self._link
        )
        for state in sorted(range(1, len(self._link)), key=self._longest.__getitem__):
            state_windows = self._windows.get(state, {})
            link = self._link[state]
            self._nearest[state] = state if state_windows else self._nearest[link]
            self._shortest[state] = min([self._shortest[link], *state_windows])

    def matches(self, words: Iterable[bytes]) -> Iterator[tuple[int, int, set]]:
        """Yield the start, exclusive end and item labels of every window that occurs in ``words``.

        Makes a single pass over the words, tracking the longest match with any item that ends at each position.
        """
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        min_windows = self._shortest
        known_words = transitions[0]
        state = 0
        match_length = 0
        for end, word in enumerate(words, 1):
            if word not in known_words:
                state = match_length = 0
                continue
            while word not in transitions[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            state = transitions[state][word]
            match_length = match_length + 1
            if match_length >= min_windows[state]:
                output_state = self._nearest[state]
                while output_state:
                    for window, labels in self._windows[output_state].items():
                        if window <= match_length:
                            yield end - window, end, labels
                    output_state = self._nearest[suffix_links[output_state]]

    def _extend(self, last: int, word: bytes) -> int:
        """Extend the item prefix at state ``last`` by ``word`` and return the resulting state."""
        if word in self._moves[last]:
            return self._split(last, word)
        new_state = self._add_state({}, 0, self._longest[last] + 1)
        state = last
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._split(state, word)
        return new_state

    def _split(self, state: int, word: bytes) -> int:
        """Return the transition's target, cloning it if it represents longer sequences than the transition reaches."""
        target = self._moves[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(self, transitions: dict, link: int, max_length: int) -> int:
        self._moves.append(transitions)
        self._link.append(link)
        self._longest.append(max_length)
        return len(self._link) - 1
