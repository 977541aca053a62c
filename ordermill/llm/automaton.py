"""A generalised suffix automaton over word ids, with the marked passages that end in each state."""

from __future__ import annotations

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """Recognises every run of words that occurs in one of its texts, in one step a word."""

    def __init__(self) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.marks: dict[int, dict[int, set]] = {}
        self.known: dict[int, list[tuple[int, set]]] = {}

    def _state(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.moves.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for runs through ``state`` and ``word`` that are no longer than that path."""
        target = self.moves[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.moves[target]))
        self.link[target] = copy
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: Iterable[int]) -> None:
        """Add one text; runs never continue from one text into the next."""
        last = 0
        for word in words:
            if word in self.moves[last]:
                last = self._split(last, word)
                continue
            new, state = self._state(self.length[last] + 1, 0, {}), last
            while state >= 0 and word not in self.moves[state]:
                self.moves[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word)
            last = new

    def matches(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """After each word, the state and length of the longest known run that ends there."""
        moves, link, state, length = self.moves, self.link, 0, 0
        for word in words:
            while state and word not in moves[state]:
                state = link[state]
                length = self.length[state]
            following = moves[state].get(word)
            if following is None:
                state = length = 0
            else:
                state = following
                length += 1
            yield state, length

    def mark(self, words: list[int], size: int, label: object) -> None:
        """Label every run of ``size`` words in a text that was added; a shorter text is one run."""
        size = min(size, len(words))
        for place, (state, _) in enumerate(self.matches(words), 1):
            if size and place >= size:
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                self.marks.setdefault(state, {}).setdefault(size, set()).add(label)

    def marked(self, state: int) -> list[tuple[int, set]]:
        """Sizes and labels of the marked runs that end where ``state`` does."""
        if state not in self.known:
            found, at = [], state
            while at > 0:
                found += self.marks.get(at, {}).items()
                at = self.link[at]
            self.known[state] = found
        return self.known[state]
