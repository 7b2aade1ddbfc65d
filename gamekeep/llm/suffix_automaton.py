"""A suffix automaton of many word sequences, for finding their passages in a stream of words."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence
from typing import NamedTuple


class Passage(NamedTuple):
    """A passage to report: its number of words and the sequences that hold it."""

    words: int
    owners: tuple[int, ...]


class SuffixAutomaton:
    """Recognises every run of words of the given sequences.

    A state stands for runs that end at the same places. ``longest`` is the
    length of its longest run, ``shorter`` the state of the longest suffix that
    also ends elsewhere. States and moves grow linearly with the words.
    Passages are all runs of ``window`` words; a shorter sequence is one whole.
    """

    def __init__(self, sequences: Iterable[Sequence[Hashable]], window: int):
        self.moves: list[dict[Hashable, int]] = [{}]
        self.shorter, self.longest = [0], [0]
        sequences = list(sequences)
        for words in sequences:
            state = 0
            for word in words:
                state = self._append(state, word)
        self.passages = self._mark(sequences, window)
        self.least = min((min(window, len(s)) for s in sequences if s), default=window)

    def _state(self, longest: int, shorter: int, moves: dict) -> int:
        self.moves.append(moves)
        self.longest.append(longest)
        self.shorter.append(shorter)
        return len(self.moves) - 1

    def _target(self, state: int, word: Hashable) -> int:
        """The state of ``state``'s longest run plus ``word``, split off from longer runs if need be."""
        target = self.moves[state][word]
        length = self.longest[state] + 1
        if self.longest[target] == length:
            return target
        part = self._state(length, self.shorter[target], dict(self.moves[target]))
        self.shorter[target] = part
        while self.moves[state].get(word) == target:
            self.moves[state][word] = part
            if not state:
                break
            state = self.shorter[state]
        return part

    def _append(self, last: int, word: Hashable) -> int:
        if word in self.moves[last]:
            return self._target(last, word)
        new, state = self._state(self.longest[last] + 1, 0, {}), last
        while word not in self.moves[state]:
            self.moves[state][word] = new
            if not state:
                return new
            state = self.shorter[state]
        self.shorter[new] = self._target(state, word)
        return new

    def _mark(self, sequences: list[Sequence[Hashable]], window: int) -> list[tuple[Passage, ...]]:
        """For each state the passages that end its runs, longest first."""
        owners: dict[tuple[int, int], dict[int, None]] = {}
        for number, words in enumerate(sequences):
            size, state = min(window, len(words)), 0
            for at, word in enumerate(words, 1):
                state = self.moves[state][word]
                while self.longest[self.shorter[state]] >= size:
                    state = self.shorter[state]
                if at >= size:
                    owners.setdefault((state, size), {})[number] = None
        own: dict[int, list[Passage]] = {}
        for (state, size), numbers in owners.items():
            own.setdefault(state, []).append(Passage(size, tuple(numbers)))
        passages: list[tuple[Passage, ...]] = [()] * len(self.moves)
        for state in sorted(range(1, len(self.moves)), key=self.longest.__getitem__):
            found = passages[self.shorter[state]]
            if state in own:
                found = (*sorted(own[state], reverse=True), *found)
            passages[state] = found
        return passages

    def find(self, words: Iterable[Hashable]) -> tuple[list[list[int]], set[int]]:
        """Stretches of ``words`` covered by passages, as [start, end), and the sequences they come from.

        Follows the longest run that ends at each word.
        """
        moves, shorter, longest = self.moves, self.shorter, self.longest
        spans: list[list[int]] = []
        owners: set[int] = set()
        state = length = 0
        for end, word in enumerate(words, 1):
            onward = moves[state].get(word)
            while onward is None and state:
                state = shorter[state]
                length = longest[state]
                onward = moves[state].get(word)
            if onward is None:
                continue
            state = onward
            length += 1
            if length < self.least:
                continue
            found = [p for p in self.passages[state] if p.words <= length]
            if found:
                start = end - found[0].words
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append([start, end])
                for passage in found:
                    owners.update(passage.owners)
        return spans, owners
