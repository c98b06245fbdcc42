"""Generalised suffix automaton of token sequences.

A state stands for all substrings that end at the same places. ``link`` leads
to the state of the longest suffix that also ends elsewhere, so a text can be
streamed through the automaton with the longest match known at every token.
Size and building time grow with the number of tokens.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence


class SuffixAutomaton:
    def __init__(self, sequences: Iterable[Sequence[int]] = ()):
        self.next: list[dict[int, int]] = [{}]
        self.link: list[int] = [-1]
        self.length: list[int] = [0]
        for tokens in sequences:
            last = 0
            for token in tokens:
                last = self._extend(last, token)

    def _state(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, p: int, token: int) -> int:
        """The state for the match at ``p`` plus ``token``, cut off a longer one if need be."""
        q = self.next[p][token]
        if self.length[q] == self.length[p] + 1:
            return q
        copy = self._state(self.length[p] + 1, self.link[q], dict(self.next[q]))
        self.link[q] = copy
        while p >= 0 and self.next[p].get(token) == q:
            self.next[p][token] = copy
            p = self.link[p]
        return copy

    def _extend(self, last: int, token: int) -> int:
        if token in self.next[last]:  # another sequence has this prefix too
            return self._split(last, token)
        new, p = self._state(self.length[last] + 1, 0, {}), last
        while p >= 0 and token not in self.next[p]:
            self.next[p][token] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self._split(p, token)
        return new

    def matches(self, tokens: Sequence[int | None], limit: int):
        """(end, state, length) for each token that matches.

        ``length`` is that of the longest match ending there, ``limit`` at
        most; ``state`` is the state of exactly that match. Tokens that the
        automaton does not know are None.
        """
        next_, link, length = self.next, self.link, self.length
        state = matched = 0
        for i, token in enumerate(tokens):
            if token is None:
                state = matched = 0
                continue
            to = next_[state].get(token)
            if to is None:
                while to is None and state:
                    state = link[state]
                    matched = length[state]
                    to = next_[state].get(token)
                if to is None:
                    matched = 0
                    continue
            state = to
            matched += 1
            if matched > limit:
                matched = limit
            while length[link[state]] >= matched and link[state] > 0:
                state = link[state]
            yield i, state, matched
