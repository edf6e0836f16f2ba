"""Suffix automaton over words."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


class SuffixAutomaton:
    """Recognises every run of words that occurs in the texts added to it.

    ``length``, ``link`` and ``follow`` describe the states; ``last`` holds the
    position where a state's runs end for the first time, counted over all
    words added.
    """

    def __init__(self) -> None:
        self.length, self.link, self.last = [0], [-1], [-1]
        self.follow: list[dict] = [{}]
        self.words = 0

    def add(self, text: Iterable) -> None:
        length, link, follow, last = self.length, self.link, self.follow, self.last

        def copy_of(state: int, base: int, word: object) -> int:
            """A new state for the runs of ``state`` that end in ``base`` and ``word``."""
            length.append(length[base] + 1)
            link.append(link[state])
            follow.append(follow[state].copy())
            last.append(last[state])
            link[state] = new = len(length) - 1
            while base >= 0 and follow[base].get(word) == state:
                follow[base][word] = new
                base = link[base]
            return new

        at = 0
        for word in text:
            known = follow[at].get(word)
            if known is not None:
                at = known if length[known] == length[at] + 1 else copy_of(known, at, word)
            else:
                length.append(length[at] + 1)
                link.append(0)
                follow.append({})
                last.append(self.words)
                new = len(length) - 1
                while at >= 0 and word not in follow[at]:
                    follow[at][word] = new
                    at = link[at]
                if at >= 0:
                    known = follow[at][word]
                    link[new] = known if length[known] == length[at] + 1 else copy_of(known, at, word)
                at = new
            self.words += 1

    def match(self, text: Sequence, least: int) -> list[tuple[int, int]]:
        """Matching statistics of ``text``, as far as they reach ``least`` words.

        For each such position: where the match ends in ``text``, and where the
        same run ends for the first time in the texts added.
        """
        length, link, follow, last = self.length, self.link, self.follow, self.last
        at = size = 0
        out = []
        for i, word in enumerate(text):
            to = follow[at].get(word)
            while to is None and at:
                at = link[at]
                size = length[at]
                to = follow[at].get(word)
            if to is not None:
                at = to
                size += 1
                if size >= least:
                    out.append((i, last[at]))
        return out
