"""A vocabulary as a minimal acyclic transducer: from a word's bytes to its place in sorted order.

Words that begin or end alike share their states.  Every transition carries how many words of the state come
before those behind it, and these numbers add up to the word's place on the way.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable
from os.path import commonprefix

import numpy as np


class Transducer:
    """Transitions in order of state and byte (`keys` = state * 256 + byte); words end in `final` states."""

    def __init__(self, keys: np.ndarray, targets: np.ndarray, skips: np.ndarray, final: np.ndarray):
        self.keys, self.targets, self.skips, self.final = keys, targets, skips, final

    @classmethod
    def of(cls, words: Iterable[bytes]) -> Transducer:
        """Build from sorted, distinct words in one pass; a state is fixed once no later word can reach it."""
        states: dict[tuple, int] = {}
        sizes: list[int] = []  # words behind each state
        # the states along the last word that may still grow: does a word end here, and its transitions
        path: list[list] = [[False, []]]

        def fix(depth: int) -> None:
            while len(path) > depth:
                ends, moves = path.pop()
                state = states.setdefault((ends, tuple(moves)), len(states))
                if state == len(sizes):
                    sizes.append(ends + sum(sizes[target] for _, target in moves))
                if path:
                    path[-1][1].append((last[len(path) - 1], state))

        last = b""
        for word in words:
            shared = len(commonprefix([last, word]))
            fix(shared + 1)
            path += [[False, []] for _ in word[shared:]]
            path[-1][0] = True
            last = word
        fix(0)
        keys, targets, skips = [], [], []
        for state, (ends, moves) in enumerate(states):
            before = int(ends)
            for byte, target in moves:
                keys.append(state << 8 | byte)
                targets.append(target)
                skips.append(before)
                before += sizes[target]
        final = np.array([ends for ends, _ in states], bool)
        return cls(np.array(keys, np.int64), np.array(targets, np.int32), np.array(skips, np.int64), final)

    def __len__(self) -> int:
        """States; the last one is where every word starts."""
        return len(self.final)

    def ordinals(self, words: list[bytes]) -> np.ndarray:
        """The place of each word among the sorted ones, -1 for an unknown one."""
        found = np.full(len(words), -1, np.int64)
        if not len(self.keys) or not words:
            return found
        data = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.array([len(w) for w in words])
        at = np.cumsum(sizes) - sizes
        alive = np.arange(len(words))
        state, place = np.full(len(words), len(self) - 1), np.zeros(len(words), np.int64)
        step = 0
        while len(alive):
            ended = sizes[alive] == step
            known = ended & self.final[state]
            found[alive[known]] = place[known]
            alive, state, place = alive[~ended], state[~ended], place[~ended]
            wanted = state.astype(np.int64) << 8 | data[at[alive] + step]
            move = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            right = self.keys[move] == wanted
            alive, move, place = alive[right], move[right], place[right]
            state, place = self.targets[move], place + self.skips[move]
            step += 1
        return found


class Vocabulary:
    """Transducers of successive parts of the sorted words, read as one."""

    def __init__(self, parts: list[tuple[bytes, int, Transducer]]):
        """Each part has its first word and the number of words before it, in order."""
        self.parts = parts

    def ordinals(self, words: list[bytes]) -> np.ndarray:
        """The place of each of these sorted words among all words, -1 for one that no part holds."""
        borders = [bisect_left(words, first) for first, _, _ in self.parts] + [len(words)]
        found = np.full(len(words), -1, np.int64)
        for (_, before, part), a, b in zip(self.parts, borders, borders[1:]):
            places = part.ordinals(words[a:b])
            found[a:b] = np.where(places < 0, -1, places + before)
        return found
