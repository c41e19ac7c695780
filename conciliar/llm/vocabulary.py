"""A sorted vocabulary as a minimal acyclic transducer: a term's letters lead to its place in the order."""

from __future__ import annotations

from collections.abc import Iterable
from os.path import commonprefix

import numpy as np
import pyarrow as pa

# Bytes that belong to a word, A-Z as a-z, and 0 for all others. In UTF-8,
# every byte of a character beyond ASCII is 128 or more.
LETTER = np.zeros(256, np.uint8)
LETTER[128:] = np.arange(128, 256)
LETTER[ord("a") : ord("z") + 1] = LETTER[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


class Vocabulary:
    """Built from terms in ascending order; equal endings share their states.

    An arc is a state, a byte and the state it leads to. It also carries how
    many terms come before those that go on through it, so the sum along a
    term's arcs is its place, counted from 0.
    """

    def __init__(self, terms: Iterable[bytes]):
        states: dict[tuple, int] = {}
        path: list[list] = [[False, []]]  # the states along the last term: is it a term's end, and its arcs
        last = b""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                end, arcs = path.pop()
                path[-1][1].append((last[len(path) - 1], states.setdefault((end, tuple(arcs)), len(states))))

        for term in terms:
            depth = len(commonprefix([last, term]))
            close(depth)
            path += [[False, []] for _ in term[depth:]]
            path[-1][0] = True
            last = term
        close(0)
        self.root = states.setdefault((path[0][0], tuple(path[0][1])), len(states))

        below = np.zeros(len(states), np.int64)  # terms that end in a state or go on from it
        keys, targets, before = [], [], []
        for state, (end, arcs) in enumerate(states):  # a state follows all that its arcs lead to
            n = int(end)
            for byte, target in arcs:
                keys.append(state << 8 | byte)
                targets.append(target)
                before.append(n)
                n += int(below[target])
            below[state] = n
        self.keys, self.targets, self.before = np.array(keys, np.int64), np.array(targets, np.int32), np.array(before, np.int32)
        self.end = np.array([end for end, _ in states])

    def places(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place of each word ``text[start:end]``, or -1; all words take a step at a time."""
        found = np.full(len(starts), -1, np.int64)
        if not len(self.keys):
            return found
        word, at = np.arange(len(starts)), starts
        state, place = np.full(len(starts), self.root, np.int64), np.zeros(len(starts), np.int64)
        while len(word):
            key = state << 8 | text[at]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            on = self.keys[arc] == key
            word, at, arc = word[on], at[on] + 1, arc[on]
            state, place = self.targets[arc].astype(np.int64), place[on] + self.before[arc]
            over = at == ends[word]
            done = over & self.end[state]
            found[word[done]] = place[done]
            on = ~over
            word, at, state, place = word[on], at[on], state[on], place[on]
        return found


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of an array of texts without nulls: all letters in a row, and where each word starts, ends and belongs."""
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if bounds[0] == bounds[-1]:
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint8), none, none, none
    letters = LETTER[np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]]
    bounds = bounds - bounds[0]
    inside = letters > 0
    edge = np.zeros(len(letters) + 1, bool)  # where a word can't go on
    edge[bounds] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.append(False, inside[:-1])))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.append(inside[1:], False))) + 1
    return letters, starts, ends, np.searchsorted(bounds, starts, "right") - 1
