"""A minimal acyclic transducer: a sorted vocabulary as a small automaton that numbers its terms."""

from __future__ import annotations

from itertools import groupby

import numpy as np


def _mixed(values: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    mixed = values.astype(np.uint64) + np.asarray(salt).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        mixed = (mixed ^ (mixed >> np.uint64(33))) * np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(33))


def _laid_out(terms: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The terms as one run of bytes, with their starts and lengths."""
    length = np.fromiter(map(len, terms), np.int64, len(terms))
    return np.frombuffer(b"".join(terms), np.uint8), np.cumsum(length) - length, length


class Transducer:
    """Gives each term of a vocabulary its number, counting from ``first``.

    Terms belong to groups, each with a start state of its own.  They must be given group by group and
    sorted by bytes, none twice or empty, and there must be some.  States that accept the same endings are one state;
    an arc adds up the terms that come before those it leads to.
    """

    def __init__(self, groups: list[str], terms: list[bytes], first: int = 0):
        sizes = {group: sum(1 for _ in same) for group, same in groupby(groups)}
        n = np.fromiter(sizes.values(), np.int64, len(sizes))
        self._minimise(self._trie(terms, np.repeat(np.arange(len(n)), n)))
        self.starts = dict(zip(sizes, zip(self.state[:len(n)].tolist(), (first + np.cumsum(n) - n).tolist())))
        del self.state
        state, number = (np.repeat(np.array(x, np.int64), n) for x in zip(*self.starts.values()))
        if not np.array_equal(self.numbers(terms, state, number), np.arange(first, first + len(terms))):
            raise ArithmeticError("two states with different endings were taken for one")

    @staticmethod
    def _trie(terms, node) -> list[dict[str, np.ndarray]]:
        """States by depth: parent state, byte that leads here, whether a term ends here."""
        text, start, length = _laid_out(terms)
        n = int(node[-1]) + 1
        levels, depth = [{"parent": np.zeros(n, np.int64), "byte": np.zeros(n, np.uint8), "final": np.zeros(n, bool)}], 0
        while len(node):
            byte = text[start + depth]
            new = np.ones(len(node), bool)
            new[1:] = (node[1:] != node[:-1]) | (byte[1:] != byte[:-1])
            at, depth = np.flatnonzero(new), depth + 1
            parent, node = node[at], np.cumsum(new) - 1
            final = np.zeros(len(at), bool)
            final[node[length == depth]] = True
            levels.append({"parent": parent, "byte": byte[at], "final": final})
            going = length > depth
            node, start, length = node[going], start[going], length[going]
        return levels

    def _minimise(self, levels) -> None:
        """Join states with equal endings, found by a hash of their arcs and of what these lead to."""
        for level in levels:
            level["count"] = level["final"].astype(np.int64)
            level["hash"] = _mixed(level["final"], 1)
        for above, level in zip(levels[-2::-1], levels[:0:-1]):
            np.add.at(above["count"], level["parent"], level["count"])
            np.add.at(above["hash"], level["parent"], _mixed(level["hash"], level["byte"].astype(np.int64) + 2))
        _, kept, self.state = np.unique(np.concatenate([v["hash"] for v in levels]), return_index=True, return_inverse=True)
        offset = np.cumsum([0] + [len(v["final"]) for v in levels])
        self.final = np.concatenate([v["final"] for v in levels])[kept]
        arcs = []
        for depth in range(1, len(levels)):
            level, above = levels[depth], levels[depth - 1]
            before = np.cumsum(level["count"]) - level["count"]
            eldest = np.searchsorted(level["parent"], level["parent"])
            parent = offset[depth - 1] + level["parent"]
            own = kept[self.state[parent]] == parent
            arcs.append(np.stack([self.state[parent] << 8 | level["byte"], self.state[offset[depth]:offset[depth + 1]],
                                  before - before[eldest] + above["final"][level["parent"]]])[:, own])
        arcs = np.concatenate(arcs, axis=1)
        arcs = arcs[:, np.argsort(arcs[0])]
        self.arc, self.target, self.before = arcs[0], arcs[1].astype(np.int32), arcs[2].astype(np.int32)

    def numbers(self, words: list[bytes], state: np.ndarray, number: np.ndarray) -> np.ndarray:
        """Number of each word, or -1; ``state`` and ``number`` are the start of each word's group."""
        found = np.full(len(words), -1)
        text, at, length = _laid_out(words)
        row = np.flatnonzero(length)
        at, end, state, number = at[row], (at + length)[row], state[row], number[row]
        while len(row):
            wanted = state << 8 | text[at]
            arc = np.minimum(np.searchsorted(self.arc, wanted), len(self.arc) - 1)
            known = self.arc[arc] == wanted
            arc, row, at, end = arc[known], row[known], at[known] + 1, end[known]
            state, number = self.target[arc].astype(np.int64), number[known] + self.before[arc]
            done = (at == end) & self.final[state]
            found[row[done]] = number[done]
            going = at < end
            row, at, end, state, number = row[going], at[going], end[going], state[going], number[going]
        return found
