"""Misspelling-tolerant matching of many words against a list of terms.

The terms form a trie.  A Levenshtein automaton for each term, run along the trie, keeps
every (trie node, edits) pair that the letters read so far allow; the sets of pairs that
can occur become the states of one table.  Matching a word then takes one look-up per
byte, for all words at once.  A term that is a beginning matches as soon as the letters read
so far do; later letters can only show that fewer edits were needed.  Usual words that only
resemble a term can be named, and are no matches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Term:
    text: str
    weight: float
    prefix: bool = False   # matches every word that starts with it

    @property
    def edits(self) -> int:
        """Allowed misspellings: one for terms of five letters or more."""
        return int(len(self.text) >= 5)


class Matcher:
    """The compiled automaton of some terms."""

    def __init__(self, terms: list[Term]) -> None:
        self.terms = terms
        self.usual: frozenset[bytes] = frozenset()  # words that are no misspelling of a term
        children: list[dict[int, int]] = [{}]
        ends: dict[int, int] = {}
        allowed = [0]
        for number, term in enumerate(terms):
            node = 0
            allowed[0] = max(allowed[0], term.edits)
            for byte in term.text.encode():
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    allowed.append(0)
                node = children[node][byte]
                allowed[node] = max(allowed[node], term.edits)
            ends[node] = number

        def closed(pairs: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
            """Add what leaving out letters of a term reaches; drop dearer ways to a node.
            The best beginning found, as node ``-1 - number``, leaves only cheaper ways."""
            todo, best = [p for p in pairs if p[0] >= 0], {}
            begun = [(edits, -terms[-1 - node].weight, -1 - node) for node, edits in pairs if node < 0]
            while todo:
                node, edits = todo.pop()
                if edits > allowed[node] or best.get(node, 9) <= edits:
                    continue
                best[node] = edits
                todo += [(child, edits + 1) for child in children[node].values()]
                number = ends.get(node)
                if number is not None and terms[number].prefix and edits <= terms[number].edits:
                    begun.append((edits, -terms[number].weight, number))
            if not begun:
                return frozenset(best.items())
            least, _, number = min(begun)
            return frozenset([(-1 - number, least), *(p for p in best.items() if p[1] < least)])

        letters = sorted({b for level in children for b in level})
        self.letter = np.zeros(256, np.int64)  # 0 stands for all bytes that no term has
        self.letter[letters] = np.arange(1, len(letters) + 1)
        numbers = {frozenset(): 0, closed({(0, 0)}): 1}
        states, table, accepts = list(numbers), [], []
        for state in states:
            found = [(edits, ends.get(n, -1) if n >= 0 else -1 - n) for n, edits in state]
            matched = [(edits, -terms[k].weight, k) for edits, k in found
                       if k >= 0 and edits <= terms[k].edits]
            accepts.append(min(matched)[::2] if matched else (0, -1))
            row = []
            for letter in [-1, *letters]:
                after = set()
                for node, edits in state:
                    if node < 0:  # any ending will do
                        after.add((node, edits))
                        continue
                    after.add((node, edits + 1))  # a letter too many
                    after.update((child, edits + (byte != letter))
                                 for byte, child in children[node].items())
                after = closed(after)
                if after not in numbers:
                    numbers[after] = len(states)
                    states.append(after)
                row.append(numbers[after])
            table.append(row)
        self.table = np.array(table, np.int32)
        self.edits, self.term = np.array(accepts, np.int64).T

    def match(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
        """For each word, the number of the best matching term (-1: none) and its edits."""
        order = np.argsort(starts - ends, kind="stable")
        first, sizes = starts[order], (ends - starts)[order]
        state = np.ones(len(order), np.int64)
        letters = self.letter[data]
        for i in range(int(sizes.max(initial=0))):
            m = int(np.searchsorted(-sizes, -i, side="left"))  # words longer than i
            live = np.flatnonzero(state[:m])
            if not len(live):
                break
            state[live] = self.table[state[live], letters[first[live] + i]]
        result = np.empty(len(order), np.int64)
        result[order] = state
        if self.usual:
            for i in np.flatnonzero(self.edits[result] > 0):
                if data[starts[i]:ends[i]].tobytes() in self.usual:
                    result[i] = 0
        return self.term[result], self.edits[result]
