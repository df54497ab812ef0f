"""Fuzzy lexicon lookup based on edit distance."""

from __future__ import annotations

from collections.abc import Mapping

MAX_STATES = 100_000
# A term ending in this character is a stem and matches any suffix.
SUFFIX_WILDCARD = "-"


class FuzzyLexicon:
    """A trie intersected with Levenshtein automata, matching words within a maximum edit distance of a term.

    ``max_edits`` maps each term to its maximum edit distance. A state is a set of trie nodes, each paired with its
    minimum edit distance from the input read so far. States are determinized lazily and cached, so a word then costs
    one table lookup per character regardless of lexicon size. See Schulz and Mihov, "Fast string correction with
    Levenshtein automata" (2002).
    """

    def __init__(self, max_edits: Mapping[str, int]) -> None:
        self._max_edits = max_edits
        self._children: list[dict[str, int]] = [{}]
        self._reach = [max(max_edits.values(), default=0)]
        self._terms: dict[int, str] = {}
        for term, edits in max_edits.items():
            node = 0
            for char in term:
                node = self._children[node].setdefault(char, len(self._children))
                if node == len(self._children):
                    self._children.append({})
                    self._reach.append(0)
                self._reach[node] = max(self._reach[node], edits)
            self._terms[node] = term
        self._endings = {
            node for node, term in self._terms.items() if term.endswith(SUFFIX_WILDCARD)
        }
        self._forget_states()

    def nearest(self, word: str) -> tuple[int, str] | None:
        """Return ``(edits, term)`` for the closest match to ``word``, or None. Ties prefer whole words to stems."""
        if len(self._states) > MAX_STATES:
            self._forget_states()
        state = self._start
        for char in word:
            nodes, transitions, _ = state
            if char not in transitions:
                transitions[char] = self._state(self._step(nodes, char))
            if not (state := transitions[char]):
                return None
        return state[2]

    def _forget_states(self) -> None:
        self._states: dict[tuple, tuple] = {}
        self._start = self._state([(0, 0)])

    def _step(
        self, nodes: tuple[tuple[int, int], ...], char: str
    ) -> list[tuple[int, int]]:
        """Return the ``(node, edits)`` pairs reached by consuming ``char`` as an insertion, substitution or match."""
        successors = []
        for node, edits in nodes:
            children = self._children[node]
            if node in self._endings:
                successors.append((node, edits))
            elif edits < self._reach[node]:
                successors += [
                    (node, edits + 1),
                    *((child, edits + 1) for child in children.values()),
                ]
            if char in children:
                successors.append((children[char], edits))
        return successors

    def _state(self, frontier: list[tuple[int, int]]) -> tuple | None:
        """Return the ``(nodes, transitions, match)`` state for ``frontier``, expanded to allow deletions from a term."""
        min_edits: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self._reach[node] + 1):
                min_edits[node], children = edits, self._children[node]
                if edits < self._reach[node]:
                    frontier += [(child, edits + 1) for child in children.values()]
                if SUFFIX_WILDCARD in children:
                    frontier.append((children[SUFFIX_WILDCARD], edits))
        if not min_edits:
            return None
        nodes = tuple(sorted(min_edits.items()))
        if nodes not in self._states:
            self._states[nodes] = nodes, {}, self._accepted(nodes)
        return self._states[nodes]

    def _accepted(self, nodes: tuple[tuple[int, int], ...]) -> tuple[int, str] | None:
        candidates = [
            (edits, self._terms[node]) for node, edits in nodes if node in self._terms
        ]
        matches = [
            (edits, term)
            for edits, term in candidates
            if edits <= self._max_edits[term]
        ]
        return min(
            matches,
            key=lambda match: (match[0], match[1].endswith(SUFFIX_WILDCARD), match[1]),
            default=None,
        )
