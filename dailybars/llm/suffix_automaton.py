"""A generalised suffix automaton (Blumer et al., 1985), which recognises every substring of multiple sequences."""

from collections.abc import Iterable, Iterator

ROOT = 0


class SuffixAutomaton:
    """An automaton in which each state represents the substrings with the same set of end positions.

    `length` is the length of a state's longest substring. `link` is its suffix link, which points to the
    state of the longest suffix with more end positions. There are at most two states per token.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

    def stream(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring that ends at each token."""
        transitions = self.moves
        link = self.link
        length = self.length
        state, match_length = ROOT, 0
        for token in tokens:
            while state != ROOT and token not in transitions[state]:
                state = link[state]
                match_length = length[state]
            if token in transitions[state]:
                state = transitions[state][token]
                match_length = match_length + 1
            yield state, match_length

    def windows(self, sequence: Iterable[int], size: int) -> Iterator[int]:
        """Yield the state for each sliding window of `size` tokens in a sequence the automaton was built from."""
        state = ROOT
        for n_consumed, token in enumerate(sequence, 1):
            state = self.moves[state][token]
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            if n_consumed >= size:
                yield state

    def _extend(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._exact_target(last, token)
        state = self._add(self.length[last] + 1, {}, ROOT)
        while last >= ROOT and token not in self.moves[last]:
            self.moves[last][token] = state
            last = self.link[last]
        if last >= ROOT:
            self.link[state] = self._exact_target(last, token)
        return state

    def _exact_target(self, source: int, token: int) -> int:
        """Return the state whose longest substring is that of `source` plus `token`, cloning the target if needed."""
        target = self.moves[source][token]
        if self.length[target] == self.length[source] + 1:
            return target
        clone = self._add(
            self.length[source] + 1, dict(self.moves[target]), self.link[target]
        )
        self.link[target] = clone
        while source >= ROOT and self.moves[source].get(token) == target:
            self.moves[source][token] = clone
            source = self.link[source]
        return clone

    def _add(self, length: int, transitions: dict[int, int], link: int) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.length.append(length)
        return len(self.moves) - 1
