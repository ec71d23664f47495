"""Prefix filtering signatures that combine frequent tokens, based on the k-wise scheme of Wang et al. (2016).

Tokens are processed rarest first. A rare token is a signature by itself. Frequent tokens would generate too
many candidates, so they are hashed into groups, and a signature takes two tokens from the same group, or
three if they are very frequent. The prefix is extended to compensate for tokens that complete no signature.

There are no false negatives. Consider the first token, in the global order, at which the shared tokens of
two similar sets complete a signature. It must exist, because there are too few groups to hold the overlap
otherwise. Each earlier token that completed a signature in one set implies a token missing from the other,
and a prefix ends only after more such tokens than a similar set can be missing.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np

# Tokens with document frequency up to 2**4 are used individually, up to 2**8 in pairs, and the rest in triples.
CLASS_OCTAVES = (4, 8)


def signatures(
    tokens: np.ndarray, log_freqs: np.ndarray, set_size: int, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield each signature of a set, with the maximum candidate size for which it can be the first shared one.

    `tokens` holds only the tokens that also occur in other sets, rarest first, while `set_size` counts all.
    The number of groups depends on the size of the smaller set in a pair, rounded down to a power of two,
    so a set near such a boundary emits signatures for both size bands.
    """
    min_overlap = math.ceil(threshold * set_size)
    classified_tokens = list(
        zip(tokens.tolist(), (np.searchsorted(CLASS_OCTAVES, log_freqs) + 1).tolist())
    )
    numerator, denominator = (1 + 1 / threshold).as_integer_ratio()
    for size_band in range(min_overlap.bit_length(), set_size.bit_length() + 1):
        for combination, max_overlap in _prefix_combinations(
            classified_tokens, min_overlap, _n_groups(1 << size_band - 1, threshold)
        ):
            yield reduce(
                xor, combination, size_band
            ), max_overlap * numerator // denominator - set_size


def _n_groups(min_set_size: int, threshold: Fraction) -> int:
    """Return the group count: about one per token that may be missing, capped so that a match completes a signature."""
    min_overlap = math.ceil(threshold * min_set_size)
    max_pending_per_group = sum(range(len(CLASS_OCTAVES) + 1))
    return min(
        max(min_set_size - min_overlap, 1), (min_overlap - 1) // max_pending_per_group
    )


def _prefix_combinations(
    classified_tokens: list[tuple[int, int]], min_overlap: int, n_groups: int
) -> Iterator[tuple[tuple[int, ...], int]]:
    """Yield each token combination in the extended prefix, with the maximum overlap if no earlier one is shared."""
    max_overlap = len(classified_tokens)
    groups = defaultdict(list)
    for token, arity in classified_tokens:
        if max_overlap < min_overlap:
            return
        if arity == 1 or n_groups == 0:
            yield (token,), max_overlap
            max_overlap -= 1
            continue
        group = groups[arity, token % n_groups]
        for earlier_tokens in combinations(group, arity - 1):
            yield (*earlier_tokens, token), max_overlap
        max_overlap -= len(group) >= arity - 1
        group.append(token)
