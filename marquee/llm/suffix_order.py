"""The order of all suffixes of a byte string, by the difference cover of 3."""

from __future__ import annotations

import numpy as np

LONGEST = (1 << 21) - 8      # three ranks fit into one 64-bit key


def suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """The place of each suffix of ``symbols`` (positive numbers below 2^21) in lexicographic order.

    Suffixes at places that 3 doesn't divide are the sample.  Their first three
    symbols are sorted and named; names that repeat are ordered by the same
    function applied to the string of names.  The other suffixes are sorted by
    their first symbol and the sampled suffix behind it, and merged in.
    """
    n = len(symbols)
    if n > LONGEST:
        raise ValueError(f"{n} symbols are too many, at most {LONGEST} can be sorted at once")
    if n < 2:
        return np.zeros(n, np.int64)
    padded = np.concatenate([symbols.astype(np.int64), np.zeros(4, np.int64)])
    base = np.int64(1 << 21)
    triple = lambda at, last: (padded[at] * base + padded[at + 1]) * base + last[at + 2]

    first, second = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([first, second])
    names, of_sample = np.unique(triple(sample, padded), return_inverse=True)
    if len(names) < len(sample):
        of_sample = suffix_ranks(of_sample + 1)
    behind = np.zeros(n + 4, np.int64)
    behind[sample] = of_sample + 1

    rest = np.arange(0, n, 3)
    pair = lambda at: padded[at] * base + behind[at + 1]
    order = np.argsort(pair(rest))
    ahead = np.zeros(n + 4, np.int64)       # how many of the rest come before a sampled suffix
    ahead[first] = np.searchsorted(pair(rest)[order], pair(first))
    ahead[second] = np.searchsorted(triple(rest, behind)[order], triple(second, behind))
    sample = sample[sample < n]
    ranks = np.empty(n, np.int64)
    ranks[sample] = behind[sample] - 1 - (n % 3 == 1) + ahead[sample]     # the empty suffix, if sampled, is the first
    free = np.ones(n, bool)
    free[ranks[sample]] = False
    ranks[rest[order]] = np.flatnonzero(free)
    return ranks


def repeated_windows(data: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """For each of ``starts`` whether its ``window`` bytes are also those of another one.

    Equal windows are neighbours in the order of suffixes, so each is compared with the next.
    """
    places = starts[np.argsort(suffix_ranks(data.astype(np.int64) + 1)[starts])]
    alike = np.arange(len(places) - 1)
    eights = np.ndarray(max(0, len(data) - 7), np.uint64, np.ascontiguousarray(data), strides=(1,)) if len(data) > 7 else None
    for at in [*range(0, window - 7, 8), window - 8]:
        alike = alike[eights[places[alike] + at] == eights[places[alike + 1] + at]]
    found = np.zeros(len(data), bool)
    found[places[alike]] = found[places[alike + 1]] = True
    return found[starts]
