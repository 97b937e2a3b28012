"""Compute sequence packing patterns and their repeat counts from a histogram of piece lengths.

Based on Krell et al., "Efficient sequence packing without cross-contamination" (2021).
The problem size depends only on the sequence length, not on the number of documents.
"""

from collections import Counter

import numpy as np

Pattern = tuple[int, ...]

_PRICING_PASSES, _STEPS_PER_PASS = 12, 120


def plan_patterns(histogram: np.ndarray) -> Counter[Pattern]:
    """Return a repeat count per pattern such that every piece has exactly one slot.

    `histogram[n]` is the number of pieces of length n, and the last index is the sequence length.
    """
    remaining = histogram.astype(np.int64)
    plan = _round_repeats(*fit_repeats(remaining), remaining)
    return plan + _pack_residuals(remaining)


def fit_repeats(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns of up to three lengths that fill a sequence, and their least-squares repeats.

    Each pattern is a row of three lengths in descending order, with 0 for an unused slot. Errors
    are measured in tokens, since a long leftover piece costs more than a short one.

    Only a few of the possible patterns are needed, so this uses column generation. Each pass
    enumerates the candidates, adds the one with the steepest error reduction for each longest
    length, and fits only the patterns selected so far.
    """
    weights = (np.arange(len(histogram)) / len(histogram)) ** 2
    patterns = np.empty((0, 3), np.int64)
    repeats = np.empty(0)
    for _ in range(_PRICING_PASSES):
        gains = weights * (
            histogram - _count_pieces_used(patterns, repeats, len(histogram))
        )
        candidates = np.concatenate(
            [patterns, _find_highest_gain_patterns(gains, histogram > 0)]
        )
        patterns, first_indices = np.unique(candidates, axis=0, return_index=True)
        initial_repeats = np.pad(repeats, (0, len(candidates) - len(repeats)))[
            first_indices
        ]
        repeats = _non_negative_least_squares(
            patterns, initial_repeats, histogram, weights
        )
        patterns = patterns[repeats > 0]
        repeats = repeats[repeats > 0]
    return patterns, repeats


def _count_pieces_used(
    patterns: np.ndarray, repeats: np.ndarray, num_bins: int
) -> np.ndarray:
    return np.bincount(patterns.ravel(), np.repeat(repeats, 3), num_bins)


def _find_highest_gain_patterns(
    gains: np.ndarray, has_pieces: np.ndarray
) -> np.ndarray:
    gains = np.where(has_pieces, gains, -np.inf)
    gains[0] = 0
    best_patterns = []
    for longest in np.flatnonzero(has_pieces):
        capacity = len(gains) - 1 - longest
        second_lengths = np.arange((capacity + 1) // 2, min(capacity, longest) + 1)
        pattern_gains = (
            gains[longest] + gains[second_lengths] + gains[capacity - second_lengths]
        )
        if pattern_gains.max(initial=0) > 0:
            second_length = second_lengths[pattern_gains.argmax()]
            best_patterns.append((longest, second_length, capacity - second_length))
    return np.array(best_patterns, np.int64).reshape(-1, 3)


def _non_negative_least_squares(
    patterns: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Solve by accelerated projected gradient descent. Hessian row sums give safe step sizes."""
    weighted_usage = weights * _count_pieces_used(
        patterns, np.ones(len(patterns)), len(histogram)
    )
    step_sizes = 1 / weighted_usage[patterns].sum(axis=1)
    previous = repeats
    for step in range(_STEPS_PER_PASS):
        lookahead = repeats + step / (step + 3) * (repeats - previous)
        gains = weights * (
            histogram - _count_pieces_used(patterns, lookahead, len(histogram))
        )
        previous = repeats
        repeats = np.maximum(lookahead + step_sizes * gains[patterns].sum(axis=1), 0)
    return repeats


def _round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, remaining: np.ndarray
) -> Counter[Pattern]:
    """Round the repeats, largest first, capped by `remaining`, which is decremented in place."""
    plan = Counter()
    for index in np.argsort(-repeats, kind="stable"):
        pattern = tuple(length for length in patterns[index].tolist() if length)
        if num_repeats := _consume_pieces(pattern, round(repeats[index]), remaining):
            plan[pattern] = num_repeats
    return plan


def _consume_pieces(pattern: Pattern, max_repeats: int, remaining: np.ndarray) -> int:
    length_counts = Counter(pattern)
    num_repeats = min(
        max_repeats,
        *(int(remaining[length]) // count for length, count in length_counts.items()),
    )
    for length, count in length_counts.items():
        remaining[length] -= num_repeats * count
    return num_repeats


def _pack_residuals(remaining: np.ndarray) -> Counter[Pattern]:
    """Pack leftovers greedily: start each sequence with the longest piece, then add the best fit."""
    plan = Counter()
    for longest in range(len(remaining) - 1, 0, -1):
        while remaining[longest]:
            remaining[longest] -= 1
            pattern = (
                longest,
                *_find_best_fit(len(remaining) - 1 - longest, remaining),
            )
            remaining[longest] += 1
            plan[pattern] += _consume_pieces(
                pattern, int(remaining[longest]), remaining
            )
    return plan


def _find_best_fit(capacity: int, remaining: np.ndarray) -> Pattern:
    """Return the piece lengths with the largest sum that fits in `capacity`.

    Ties are broken by maximizing the length of the shortest piece.
    """
    # Subset-sum DP: bit n of `subset_sums[i]` is set if a subset of the first i candidates sums to n.
    candidates = []
    subset_sums = [1]
    capacity_mask = (2 << capacity) - 1
    for length in np.flatnonzero(remaining[: capacity + 1])[::-1].tolist():
        for _ in range(min(remaining[length], capacity // length)):
            candidates.append(length)
            subset_sums.append(
                (subset_sums[-1] | subset_sums[-1] << length) & capacity_mask
            )
        if subset_sums[-1] >> capacity:
            break
    total = subset_sums.pop().bit_length() - 1
    selected = []
    for length, previous_sums in zip(reversed(candidates), reversed(subset_sums)):
        if not previous_sums >> total & 1:
            selected.append(length)
            total -= length
    return tuple(reversed(selected))
