"""Bin packing on a histogram of lengths: dominance reduction, then best-fit decreasing.

Items of equal length are interchangeable, and so are bins with equal contents. Both steps therefore
process whole groups at once, so runtime and output size depend on the capacity, not on the number
of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinGroup(NamedTuple):
    """A group of ``count`` identical bins whose contents are ordered ``(length, repeats)`` pairs."""

    count: int
    contents: tuple[tuple[int, int], ...]


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Pack ``histogram[length]`` items of each length from 1 to ``capacity``."""
    fixed_bins, remaining = reduce_dominated(histogram, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)


def reduce_dominated(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinGroup], dict[int, int]]:
    """Return bins of up to three items that belong to an optimal packing, and the remaining items.

    Implements the reduction of Martello and Toth (1990). A bin dominates another that shares an
    item if the other's remaining items can be partitioned so that each subset is no longer than a
    distinct item of its own. A bin that dominates all alternatives stays dominant as items are
    removed, so it is repeated as many times as the item counts allow.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    fixed_bins = []
    remaining[list(histogram)] = list(histogram.values())
    for length in sorted(histogram, reverse=True):
        while remaining[length]:
            candidates = remaining[: capacity - length + 1].copy()
            candidates[length : length + 1] -= 1
            if (completion := _find_dominant_completion(candidates)) is None:
                break
            contents = Counter([length, *completion])
            count = int(
                min(remaining[size] // repeats for size, repeats in contents.items())
            )
            remaining[list(contents)] -= count * np.array(list(contents.values()))
            fixed_bins.append(BinGroup(count, tuple(contents.items())))
    return fixed_bins, {
        int(length): int(remaining[length]) for length in np.flatnonzero(remaining)
    }


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Assign each item, longest first, to the fullest bin it fits in, or else to a new bin."""
    by_free_space: list[tuple[int, BinGroup]] = []
    for length, num_items in sorted(histogram.items(), reverse=True):
        while num_items:
            index = bisect_left(by_free_space, (length,))
            free_space, group = (
                by_free_space.pop(index)
                if index < len(by_free_space)
                else (capacity, BinGroup(num_items, ()))
            )
            # Once a bin receives an item, it remains the best fit until no more of that length fit.
            repeats = min(free_space // length, num_items)
            num_filled = min(group.count, num_items // repeats)
            updated_group = BinGroup(num_filled, (*group.contents, (length, repeats)))
            insort(by_free_space, (free_space - repeats * length, updated_group))
            if group.contents and num_filled < group.count:
                insort(
                    by_free_space,
                    (free_space, BinGroup(group.count - num_filled, group.contents)),
                )
            num_items -= num_filled * repeats
    return [group for _, group in by_free_space]


def _find_dominant_completion(counts: np.ndarray) -> list[int] | None:
    """Find a dominant completion of up to two items for free space ``len(counts) - 1``, if any."""
    free_space = len(counts) - 1
    lengths = np.flatnonzero(counts)
    items = np.repeat(lengths, np.minimum(counts[lengths], 3))
    if not len(items):
        return []
    longest = int(items[-1])
    if longest == free_space or len(items) < 2 or items[:2].sum() > free_space:
        return [longest]
    if len(items) > 2 and items[:3].sum() <= free_space:
        return None

    # At most two items fit. Pair each item with the longest preceding item that fits with it.
    pair_indices = (
        np.minimum(
            np.searchsorted(items, free_space - items, "right"), np.arange(len(items))
        )
        - 1
    )
    if (items + items[pair_indices])[pair_indices >= 0].max() <= longest:
        return [longest]
    if pair_indices[-1] >= 0:
        second = int(items[pair_indices[-1]])
        longer = items[items > second]
        if len(longer) < 2 or longer[:2].sum() > free_space:
            return [longest, second]
    return None
