"""Bundle adjacent features into one feature whose bins are the Cartesian product of theirs.

The per-row cost of aggregating or looking up by bin barely depends on the number of bins, as long
as they fit in the CPU cache. A bundle of low-cardinality features therefore costs no more than a
single feature.
"""

from collections.abc import Sequence
from math import prod
from typing import NamedTuple

import numpy as np


class FeatureBundle(NamedTuple):
    """Consecutive features starting at index ``first``, with their bin counts in ``widths``."""

    first: int
    widths: list[int]

    @property
    def size(self) -> int:
        """The number of bin combinations."""
        return prod(self.widths)

    def combine(self, feature_bins: Sequence[np.ndarray]) -> np.ndarray:
        """Return each row's combined bin index, with the bundle's last feature varying fastest.

        ``feature_bins`` holds the bin indices of all features, not just those in this bundle.
        """
        combined = feature_bins[self.first].astype(np.min_scalar_type(self.size))
        for feature, width in enumerate(self.widths[1:], start=self.first + 1):
            combined *= width
            combined += feature_bins[feature].astype(combined.dtype, copy=False)
        return combined


def bundle_features(widths: Sequence[int], max_size: int) -> list[FeatureBundle]:
    """Greedily merge consecutive features while a bundle has at most ``max_size`` combinations."""
    bundles: list[FeatureBundle] = []
    for feature, width in enumerate(widths):
        if bundles and bundles[-1].size * width <= max_size:
            bundles[-1].widths.append(width)
        else:
            bundles.append(FeatureBundle(feature, [width]))
    return bundles
