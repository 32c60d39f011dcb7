"""BK-trees over 64-bit fingerprints, stored in flat arrays and traversed breadth-first."""

from collections.abc import Iterator

import numpy as np

from starsift.llm.texts import index_ranges, counts_to_offsets

ROOT = -1

# Each node has one child slot per Hamming distance from 0 to 64.
_SLOTS_PER_NODE = 65
_PROBE_BATCH_SIZE = 256


def build_trees(buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Build one BK-tree per distinct value in ``buckets``, which must be sorted.

    Returns each fingerprint's slot, which encodes its parent index and its Hamming distance to
    that parent, or ``ROOT`` for root nodes.
    """
    slots = np.full(len(buckets), ROOT, np.int32)
    parents = np.searchsorted(buckets, buckets)
    pending = np.flatnonzero(parents != np.arange(len(buckets)))
    parents = parents[pending]
    while len(pending):
        target_slots = parents * _SLOTS_PER_NODE + _hamming_distances(
            fingerprints[pending], fingerprints[parents]
        )
        unique_slots, first_indices, inverse = np.unique(
            target_slots, return_index=True, return_inverse=True
        )
        slots[pending[first_indices]] = unique_slots
        parents = pending[first_indices][inverse]
        pending, parents = pending[pending != parents], parents[pending != parents]
    return slots


class BKForest:
    """Search index over the BK-trees produced by ``build_trees``."""

    def __init__(
        self, buckets: np.ndarray, fingerprints: np.ndarray, slots: np.ndarray
    ):
        self._buckets = buckets
        self._fingerprints = fingerprints
        child_nodes = np.flatnonzero(slots != ROOT)
        self._children = child_nodes[np.argsort(slots[child_nodes])]
        self._before_slot = counts_to_offsets(
            np.bincount(slots[child_nodes], minlength=len(slots) * _SLOTS_PER_NODE)
        )

    def search(
        self, buckets: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield probe and node indices of all same-bucket pairs within Hamming distance ``radius``.

        Every probe's bucket must have a tree. For a probe at distance d from a node, the triangle
        inequality allows pruning all edges outside [d - radius, d + radius].
        """
        roots = np.searchsorted(self._buckets, buckets)
        for start in range(0, len(roots), _PROBE_BATCH_SIZE):
            nodes = roots[start : start + _PROBE_BATCH_SIZE]
            probes = start + np.arange(len(nodes))
            while len(nodes):
                distances = _hamming_distances(
                    fingerprints[probes], self._fingerprints[nodes]
                )
                yield probes[distances <= radius], nodes[distances <= radius]
                low, high = (
                    self._before_slot[
                        nodes * _SLOTS_PER_NODE
                        + (distances + delta).clip(0, _SLOTS_PER_NODE)
                    ]
                    for delta in (-radius, radius + 1)
                )
                probes = np.repeat(probes, high - low)
                nodes = self._children[index_ranges(low, high - low)]


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
