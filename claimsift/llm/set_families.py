"""Sets delta-encoded against a leader set, with overlaps derived from the leaders' overlap.

With ``a = p + da`` and ``b = q + db`` as 0/1 vectors, ``a.b = p.q + da.q + p.db + da.db``. The
large term ``p.q`` is computed once per pair of families; the others involve only the deltas.
"""

from fractions import Fraction
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from claimsift.llm.arrays import (
    find_sorted_indices,
    lengths_to_run_ids,
    sorted_distinct,
)

_SHINGLES_PER_PRODUCT = 4096


class SetFamily(NamedTuple):
    """A leader's sorted shingles and its delta-encoded ``members``. Delta ``i`` adds (sign 1) or
    removes (sign -1) shingle ``changed[i]`` in the member at index ``owners[i]``."""

    leader: np.ndarray
    members: np.ndarray
    owners: np.ndarray
    changed: np.ndarray
    signs: np.ndarray

    @classmethod
    def of(cls, leader: pa.ListScalar, members: pa.ListScalar) -> Self:
        """Build a family from a shingle array and an array of (``row``, ``changes``) structs."""
        shingles = leader.values.to_numpy()
        row_ids, deltas = members.values.flatten()
        changed = deltas.flatten().to_numpy()
        signs = np.where(find_sorted_indices(shingles, changed) < 0, 1, -1)
        member_indices = lengths_to_run_ids(deltas.value_lengths().to_numpy())
        return cls(shingles, row_ids.to_numpy(), member_indices, changed, signs)

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each member."""
        return len(self.leader) + self._per_member(self.signs)

    def overlaps(self, other: Self) -> np.ndarray:
        """Return the intersection size of each member with each member of ``other``."""
        leader_overlap = np.count_nonzero(
            find_sorted_indices(self.leader, other.leader) >= 0
        )
        overlaps = (
            leader_overlap + self._gain_with(other)[:, None] + other._gain_with(self)
        )
        distinct_changed = sorted_distinct(self.changed)
        common_changed = distinct_changed[
            find_sorted_indices(sorted_distinct(other.changed), distinct_changed) >= 0
        ]
        for start in range(0, len(common_changed), _SHINGLES_PER_PRODUCT):
            shingles = common_changed[start : start + _SHINGLES_PER_PRODUCT]
            overlaps += (
                self._changes_to(shingles) @ other._changes_to(shingles).T
            ).astype(np.int64)
        return overlaps

    def _gain_with(self, other: Self) -> np.ndarray:
        return self._per_member(
            self.signs * (find_sorted_indices(other.leader, self.changed) >= 0)
        )

    def _per_member(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, values, len(self.members)).astype(np.int64)

    def _changes_to(self, shingles: np.ndarray) -> np.ndarray:
        indices = find_sorted_indices(shingles, self.changed)
        is_match = indices >= 0
        matrix = np.zeros((len(self.members), len(shingles)), np.float32)
        matrix[self.owners[is_match], indices[is_match]] = self.signs[is_match]
        return matrix


def find_similar_members(
    left: SetFamily, right: SetFamily, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the member pairs with Jaccard similarity >= ``threshold``, and their similarities."""
    overlaps = left.overlaps(right)
    unions = left.sizes[:, None] + right.sizes - overlaps
    matches = np.nonzero(meets_threshold(overlaps, unions, threshold))
    return (
        left.members[matches[0]],
        right.members[matches[1]],
        overlaps[matches] / unions[matches],
    )


def meets_threshold(
    overlaps: np.ndarray, unions: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check ``overlaps / unions >= threshold`` elementwise, using exact integer arithmetic."""
    return overlaps * threshold.denominator >= unions * threshold.numerator
