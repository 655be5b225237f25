"""Test the inverted index of hub classes against a brute-force scan of all mask-class pairs."""

import numpy as np
import pytest

from tallymark.operators.graph import hub_index
from tallymark.operators.graph.hub_index import HubIndex


def make_skewed_masks(rng, count, hubs_per_mask):
    """Generate distinct two-word bitmasks in which a few hubs are far more common than the rest."""
    weights = 1 / np.arange(3, 123)
    bits = rng.random((count, 120)) < hubs_per_mask * weights / weights.sum()
    masks = np.unique((bits.reshape(count, 2, 60) << np.arange(60)).sum(axis=2), axis=0)
    return masks[masks.any(axis=1)]


def search(class_count, mask_count, hubs_per_mask):
    """Verify the lookup for every mask and return comparisons as a fraction of all pairs."""
    rng = np.random.default_rng(class_count)
    classes, masks = (
        make_skewed_masks(rng, count, hubs_per_mask)
        for count in (class_count, mask_count)
    )
    scores = np.arange(121)[:, None] + np.array([0, 0.5, 1.5])
    ranks = np.unique(-scores, return_inverse=True)[1].reshape(scores.shape)
    levels = rng.integers(3, size=len(classes))
    tiebreakers = rng.permutation(len(classes))
    index = HubIndex(classes, ranks, levels, tiebreakers, len(classes))
    for mask in masks:
        overlap_counts = np.bitwise_count(classes & mask).sum(axis=1, dtype=int)
        order = np.argsort(ranks[overlap_counts, levels] * len(classes) + tiebreakers)
        expected = order[overlap_counts[order] > 0][:8]
        assert np.array_equal(index.best(mask, 8), (expected, overlap_counts[expected]))
    return index.comparisons / len(classes) / len(masks)


@pytest.mark.parametrize("hubs_each", [1, 4, 30])
def test_top_classes_match_brute_force(monkeypatch, hubs_each):
    monkeypatch.setattr(hub_index, "_SHORT_LIST", 4)
    assert search(2000, 100, hubs_each) <= 2.1


def test_comparisons_scale_sublinearly_with_mask_class_pairs():
    assert search(64_000, 80, 4) < search(4_000, 40, 4) / 4
