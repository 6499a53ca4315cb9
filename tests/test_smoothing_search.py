"""The weight search finds the optimum of the grid."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from salescast.operators.smoothing import GRID_STEPS, _sse_estimated, _sse_first, refine_weight, search_weight

FULL = np.arange(GRID_STEPS + 1) / GRID_STEPS


@settings(max_examples=60, deadline=None)
@given(st.lists(st.floats(min_value=-1e4, max_value=1e4, allow_nan=False), min_size=1, max_size=40))
def test_first_level_matches_full_grid(values):
    y = np.array(values)
    alpha, sse, _ = search_weight(y)
    best = _sse_first(y, FULL).min()
    assert sse <= best * (1 + 1e-9) + 1e-9
    assert abs(alpha * GRID_STEPS - round(alpha * GRID_STEPS)) < 1e-6


@settings(max_examples=40, deadline=None)
@given(st.lists(st.floats(min_value=0, max_value=1e3, allow_nan=False), min_size=2, max_size=40))
def test_estimated_level_matches_full_grid(values):
    y = np.array(values)
    alpha, sse, level0 = search_weight(y, estimated=True)
    full, _ = _sse_estimated(y, FULL)
    assert sse <= full.min() * (1 + 1e-9) + 1e-9
    # the returned level reproduces the returned error
    level, total = level0, 0.0
    for v in y:
        total += (v - level) ** 2
        level += alpha * (v - level)
    assert abs(total - sse) <= 1e-6 * max(1.0, sse)


def test_one_value_and_constant_series():
    assert search_weight(np.array([5.0]))[:2] == (0.0, 0.0)
    assert search_weight(np.array([3.0, 3.0, 3.0]))[:2] == (0.0, 0.0)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=0, max_value=1e3, allow_nan=False), min_size=3, max_size=30))
def test_continuous_refinement_never_worse(values):
    y = np.array(values)
    alpha, sse, _ = search_weight(y, estimated=True)
    a2, sse2, level2 = refine_weight(y, alpha, estimated=True)
    assert 0.0 <= a2 <= 1.0 and abs(a2 - alpha) <= 1e-4 + 1e-12
    assert sse2 <= sse * (1 + 1e-12) + 1e-12
