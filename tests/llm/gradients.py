"""Finite-difference check for analytic gradients."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pytest

from nearsky.llm.kernels.optimiser import Weights

FINITE_DIFFERENCE_STEP = 1e-6


def assert_gradients(
    loss_fn: Callable[[], float], weights: Weights, gradients: Weights
) -> None:
    """Assert that ``gradients`` match the central differences of ``loss_fn`` for every element of ``weights``."""
    assert weights.keys() == gradients.keys()
    for name, array in weights.items():
        for index in np.ndindex(array.shape):
            array[index] += FINITE_DIFFERENCE_STEP
            loss_plus = loss_fn()
            array[index] -= 2 * FINITE_DIFFERENCE_STEP
            loss_minus = loss_fn()
            array[index] += FINITE_DIFFERENCE_STEP
            assert gradients[name][index] == pytest.approx(
                (loss_plus - loss_minus) / (2 * FINITE_DIFFERENCE_STEP), abs=1e-6
            ), name
