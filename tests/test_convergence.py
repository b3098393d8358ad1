"""Model fitting raises at the iteration limit instead of returning an unconverged model."""

from __future__ import annotations

import numpy as np
import pytest

from furrow.kernels import numeric
from furrow.models import climate, sensor_classifiers
from tests.support.expected import PLANS


@pytest.mark.parametrize(
    ("name", "module", "limit"),
    [
        ("sensor_climate_clusters", climate, "_MAX_PASSES"),
        ("alert_early_warning", sensor_classifiers, "_MAX_STEPS"),
    ],
)
def test_model_fit_raises_if_not_converged(
    spark, typical, monkeypatch, name, module, limit
):
    monkeypatch.setattr(module, limit, 1)
    with pytest.raises(ArithmeticError, match="did not converge"):
        PLANS[name](spark, typical)


def test_huber_fit_raises_if_not_converged(monkeypatch):
    monkeypatch.setattr(numeric, "_MAX_REWEIGHTINGS", 1)
    with pytest.raises(ArithmeticError, match="did not converge"):
        numeric.fit_huber_line(np.arange(5.0), np.array([0.0, 1.0, 90.0, 3.0, 4.0]))
