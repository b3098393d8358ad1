"""Unit tests for the NumPy kernels, including batch boundary cases."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from furrow.kernels.avro import decode_bodies, encode_records
from furrow.kernels.numeric import fit_huber_line, find_nearest_in_cell, smooth_batches

LAYOUT = {"name": "bytes", "count": "long"}


@pytest.mark.parametrize(
    "rows", [slice(0, 3), slice(1, 2), slice(2, 2)], ids=["whole", "part", "empty"]
)
def test_avro_round_trip_on_sliced_arrays(rows):
    fields = pa.StructArray.from_arrays(
        [[b"first", b"", b"last"], [-1, 0, 2**40]], names=list(LAYOUT)
    )
    bodies = encode_records(b"", fields, LAYOUT)[rows]
    assert encode_records(b"", fields[rows], LAYOUT) == bodies
    assert (
        decode_bodies(pa.array([7, 7, 7])[rows], bodies, {7: LAYOUT}, list(LAYOUT))
        == fields[rows]
    )


@pytest.mark.parametrize("batch_size", [1, 2, 4, 7])
def test_smoothing_is_independent_of_batch_boundaries(batch_size):
    series = [[8.0, 0.0, 4.0, 16.0], [100.0, 0.0, 2.0]]
    pdf = pd.DataFrame(
        [
            (value, index == 0)
            for values in series
            for index, value in enumerate(values)
        ],
        columns=["x", "_restarts"],
    )
    batches = (
        pdf[start : start + batch_size] for start in range(0, len(pdf), batch_size)
    )
    expected = [
        mean
        for values in series
        for mean in accumulate(values, lambda acc, x: acc + (x - acc) / 4)
    ]
    assert list(pd.concat(smooth_batches(batches, ["x"], weight=0.25)).x) == expected


def test_huber_fit_is_robust_to_outlier():
    x = np.linspace(0, 7, 169)
    y = 2 + 0.5 * x
    assert fit_huber_line(x, y) == pytest.approx((2, 0.5))
    y[-1] += 1000
    assert fit_huber_line(x, y) == pytest.approx((2, 0.5), abs=0.02)


@pytest.mark.parametrize("days_off", [-9000, 7000, 26_000])
def test_huber_fit_converges_with_conflicting_high_leverage_points(days_off):
    x = np.append(np.arange(168), 24 * days_off + np.arange(2)) / 24
    y = np.append(np.zeros(168), [9.0, -3.0])
    perturbations = (
        np.random.default_rng(0).normal(size=(2000, 2))
        * np.logspace(-7, -1, 2000)[:, None]
    )
    coefficients = np.vstack([[0, 0], perturbations]) + fit_huber_line(x, y)
    residuals = abs(y - coefficients[:, :1] - coefficients[:, 1:] * x)
    losses = np.where(residuals <= 1, residuals**2 / 2, residuals - 0.5).sum(axis=1)
    assert losses[0] <= losses.min() * 1.000001


def test_nearest_neighbour_search_excludes_self_and_handles_empty_cell():
    points = pd.DataFrame(
        {"id": ["a", "b"], "vector": [np.zeros(2), np.array([3.0, 4.0])]}
    )
    assert find_nearest_in_cell(points, points, count=5).to_numpy().tolist() == [
        ["a", "b", 5.0],
        ["b", "a", 5.0],
    ]
    assert find_nearest_in_cell(points, points[:0], count=5).empty
