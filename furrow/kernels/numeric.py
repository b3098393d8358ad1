"""Exponential smoothing, robust regression and nearest-neighbour search on bounded chunks of data."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd

_MAX_REWEIGHTINGS = 10_000
_MAX_IRLS_ITERATIONS = 1_000
_BISECTION_ITERATIONS = 64
_QUERIES_PER_BLOCK = 128


def smooth_batches(
    batches: Iterable[pd.DataFrame], columns: Sequence[str], weight: float
) -> Iterator[pd.DataFrame]:
    """Apply exponential smoothing to `columns` across ordered batches, resetting wherever `_restarts` is set."""
    last_smoothed = None
    for batch in batches:
        values = batch[list(columns)].copy()
        if not batch["_restarts"].iloc[0]:
            values.iloc[0] = last_smoothed + weight * (values.iloc[0] - last_smoothed)
        smoothed = (
            values.groupby(batch["_restarts"].cumsum().to_numpy())
            .ewm(alpha=weight, adjust=False)
            .mean()
        )
        last_smoothed = smoothed.iloc[-1]
        yield batch.assign(**{name: smoothed[name].to_numpy() for name in columns})


def _bisect_root(
    decreasing_fn: Callable[[float], float], low: float, high: float
) -> float:
    for _ in range(_BISECTION_ITERATIONS):
        mid = (low + high) / 2
        low, high = (mid, high) if decreasing_fn(mid) > 0 else (low, mid)
    return mid


def _compute_residuals_by_bisection(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the Huber fit's residuals. The loss is convex, so its derivatives in intercept and slope are monotonic."""
    x = x - np.median(x)

    def get_residuals(slope: float) -> np.ndarray:
        offsets = y - slope * x
        return offsets - _bisect_root(
            lambda intercept: (offsets - intercept).clip(-1, 1).sum(),
            offsets.min(),
            offsets.max(),
        )

    max_slope = np.ptp(y) / np.diff(np.unique(x)).min(initial=np.inf)
    return get_residuals(
        _bisect_root(
            lambda slope: x @ get_residuals(slope).clip(-1, 1), -max_slope, max_slope
        )
    )


def fit_huber_line(
    x: np.ndarray, y: np.ndarray, tolerance: float = 1e-6
) -> tuple[float, float]:
    """Return the intercept and slope minimizing Huber loss (delta=1), by iteratively reweighted least squares (IRLS).

    Each iteration's weighted residuals give a lower bound on the optimal loss, so the loop stops only
    when the relative duality gap is within `tolerance`. IRLS converges slowly with opposing outliers,
    such as after a clock jump, so a slow fit falls back to bisection.
    """
    weights = np.ones_like(y)
    for iteration in range(_MAX_REWEIGHTINGS):
        mean_x = weights @ x / weights.sum()
        mean_y = weights @ y / weights.sum()
        sum_squares_x = weights @ (x - mean_x) ** 2
        slope = (
            weights @ ((x - mean_x) * (y - mean_y)) / sum_squares_x
            if sum_squares_x
            else 0.0
        )
        residuals = y - mean_y - slope * (x - mean_x)
        clipped_residuals = residuals.clip(-1, 1)
        loss = clipped_residuals @ (residuals - clipped_residuals / 2)
        dual = weights * residuals
        dual /= max(1.0, np.abs(dual).max())
        lower_bound = dual @ (residuals - dual / 2)
        if loss - lower_bound <= tolerance * lower_bound + 1e-9:
            return mean_y - slope * mean_x, slope
        if iteration == _MAX_IRLS_ITERATIONS:
            residuals = _compute_residuals_by_bisection(x, y)
        weights = 1 / np.maximum(np.abs(residuals), 1)
    raise ArithmeticError(f"the line did not converge in {_MAX_REWEIGHTINGS} steps")


def find_nearest_in_cell(
    queries: pd.DataFrame, candidates: pd.DataFrame, count: int
) -> pd.DataFrame:
    """Find the `count` nearest candidates per query, excluding self-matches. Both inputs need `id` and `vector`."""
    if queries.empty or candidates.empty:
        return pd.DataFrame()
    candidate_ids = pd.Index(candidates["id"])
    candidate_coords = np.stack(candidates["vector"].tolist(), axis=1)
    k = min(count, len(candidates))
    results = []
    for start in range(0, len(queries), _QUERIES_PER_BLOCK):
        block = queries.iloc[start : start + _QUERIES_PER_BLOCK]
        coord_pairs = zip(np.stack(block["vector"].tolist(), axis=1), candidate_coords)
        distances = np.sqrt(
            sum(
                np.subtract.outer(query, candidate) ** 2
                for query, candidate in coord_pairs
            )
        )
        self_indices = candidate_ids.get_indexer(block["id"])
        distances[self_indices >= 0, self_indices[self_indices >= 0]] = np.inf
        nearest_indices = distances.argpartition(k - 1, axis=1)[:, :k]
        pairs = {
            "id": block["id"].to_numpy().repeat(k),
            "neighbour_id": candidate_ids[nearest_indices.ravel()],
            "distance": np.take_along_axis(distances, nearest_indices, axis=1).ravel(),
        }
        results.append(pd.DataFrame(pairs)[pairs["distance"] < np.inf])
    return pd.concat(results)
