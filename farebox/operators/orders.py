"""Choosing the order of each route's ARIMA(p,1,q) model by exact likelihood.

The daily changes follow a stationary ARMA(p,q) without mean, p and q at most
2. Its exact Gaussian likelihood comes from the Kalman filter of the model in
state-space form (Harvey, *Forecasting, Structural Time Series Models and the
Kalman Filter*, chapter 3), started from the stationary state covariance, for
which orders this small have a closed form. The filter steps through the days
once for all candidate parameters together.

Candidates are partial autocorrelations, any of which between -1 and 1 give a
stationary model, for the moving-average part alike. A grid over them finds
the basins, ever finer steps around the best ones, as well as around the smaller
models' results, find the lowest, and Newton steps end at its minimum.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from itertools import product

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors import nothing of this library: the fit is shipped by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORDERS = tuple(product(range(3), repeat=2))
DEFAULT_ORDER = (1, 1)
# Least modulus of the roots of both polynomials.
LEAST_ROOT = 1.0001
MIN_DAYS = 40
# Grid points from -1 to 1 on the angle scale, which is finer near the unit circle, by number of parameters.
GRID_POINTS = {1: 81, 2: 33, 3: 13, 4: 9}
STARTS = 10
FINEST_STEP = 1e-3
# Least gain in deviance that is worth another step of the same size.
LEAST_GAIN = 2e-3


def coefficients(angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """AR coefficients of order 2 or less from one or two angles each; partial autocorrelations are their sines.

    Roots of ``1 - a z - b z^2`` have modulus ``LEAST_ROOT`` or more.
    """
    partial = np.sin(np.clip(angles, -1, 1) * np.pi / 2)
    zero = np.zeros(len(partial))
    a = partial[:, 0] if partial.shape[1] else zero
    b = partial[:, 1] if partial.shape[1] > 1 else zero
    return a * (1 - b) / LEAST_ROOT, b / LEAST_ROOT**2


def deviance(w: np.ndarray, ar: tuple, ma: tuple) -> np.ndarray:
    """-2 ln L at the best variance for every candidate, with its constant ``n ln 2 pi``.

    The model is ``w[t] = ar1 w[t-1] + ar2 w[t-2] + e[t] + ma1 e[t-1] + ma2 e[t-2]``.
    """
    (f1, f2), (m1, m2) = ar, ma
    p13, p23, p33 = m2, m1 * m2, m2 * m2
    with np.errstate(all="ignore"):
        fixed = f1 * p13 + p23 + m1
        p11 = (1 + p33 + 2 * f2 * p13 + m1 * m1 + 2 * f1 * fixed / (1 - f2)) / (1 - f1 * f1 - f2 * f2 - 2 * f1 * f1 * f2 / (1 - f2))
        p12 = (f1 * f2 * p11 + fixed) / (1 - f2)
        p22 = f2 * f2 * p11 + p33 + 2 * f2 * p13 + m1 * m1
        a1, a2 = np.zeros_like(f1), np.zeros_like(f1)
        total, logs = np.zeros_like(f1), np.zeros_like(f1)
        for x in w:
            v = x - a1
            g = v / p11
            total += v * g
            logs += np.log(p11)
            a1, a2 = f1 * x + a2 + p12 * g, f2 * x + p13 * g
            p11, p12, p13, p22 = p22 - p12 * p12 / p11 + 1, p23 - p12 * p13 / p11 + m1, m2, p33 - p13 * p13 / p11 + m1 * m1
        n = len(w)
        out = n * np.log(2 * np.pi * total / n) + n + logs
    return np.where(np.isfinite(out), out, np.inf)


def descend(at: Callable[[np.ndarray], np.ndarray], place: np.ndarray, value: float) -> tuple[float, np.ndarray]:
    """Damped Newton steps from ``place``, which follow a narrow valley where steps of a fixed size give up."""
    size, h = len(place), 1e-3
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    unit = np.eye(size)
    around = np.concatenate([[np.zeros(size)], unit, -unit, *[[unit[i] + unit[j], -unit[i] - unit[j]] for i, j in pairs]]) * h
    for _ in range(20):
        centre = np.clip(place, -1 + 2 * h, 1 - 2 * h)
        near = at(centre + around)
        up, down = near[1 : size + 1], near[size + 1 : 2 * size + 1]
        slope, bend = (up - down) / (2 * h), np.zeros((size, size))
        for k, (i, j) in enumerate(pairs):
            both = near[2 * size + 1 + 2 * k : 2 * size + 3 + 2 * k].sum()
            if i == j:
                bend[i, i] = (up[i] + down[i] - 2 * near[0]) / h**2
            else:
                bend[i, j] = bend[j, i] = (both - up[i] - down[i] - up[j] - down[j] + 2 * near[0]) / (2 * h**2)
        if not (np.isfinite(bend).all() and np.isfinite(slope).all()):
            break
        bends, axes = np.linalg.eigh(bend)
        damped = np.abs(bends) + np.geomspace(1e-3, 1e5, 17)[:, None]
        tried = np.clip(centre - ((axes.T @ slope) / damped) @ axes.T, -1, 1)
        values = at(tried)
        k = int(values.argmin())
        gain = value - values[k]
        if gain > 0:
            place, value = tried[k], float(values[k])
        if gain < 1e-4:
            break
    return value, place


def fit_order(w: np.ndarray, p: int, q: int, starts: list[np.ndarray]) -> tuple[float, np.ndarray]:
    """The least deviance of ARMA(p,q) and the angles that reach it. ``starts`` are further angles to begin from."""

    def at(angles: np.ndarray) -> np.ndarray:
        a, b = coefficients(angles[:, p:])
        return deviance(w, coefficients(angles[:, :p]), (-a, -b))

    size = p + q
    if not size:
        return float(at(np.zeros((1, 0)))[0]), np.zeros(0)
    axis = np.linspace(-1, 1, GRID_POINTS[size])
    grid = np.stack(np.meshgrid(*[axis] * size), axis=-1).reshape(-1, size)
    found = at(grid)
    # Each basin gives one start: the best points that no neighbour on the grid beats.
    line = found.reshape([len(axis)] * size)
    lowest = line.copy()
    for k in range(size):
        for shift in (1, -1):
            moved = np.roll(line, shift, axis=k)
            edge = [slice(None)] * size
            edge[k] = 0 if shift == 1 else -1
            moved[tuple(edge)] = np.inf
            lowest = np.minimum(lowest, moved)
    basins = np.flatnonzero(found <= lowest.ravel())
    basins = basins[np.argsort(found[basins], kind="stable")[:STARTS]]
    now = np.concatenate([grid[basins], *[s[None] for s in starts]])
    best = at(now)
    steps = np.array(list(product((-1.0, 0.0, 1.0), repeat=size)))
    width = np.full(len(now), axis[1] - axis[0])
    while (going := np.flatnonzero(width > FINEST_STEP)).size:
        tried = np.clip(now[going, None] + width[going, None, None] * steps, -1, 1)
        values = at(tried.reshape(-1, size)).reshape(len(going), -1)
        least = values.argmin(axis=1)
        better = values[np.arange(len(going)), least] < best[going] - LEAST_GAIN
        now[going[better]] = tried[better, least[better]]
        best[going[better]] = values[better, least[better]]
        width[going[better]] *= 1.5
        width[going[~better]] /= 4
        # A start far above the best one, close to its end, is given up.
        width[(best > best.min() + 1) & (width < 0.05)] = 0
    i = int(best.argmin())
    return descend(at, now[i], float(best[i]))


def order_aics(w: np.ndarray) -> dict[tuple[int, int], float]:
    """The AIC of every order: deviance plus twice the number of coefficients and the variance."""
    fits: dict[tuple[int, int], tuple[float, np.ndarray]] = {}
    for p, q in ORDERS:
        starts = []
        for smaller in ((p - 1, q), (p, q - 1)):
            if smaller in fits:
                angles = fits[smaller][1]
                starts.append(np.concatenate([angles[: smaller[0]], np.zeros(p - smaller[0]), angles[smaller[0] :], np.zeros(q - smaller[1])]))
        fits[p, q] = fit_order(w, p, q, starts)
    return {order: fit[0] + 2 * (sum(order) + 1) for order, fit in fits.items()}


def choose_orders(series: DataFrame, key: str = "route", date: str = "service_date", value: str = "passengers") -> DataFrame:
    """The order of least AIC for every series of a daily table, beside the AIC of (1,1,1).

    Columns: the key, ``n_days`` from first to last day, ``p``, ``q``,
    ``aic``, ``aic_default`` and ``status``: ``too_short`` under 40 days,
    ``constant`` if all days are equal, both without the others, or ``ok``.
    Missing days count as 0. A group holds the days of one route.
    """

    def choose(days: pd.DataFrame) -> pd.DataFrame:
        day = days["_day"].to_numpy()
        y = np.zeros(int(day.max() - day.min()) + 1)
        y[day - day.min()] = days["_value"]
        row = {key: days[key].iloc[0], "n_days": len(y), "p": None, "q": None, "aic": None, "aic_default": None}
        row["status"] = "too_short" if len(y) < MIN_DAYS else "constant" if (y == y[0]).all() else "ok"
        if row["status"] == "ok":
            aics = order_aics(np.diff(y))
            p, q = min(aics, key=aics.get)
            row |= {"p": p, "q": q, "aic": aics[p, q], "aic_default": aics[DEFAULT_ORDER]}
        return pd.DataFrame([row])

    observed = series.filter(F.col(date).isNotNull()).select(
        key, F.unix_date(date).alias("_day"), F.coalesce(value, F.lit(0)).cast("double").alias("_value")
    )
    return observed.groupBy(key).applyInPandas(choose, f"{key} string, n_days int, p int, q int, aic double, aic_default double, status string")
