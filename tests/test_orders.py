"""The order search against a dense Gaussian likelihood and random search."""

import datetime as dt

import numpy as np
import pytest

from farebox.operators.orders import choose_orders, coefficients, deviance, order_aics


def dense_deviance(w, ar, ma):
    """-2 ln L from the full covariance matrix, whose entries come from the long moving-average form."""
    psi = np.zeros(6000)
    for j in range(len(psi)):
        psi[j] = ((1.0, *ma)[j] if j <= len(ma) else 0.0) + sum(a * psi[j - 1 - k] for k, a in enumerate(ar) if j - 1 - k >= 0)
    n = len(w)
    lags = np.array([psi[: len(psi) - h] @ psi[h:] for h in range(n)])
    covariance = lags[np.abs(np.subtract.outer(range(n), range(n)))]
    return n * np.log(2 * np.pi * (w @ np.linalg.solve(covariance, w)) / n) + n + np.linalg.slogdet(covariance)[1]


def test_likelihood_is_exact():
    rng = np.random.default_rng(1)
    for _ in range(8):
        w = rng.normal(size=45)
        ar, ma = (coefficients(rng.uniform(-0.7, 0.7, size=(1, 2))) for _ in range(2))
        assert deviance(w, ar, ma)[0] == pytest.approx(dense_deviance(w, [a[0] for a in ar], [m[0] for m in ma]), abs=1e-6)


def test_no_random_start_ends_lower():
    rng = np.random.default_rng(2)
    noise = rng.normal(size=200)
    for w in (np.diff(noise), np.convolve(noise, [1, 0.6, 0.3]), noise + 0.8 * np.roll(noise, 1)):
        aics = order_aics(w)
        for p, q in ((1, 1), (2, 1), (1, 2), (2, 2)):

            def at(x):
                a, b = coefficients(x[:, p:])
                return deviance(w, coefficients(x[:, :p]), (-a, -b))

            place = rng.uniform(-1, 1, size=(4000, p + q))
            place = place[np.argsort(at(place))[:30]]
            best, spread = at(place), 0.2
            for _ in range(40):
                tried = np.clip(place[:, None] + rng.normal(size=(len(place), 30, p + q)) * spread, -1, 1)
                values = at(tried.reshape(-1, p + q)).reshape(len(place), -1)
                k = values.argmin(axis=1)
                lower = values[range(len(place)), k] < best
                place[lower], best[lower] = tried[lower, k[lower]], values[lower, k[lower]]
                spread *= 0.88
            assert aics[p, q] <= best.min() + 2 * (p + q + 1) + 0.1


def test_status(spark):
    day = dt.date(2023, 1, 1)
    rows = [("short", day + dt.timedelta(i), i) for i in range(39)] + [("flat", day + dt.timedelta(i), 5) for i in range(50)]
    rows += [("ok", day + dt.timedelta(i), i * i % 17) for i in range(0, 60, 2)]
    found = {r["route"]: r for r in choose_orders(spark.createDataFrame(rows, "route string, service_date date, passengers bigint")).collect()}
    assert {k: (r["status"], r["n_days"], r["aic"] is None) for k, r in found.items()} == {
        "short": ("too_short", 39, True), "flat": ("constant", 50, True), "ok": ("ok", 59, False),
    }
    assert found["ok"]["aic"] <= found["ok"]["aic_default"]
