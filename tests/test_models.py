"""Price model: brute-force checks of the fit, descent, store and exports."""

import numpy as np
import pytest
from tickerlens.plans import prices


def _examples_by_symbol(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.symbol, []).append((r.label, r.features))
    return out


def _numpy_descent(x, y, step=0.01, max_iter=10_000_000, tol=0.001):
    w = np.zeros(x.shape[1])
    n = len(y)
    for t in range(1, max_iter + 1):
        grad = x.T @ (x @ w - y) / n
        new = w - step / np.sqrt(t) * grad
        if not np.isfinite(new).all():
            return None, t
        done = np.linalg.norm(new - w) < tol * max(1.0, np.linalg.norm(new))
        w = new
        if done:
            return w, t
    return w, max_iter


def test_training_export_round_trip(spark, odd):
    want = sorted(prices.training_table(spark, odd).collect())
    got = sorted(prices.read_training_export(spark, odd).collect())
    assert got == want
