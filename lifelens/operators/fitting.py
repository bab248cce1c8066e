"""Penalised maximum-likelihood fits of the BG/NBD and Gamma-Gamma models on Spark.

The customer table never leaves the executors.  Each optimiser iteration is
one Spark job over the materialised table: every task sums the
log-likelihood, its gradient and its Hessian over its partition with
vectorised NumPy (`mapInArrow`), and only one row of partial sums per
partition (15 numbers for BG/NBD, 6 for Gamma-Gamma) reaches the driver,
which runs a damped Newton (Levenberg-Marquardt) step over log-parameters.
A Catalyst aggregate of the same sums would be re-optimised for every
parameter value; the task-side sums keep an iteration to one short stage.

Gamma-function terms depend only on the parameters and the integer purchase
count x, so they are evaluated on the driver from the histogram of x.  That
histogram is small by construction: k distinct counts need at least
1 + 2 + … + k = k(k+1)/2 invoices, so it has at most √(2·invoices) rows.

For BG/NBD the customer table is first compressed to (x, tx, T, customers);
tx and T are whole days over seven, so the compressed table is bounded by
the calendar span rather than the customer count.
"""

from __future__ import annotations

import math
import sys
import warnings
from collections.abc import Generator
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifelens.functions.models import PurchaseParams, SpendParams
from lifelens.session import materialize, release

# The task functions of this module run in Python workers; ship them by value
# so that workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

START = 0.1
LOG_BOUNDS = (-30.0, 15.0)


class SummaryValidationError(ValueError):
    """The customer summary breaks a model's input requirements."""


class ConvergenceError(RuntimeError):
    """A fit ended before it reached a minimum, so its parameters mean nothing."""


# -- special functions on the driver -----------------------------------------


def digamma(x: np.ndarray) -> np.ndarray:
    x = np.array(x, dtype=float)
    out = np.zeros_like(x)
    while True:
        small = x < 6.0
        if not small.any():
            break
        out[small] -= 1.0 / x[small]
        x[small] += 1.0
    inv = 1.0 / x
    inv2 = inv * inv
    out += np.log(x) - 0.5 * inv - inv2 * (1 / 12 - inv2 * (1 / 120 - inv2 * (1 / 252 - inv2 * (1 / 240 - inv2 / 132))))
    return out


def trigamma(x: np.ndarray) -> np.ndarray:
    x = np.array(x, dtype=float)
    out = np.zeros_like(x)
    while True:
        small = x < 6.0
        if not small.any():
            break
        out[small] += 1.0 / (x[small] * x[small])
        x[small] += 1.0
    inv = 1.0 / x
    inv2 = inv * inv
    out += inv + 0.5 * inv2 + inv * inv2 * (1 / 6 - inv2 * (1 / 30 - inv2 * (1 / 42 - inv2 / 30)))
    return out


_lgamma = np.vectorize(math.lgamma, otypes=[float])


# -- optimiser ---------------------------------------------------------------


@dataclass
class FitResult:
    params: np.ndarray
    objective: float
    gradient_norm: float
    iterations: int
    converged: bool


# Damping strengths tried side by side in one evaluation job, relative to the current one.
DAMPING_TRIALS = (1e-2, 1.0, 1e2, 1e4)


def _newton(evaluate_many, theta0: np.ndarray, *, max_iter: int = 200) -> FitResult:
    """Minimise f over θ, where `evaluate_many(thetas)` returns (f, grad, hess) for each θ in one pass over the data."""
    steps = newton_steps(theta0, max_iter=max_iter)
    try:
        thetas = next(steps)
        while True:
            thetas = steps.send(evaluate_many(thetas))
    except StopIteration as end:
        return end.value


def newton_steps(
    theta0: np.ndarray, *, max_iter: int = 200, gtol: float = 1e-9, near: bool = False
) -> Generator[list[np.ndarray], list[tuple], FitResult]:
    """Damped Newton (Levenberg-Marquardt) steps of one minimisation.

    Yields the points to evaluate and takes (f, grad, hess) for each.  An
    iteration tries several damping strengths at once and keeps the best
    step, so that one Spark job is enough, for many minimisations together too.
    From a start `near` the minimum the plain Newton step nearly always holds:
    it is tried alone, and the others only if it fails.
    """
    lo, hi = LOG_BOUNDS
    theta = np.clip(np.array(theta0, dtype=float), lo, hi)
    ((f, g, h),) = yield [theta]
    lam = 1e-9 if near else 1e-3
    it = 0

    def free_gradient(theta, g):
        free = ~(((theta <= lo) & (g > 0)) | ((theta >= hi) & (g < 0)))
        return free, float(np.max(np.abs(g[free]), initial=0.0))

    for it in range(1, max_iter + 1):
        free, gn = free_gradient(theta, g)
        if gn < gtol:
            return FitResult(theta, f, gn, it, True)
        accepted = False
        for attempt in range(8):
            trials = []
            for factor in (1.0,) if near and attempt == 0 else DAMPING_TRIALS:
                step = np.zeros_like(theta)
                hf = h[np.ix_(free, free)] + lam * factor * np.eye(int(free.sum()))
                try:
                    step[free] = -np.linalg.solve(hf, g[free])
                except np.linalg.LinAlgError:
                    continue
                trials.append((lam * factor, np.clip(theta + step, lo, hi)))
            if trials:
                results = yield [t for _, t in trials]
                best = min(
                    (k for k in range(len(trials)) if np.isfinite(results[k][0])),
                    key=lambda k: results[k][0],
                    default=None,
                )
                if best is not None and results[best][0] <= f:
                    improvement = f - results[best][0]
                    theta = trials[best][1]
                    f, g, h = results[best]
                    lam = max(trials[best][0] / 10, 1e-12)
                    accepted = True
                    break
            lam *= 1e6
        if not accepted or improvement < 1e-15 * max(1.0, abs(f)):
            _, gn = free_gradient(theta, g)
            return FitResult(theta, f, gn, it, gn < 1e-6)
    _, gn = free_gradient(theta, g)
    return FitResult(theta, f, gn, it, gn < 1e-6)


def _minimum(evaluate_many, size: int, max_iter: int, model: str) -> FitResult:
    result = _newton(evaluate_many, np.log(np.full(size, START)), max_iter=max_iter)
    if not result.converged:
        raise ConvergenceError(
            f"the {model} fit stopped after {result.iterations} iterations with a gradient of {result.gradient_norm:.3g}; "
            "try a larger penalizer or more iterations"
        )
    return result


def to_log_space(p: np.ndarray, grad_p: np.ndarray, hess_p: np.ndarray):
    g = p * grad_p
    h = np.outer(p, p) * hess_p + np.diag(g)
    return g, h


# -- BG/NBD --------------------------------------------------------------------


def _check_purchase_histogram(per_x) -> None:
    """Fail unless every x is an integer >= 0, 0 <= tx <= T, and tx = 0 when x = 0."""
    problems = []
    bad_x = sum(r["n"] for r in per_x if r["x"] is None or r["x"] < 0 or float(r["x"]) != int(r["x"]))
    bad_tx = sum(r["bad_tx"] for r in per_x)
    zero = sum(r["nonzero_tx"] for r in per_x if r["x"] == 0)
    if bad_x:
        problems.append(f"{bad_x} rows with a frequency that is not an integer >= 0")
    if bad_tx:
        problems.append(f"{bad_tx} rows without 0 <= recency <= T")
    if zero:
        problems.append(f"{zero} rows with frequency 0 and recency != 0")
    if problems:
        raise SummaryValidationError("; ".join(problems))


def _bgnbd_partial_sums(param_sets: list[tuple[float, float, float, float]]):
    """Task function: per-partition sums of ln(A1 + A2), its gradient and Hessian over (r, α, a, b),
    for each parameter set."""

    def run(batches):
        import numpy as np
        import pyarrow as pa

        width = 1 + 4 + len(HESS_KEYS)
        totals = np.zeros((len(param_sets), width))
        for batch in batches:
            x = batch.column("x").to_numpy(zero_copy_only=False).astype(float)
            tx = batch.column("tx").to_numpy(zero_copy_only=False).astype(float)
            T = batch.column("T").to_numpy(zero_copy_only=False).astype(float)
            n = batch.column("n").to_numpy(zero_copy_only=False).astype(float)
            for set_index, (r, alpha, a, b) in enumerate(param_sets):
                totals[set_index] += _bgnbd_batch_sums(x, tx, T, n, r, alpha, a, b)
        yield pa.RecordBatch.from_pylist([{"sums": totals.ravel().tolist()}])

    return run


def _bgnbd_batch_sums(x, tx, T, n, r, alpha, a, b):
    """Sums of ln(A1 + A2), its gradient and Hessian over one batch for one parameter set."""
    import numpy as np

    rx = r + x
    l1 = np.log(alpha + T)
    l2 = np.log(alpha + tx)
    has = x > 0
    bx = np.where(has, b + x - 1, 1.0)
    u1 = -rx * l1
    u2 = np.where(has, math.log(a) - np.log(bx) - rx * l2, -np.inf)
    lse = np.logaddexp(u1, u2)
    w1 = np.exp(u1 - lse)
    w2 = np.where(has, np.exp(u2 - lse), 0.0)
    inv1 = 1.0 / (alpha + T)
    inv2 = 1.0 / (alpha + tx)
    ibx = np.where(has, 1.0 / bx, 0.0)
    zero = np.zeros_like(x)
    d1 = [-l1, -rx * inv1, zero, zero]
    d2 = [-l2, -rx * inv2, np.full_like(x, 1.0 / a), -ibx]
    dd1 = {(0, 1): -inv1, (1, 1): rx * inv1 * inv1}
    dd2 = {(0, 1): -inv2, (1, 1): rx * inv2 * inv2, (2, 2): np.full_like(x, -1.0 / (a * a)), (3, 3): ibx * ibx}
    grad = [w1 * d1[i] + w2 * d2[i] for i in range(4)]
    total = np.zeros(1 + 4 + len(HESS_KEYS))
    total[0] = np.dot(n, lse)
    for i in range(4):
        total[1 + i] = np.dot(n, grad[i])
    for k, (i, j) in enumerate(HESS_KEYS):
        s1 = d1[i] * d1[j] + dd1.get((i, j), 0.0)
        s2 = d2[i] * d2[j] + dd2.get((i, j), 0.0)
        total[5 + k] = np.dot(n, w1 * s1 + w2 * s2 - grad[i] * grad[j])
    return total


def _sum_partials(df: DataFrame, fn, sets: int) -> np.ndarray:
    """Add up the per-partition sums of a task function; one row of sums per parameter set."""
    rows = df.mapInArrow(fn, "sums array<double>").collect()
    total = np.sum(np.array([r["sums"] for r in rows], dtype=float), axis=0)
    return total.reshape(sets, -1)


HESS_KEYS = [(i, j) for i in range(4) for j in range(i, 4)]


def fit_bgnbd(
    summary: DataFrame,
    *,
    penalizer: float = 0.0,
    x: str = "frequency",
    tx: str = "recency",
    T: str = "T",
    max_iter: int = 200,
) -> tuple[PurchaseParams, FitResult]:
    """Fit r, α, a, b by minimising −mean(ln L) + penalizer·(r² + α² + a² + b²).

    Times are divided by max(T) while fitting; α is scaled back afterwards.
    """
    triples = summary.groupBy(
        F.col(x).alias("x"), F.col(tx).cast("double").alias("tx"), F.col(T).cast("double").alias("T")
    ).agg(F.count("*").alias("n"))
    compressed = materialize(triples, reliable=False)
    try:
        # One pass over the compressed table gives the histogram of x, max(T) and
        # the input checks; its size is the number of distinct x values.
        per_x = compressed.groupBy("x").agg(
            F.sum("n").alias("n"),
            F.max("T").alias("tmax"),
            F.sum(F.when(F.col("tx").isNull() | F.col("T").isNull() | F.isnan("tx") | F.isnan("T")
                         | (F.col("tx") < 0) | (F.col("tx") > F.col("T")), F.col("n")).otherwise(0)).alias("bad_tx"),
            F.sum(F.when(F.col("tx") != 0, F.col("n")).otherwise(0)).alias("nonzero_tx"),
        ).collect()
        _check_purchase_histogram(per_x)
        n_total = int(sum(r_["n"] for r_ in per_x))
        if n_total == 0:
            raise SummaryValidationError("empty customer summary")
        t_max = float(max(r_["tmax"] for r_ in per_x))
        scale = 1.0 / t_max if t_max > 0 else 1.0
        xs = np.array([float(r_["x"]) for r_ in per_x])
        ns = np.array([float(r_["n"]) for r_ in per_x])
        scaled = compressed.select(
            F.col("x").cast("double").alias("x"), (F.col("tx") * scale).alias("tx"), (F.col("T") * scale).alias("T"), "n"
        )

        def evaluate_many(thetas: list[np.ndarray]):
            sets = [tuple(float(v) for v in np.exp(theta)) for theta in thetas]
            sums = _sum_partials(scaled, _bgnbd_partial_sums(sets), len(sets))
            return [evaluate(params, row) for params, row in zip(sets, sums)]

        def evaluate(params, row):
            r, alpha, a, b = params
            vals = [float(v) for v in row]
            ll = vals[0]
            gp = np.array(vals[1:5])
            hp = np.zeros((4, 4))
            for idx, key in enumerate(HESS_KEYS):
                hp[key] = hp[key[::-1]] = vals[5 + idx]
            # Terms that depend on the parameters and x only.
            ll += float(np.sum(ns * (_lgamma(r + xs) - math.lgamma(r) + r * math.log(alpha))))
            ll += float(np.sum(ns * (_lgamma(b + xs) - _lgamma(a + b + xs) - math.lgamma(b) + math.lgamma(a + b))))
            gp[0] += float(np.sum(ns * (digamma(r + xs) - digamma(np.array([r]))[0] + math.log(alpha))))
            gp[1] += float(np.sum(ns * r / alpha))
            dab = digamma(np.array([a + b]))[0]
            gp[2] += float(np.sum(ns * (-digamma(a + b + xs) + dab)))
            gp[3] += float(np.sum(ns * (digamma(b + xs) - digamma(a + b + xs) - digamma(np.array([b]))[0] + dab)))
            hp[0, 0] += float(np.sum(ns * (trigamma(r + xs) - trigamma(np.array([r]))[0])))
            hp[0, 1] += float(np.sum(ns / alpha))
            hp[1, 0] = hp[0, 1]
            hp[1, 1] += float(np.sum(ns * -r / alpha**2))
            tab = trigamma(np.array([a + b]))[0]
            t_abx = trigamma(a + b + xs)
            hp[2, 2] += float(np.sum(ns * (-t_abx + tab)))
            hp[2, 3] += float(np.sum(ns * (-t_abx + tab)))
            hp[3, 2] = hp[2, 3]
            hp[3, 3] += float(np.sum(ns * (trigamma(b + xs) - t_abx - trigamma(np.array([b]))[0] + tab)))
            p = np.array([r, alpha, a, b])
            f = -ll / n_total + penalizer * float(np.sum(p * p))
            grad_p = -gp / n_total + 2 * penalizer * p
            hess_p = -hp / n_total + 2 * penalizer * np.eye(4)
            g, h = to_log_space(p, grad_p, hess_p)
            return f, g, h

        result = _minimum(evaluate_many, 4, max_iter, "BG/NBD")
    finally:
        release(compressed)
    r, alpha, a, b = np.exp(result.params)
    return PurchaseParams(float(r), float(alpha / scale), float(a), float(b)), result


# -- Gamma-Gamma -------------------------------------------------------------


def _spend_partial_sums(vs: list[float]):
    """Task function: per-partition sums of ln(xm+v), x·ln(xm+v), 1/(xm+v), x/(xm+v), 1/(xm+v)² and
    x/(xm+v)², for each value of v."""

    def run(batches):
        import numpy as np
        import pyarrow as pa

        totals = np.zeros((len(vs), 6))
        for batch in batches:
            x = batch.column("x").to_numpy(zero_copy_only=False).astype(float)
            m = batch.column("m").to_numpy(zero_copy_only=False).astype(float)
            for k, v in enumerate(vs):
                s = x * m + v
                ls = np.log(s)
                inv = 1.0 / s
                totals[k] += [ls.sum(), (x * ls).sum(), inv.sum(), (x * inv).sum(), (inv * inv).sum(), (x * inv * inv).sum()]
        yield pa.RecordBatch.from_pylist([{"sums": totals.ravel().tolist()}])

    return run


def fit_gamma_gamma(
    summary: DataFrame,
    *,
    penalizer: float = 0.0,
    x: str = "frequency",
    m: str = "monetary",
    max_iter: int = 200,
) -> tuple[SpendParams, FitResult]:
    """Fit p, q, v by minimising −mean(ln L) + penalizer·(p² + q² + v²)."""
    data = materialize(
        summary.select(F.col(x).cast("double").alias("x"), F.col(m).cast("double").alias("m")), reliable=False
    )
    try:
        # One pass gives the histogram of x, the parameter-free sums and the input checks.
        per_x = data.groupBy("x").agg(
            F.count("*").alias("n"),
            F.sum(F.when(F.col("m") > 0, F.col("x") * F.log("m"))).alias("xlm"),
            F.sum(F.when(F.col("m") > 0, F.log("m"))).alias("lm"),
            F.count_if(F.col("m").isNull() | F.isnan("m") | (F.col("m") <= 0)).alias("bad_m"),
        ).collect()
        bad_x = sum(r_["n"] for r_ in per_x if r_["x"] is None or r_["x"] <= 0)
        bad_m = sum(r_["bad_m"] for r_ in per_x)
        problems = []
        if bad_x:
            problems.append(f"{bad_x} rows with frequency <= 0")
        if bad_m:
            problems.append(f"{bad_m} rows with monetary <= 0")
        if problems:
            raise SummaryValidationError("; ".join(problems))
        n_total = int(sum(r_["n"] for r_ in per_x))
        if n_total == 0:
            raise SummaryValidationError("empty customer summary")
        fixed = {"xlm": float(sum(r_["xlm"] for r_ in per_x)), "lm": float(sum(r_["lm"] for r_ in per_x))}
        xs = np.array([float(r_["x"]) for r_ in per_x])
        ns = np.array([float(r_["n"]) for r_ in per_x])

        def evaluate_many(thetas: list[np.ndarray]):
            sets = [tuple(float(t) for t in np.exp(theta)) for theta in thetas]
            sums = _sum_partials(data, _spend_partial_sums([v for _, _, v in sets]), len(sets))
            return [evaluate(params, row) for params, row in zip(sets, sums)]

        def evaluate(params, row):
            p, q, v = params
            s0, s1, d0, d1, e0, e1 = (float(t) for t in row)
            px = p * xs
            ll = float(np.sum(ns * (_lgamma(px + q) - _lgamma(px) - math.lgamma(q) + px * np.log(xs))))
            ll += n_total * q * math.log(v) + p * fixed["xlm"] - fixed["lm"] - p * s1 - q * s0
            dg_pxq, dg_px = digamma(px + q), digamma(px)
            tg_pxq, tg_px = trigamma(px + q), trigamma(px)
            gp = np.array(
                [
                    float(np.sum(ns * xs * (dg_pxq - dg_px + np.log(xs)))) + fixed["xlm"] - s1,
                    float(np.sum(ns * (dg_pxq - digamma(np.array([q]))[0]))) + n_total * math.log(v) - s0,
                    n_total * q / v - p * d1 - q * d0,
                ]
            )
            hp = np.array(
                [
                    [float(np.sum(ns * xs * xs * (tg_pxq - tg_px))), float(np.sum(ns * xs * tg_pxq)), -d1],
                    [0.0, float(np.sum(ns * (tg_pxq - trigamma(np.array([q]))[0]))), n_total / v - d0],
                    [0.0, 0.0, -n_total * q / v**2 + p * e1 + q * e0],
                ]
            )
            hp = np.triu(hp) + np.triu(hp, 1).T
            par = np.array([p, q, v])
            f = -ll / n_total + penalizer * float(np.sum(par * par))
            grad_p = -gp / n_total + 2 * penalizer * par
            hess_p = -hp / n_total + 2 * penalizer * np.eye(3)
            g, h = to_log_space(par, grad_p, hess_p)
            return f, g, h

        result = _minimum(evaluate_many, 3, max_iter, "Gamma-Gamma")
    finally:
        release(data)
    p, q, v = np.exp(result.params)
    if q <= 1.0:
        warnings.warn(
            f"fitted q = {q:.4g} <= 1: the population mean spend p·v/(q−1) is undefined and expected "
            "spend per purchase is pulled away from the customer's own mean; consider scaling spend "
            "by its mean before fitting",
            stacklevel=2,
        )
    return SpendParams(float(p), float(q), float(v)), result
