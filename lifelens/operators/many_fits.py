"""Fits of the purchase and spend models for many groups or redraws of customers in the same Spark jobs.

Each problem is one fit: the customers of one market, or one redraw of all
customers.  Every iteration is a single job that evaluates all problems which
have not converged.  A task works on blocks of problems by customers, and
Spark adds up a fixed number of sums per problem, so neither customers nor
partitions reach the driver.  Groups don't influence each other: each has its
own steps, damping and scale.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifelens.functions.models import WEEKS_PER_MONTH, PurchaseParams, SpendParams
from lifelens.operators.fitting import START, ConvergenceError, digamma, newton_steps, to_log_space, trigamma

# The task functions run in Python workers; ship them by value so that workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Customers and problems that meet in one array operation.
BLOCK_CUSTOMERS, BLOCK_PROBLEMS = 4096, 32
# Chances of being drawn at most 0, 1, 2, … times in as many draws as there are customers.
_DRAWN = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])

Weights = Callable[[dict[str, np.ndarray], np.ndarray], Iterator[tuple[slice | np.ndarray, np.ndarray, np.ndarray]]]


def by_group(customers: dict[str, np.ndarray], keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Problem k covers the customers whose `part` is its key: (customers, problems, weights) block by block."""
    for part in np.unique(customers["part"]):
        own, problems = np.flatnonzero(customers["part"] == part), np.flatnonzero(keys == part)
        if len(problems):
            for first in range(0, len(own), BLOCK_CUSTOMERS):
                rows = own[first : first + BLOCK_CUSTOMERS]
                yield rows, problems, np.ones((1, len(rows)))


def by_redraw(customers: dict[str, np.ndarray], keys: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Problem k weighs each customer by how often redraw number `keys[k]` takes it.

    A hash of the customer's `part` and the redraw decides, so a redraw is the same in every iteration and task.
    """
    for first in range(0, len(customers["part"]), BLOCK_CUSTOMERS):
        rows = slice(first, first + BLOCK_CUSTOMERS)
        ids = customers["part"][rows].view(np.uint64)[None, :]
        for start in range(0, len(keys), BLOCK_PROBLEMS):
            problems = np.arange(start, min(start + BLOCK_PROBLEMS, len(keys)))
            # The mixing steps of SplitMix64.
            h = ids + (keys[problems, None].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            chance = ((h ^ (h >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53
            yield rows, problems, np.searchsorted(_DRAWN, chance, "right").astype(float)


# -- likelihoods of blocks: parameters have a row per problem, customers are columns --


def log_gamma(x: np.ndarray) -> np.ndarray:
    """ln Γ(x) for x > 0: Stirling's series at x + 8, and the recurrence back."""
    product, y = np.ones_like(x), x + 8.0
    for k in range(8):
        product = product * (x + k)
    inv, inv2 = 1.0 / y, 1.0 / (y * y)
    series = inv * (1 / 12 - inv2 * (1 / 360 - inv2 * (1 / 1260 - inv2 * (1 / 1680 - inv2 / 1188))))
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + series - np.log(product)


def _per_count(x: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct purchase counts, and the weight of their customers for each problem."""
    counts, which = np.unique(x, return_inverse=True)
    return counts[None, :], weights @ (which[:, None] == np.arange(len(counts))).astype(float)


def purchase_sums(p: np.ndarray, c: dict[str, np.ndarray], w: np.ndarray) -> np.ndarray:
    """Weighted sums of ln L (BG/NBD), its gradient and the upper half of its Hessian over (r, α, a, b).

    p has the columns r, α, a, b and the scale of times.
    """
    r, alpha, a, b, scale = (p[:, i : i + 1] for i in range(5))
    x, tx, T = c["x"][None, :], c["tx"] * scale, c["T"] * scale
    again = x > 0
    bx = np.where(again, b + x - 1, 1.0)
    u1 = -(r + x) * np.log(alpha + T)
    u2 = np.where(again, np.log(a / bx) - (r + x) * np.log(alpha + tx), -np.inf)
    ll = np.logaddexp(u1, u2)
    w1, w2 = np.exp(u1 - ll), np.exp(u2 - ll)
    i1, i2, ib = 1 / (alpha + T), 1 / (alpha + tx), np.where(again, 1 / bx, 0.0)
    zero = np.zeros_like(u1)
    d1 = [-np.log(alpha + T), -(r + x) * i1, zero, zero]
    d2 = [-np.log(alpha + tx), -(r + x) * i2, 1 / a + zero, -ib + zero]
    second1 = {(0, 1): -i1, (1, 1): (r + x) * i1 * i1}
    second2 = {(0, 1): -i2, (1, 1): (r + x) * i2 * i2, (2, 2): -1 / (a * a), (3, 3): ib * ib}
    grad = [w1 * d1[i] + w2 * d2[i] for i in range(4)]
    terms = [ll, *grad]
    for i in range(4):
        for j in range(i, 4):
            first = d1[i] * d1[j] + second1.get((i, j), 0.0)
            terms.append(w1 * first + w2 * (d2[i] * d2[j] + second2.get((i, j), 0.0)) - grad[i] * grad[j])
    out = np.stack([(w * term).sum(1) for term in terms], 1)

    # The rest depends on the purchase count alone.
    k, n = _per_count(c["x"], w)
    ab = a + b
    value = log_gamma(r + k) - log_gamma(r) + r * np.log(alpha) + log_gamma(b + k) - log_gamma(ab + k) - log_gamma(b) + log_gamma(ab)
    da, ta = digamma(ab) - digamma(ab + k), trigamma(ab) - trigamma(ab + k)
    only = {
        0: value, 1: digamma(r + k) - digamma(r) + np.log(alpha), 2: r / alpha + 0 * k, 3: da, 4: da + digamma(b + k) - digamma(b),
        5: trigamma(r + k) - trigamma(r), 6: 1 / alpha + 0 * k, 9: -r / alpha**2 + 0 * k, 12: ta, 13: ta, 14: ta + trigamma(b + k) - trigamma(b),
    }
    for column, term in only.items():
        out[:, column] += (n * term).sum(1)
    return out


def spend_sums(p: np.ndarray, c: dict[str, np.ndarray], w: np.ndarray) -> np.ndarray:
    """The same for the Gamma-Gamma model over (p, q, v)."""
    p, q, v = (p[:, i : i + 1] for i in range(3))
    x, m = c["x"][None, :], c["m"][None, :]
    s, px = x * m + v, p * x
    ls, inv = np.log(s), 1 / s
    terms = [
        q * np.log(v) + (px - 1) * np.log(m) + px * np.log(x) - (px + q) * ls,
        x * (np.log(m) + np.log(x) - ls),
        np.log(v) - ls,
        q / v - (px + q) * inv,
        np.zeros_like(s),
        np.zeros_like(s),
        -x * inv,
        np.zeros_like(s),
        1 / v - inv,
        -q / v**2 + (px + q) * inv * inv,
    ]
    out = np.stack([(w * term).sum(1) for term in terms], 1)
    k, n = _per_count(c["x"], w)
    pk = p * k
    both, tri = digamma(pk + q), trigamma(pk + q)
    only = {
        0: log_gamma(pk + q) - log_gamma(pk) - log_gamma(q), 1: k * (both - digamma(pk)), 2: both - digamma(q),
        4: k * k * (tri - trigamma(pk)), 5: k * tri, 7: tri - trigamma(q),
    }
    for column, term in only.items():
        out[:, column] += (n * term).sum(1)
    return out


def expected_purchases(times: Sequence[float], p: np.ndarray, c: dict[str, np.ndarray]) -> list[np.ndarray]:
    """Expected purchases in the next t weeks, for each t of `times`, each problem (columns r, α, a, b) and customer."""
    r, alpha, a, b = (p[:, i : i + 1] for i in range(4))
    # a = 1 and, without purchases, a + b = 1 are gaps in the formula that a tiny step avoids.
    a = np.where(np.abs(a - 1) < 1e-7, 1 + 1e-7, a)
    b = np.where(np.abs(a + b - 1) < 1e-7, b + 2e-7, b)
    x, tx, T = c["x"][None, :], c["tx"][None, :], c["T"][None, :]
    last = a + b + x - 1
    dropped = np.where(x > 0, a / np.where(x > 0, b + x - 1, 1.0) * ((alpha + T) / (alpha + tx)) ** (r + x), 0.0)
    zs = [t / (alpha + T + t) for t in times]
    terms, totals = [np.ones_like(z) for z in zs], [np.ones_like(z) for z in zs]
    running, k = range(len(zs)), 0
    while running:
        # The factor is the same for all times.
        factor = (a + b - 1 - r + k) * (a - 1 + k) / (k + 1) / (last + k)
        for i in running:
            terms[i] *= factor
            terms[i] *= zs[i]
            totals[i] += terms[i]
        k += 1
        if k >= 25:
            running = [i for i in running if np.abs(terms[i] / totals[i]).max(initial=0.0) > 1e-16]
    share = last / (a - 1) / (1 + dropped)
    return [share * (1 - (1 - z) ** (a - 1) * total) for z, total in zip(zs, totals, strict=True)]


def forecast_sums(months: int, discount_rate: float) -> Callable[[np.ndarray, dict[str, np.ndarray], np.ndarray], np.ndarray]:
    """Task function: weighted customers, expected purchases in 1, 4 and 12 weeks, and discounted value.

    p has the columns r, α, a, b, p, q and v.
    """

    def sums(p: np.ndarray, c: dict[str, np.ndarray], w: np.ndarray) -> np.ndarray:
        spend_p, q, v = (p[:, i : i + 1] for i in range(4, 7))
        per_purchase = spend_p * (v + c["x"] * c["m"]) / (spend_p * c["x"] + q - 1)
        in_weeks = expected_purchases([1, 4, 12, *(WEEKS_PER_MONTH * month for month in range(1, months + 1))], p, c)
        value, before = 0.0, 0.0
        for month, now in enumerate(in_weeks[3:], 1):
            value, before = value + (now - before) / (1 + discount_rate) ** month, now
        terms = [np.ones_like(per_purchase), *in_weeks[:3], per_purchase * value]
        return np.stack([(w * term).sum(1) for term in terms], 1)

    return sums


def range_sums(p: np.ndarray, c: dict[str, np.ndarray], w: np.ndarray) -> np.ndarray:
    """Weighted customers."""
    return np.broadcast_to(w.sum(1, keepdims=True), (len(p), 1))


# -- jobs over the customer table --


def sums_per_problem(
    customers: DataFrame, weights: Weights, sums: Callable, keys: np.ndarray, params: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Per problem: the added sums of all its customers, and the greatest age T among them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, oldest = np.zeros((len(keys), width)), np.zeros(len(keys))
        with np.errstate(all="ignore"):
            for batch in batches:
                c = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}
                for rows, problems, w in weights(c, keys):
                    own = {name: values[rows] for name, values in c.items()}
                    total[problems] += sums(params[problems], own, w)
                    np.maximum.at(oldest, problems, np.where(w > 0, own["T"], 0.0).max(1))
        columns = [pa.array(range(len(keys)), pa.int32()), pa.array(oldest), *(pa.array(s) for s in total.T)]
        yield pa.RecordBatch.from_arrays(columns, ["problem", "oldest", *(f"s{i}" for i in range(width))])

    names = [f"s{i}" for i in range(width)]
    schema = "problem int, oldest double, " + ", ".join(f"{name} double" for name in names)
    added = customers.mapInArrow(run, schema).groupBy("problem").agg(F.max("oldest").alias("oldest"), *(F.sum(s).alias(s) for s in names))
    out, oldest = np.zeros((len(keys), width)), np.zeros(len(keys))
    for row in added.collect():
        out[row["problem"]], oldest[row["problem"]] = [row[s] for s in names], row["oldest"]
    return out, oldest


@dataclass(frozen=True)
class Fits:
    """Parameters of both models for each problem: r, α, a, b and p, q, v, and the number of its customers."""

    customers: np.ndarray
    purchase: np.ndarray
    spend: np.ndarray


def _fit(
    customers: DataFrame, weights: Weights, sums: Callable, keys: np.ndarray, n: np.ndarray, starts: np.ndarray,
    extra: np.ndarray, penalizer: float, gtol: float, near: bool, model: str,
) -> np.ndarray:
    """Minimise −mean(ln L) + penalizer · Σθ² for every problem, in step."""
    size = starts.shape[1]
    upper = [(i, j) for i in range(size) for j in range(i, size)]
    running = {k: newton_steps(np.log(starts[k]), gtol=gtol, near=near) for k in range(len(keys))}
    asked, found = {k: next(steps) for k, steps in running.items()}, np.empty(starts.shape)
    while asked:
        of = np.array([k for k, thetas in asked.items() for _ in thetas])
        points = np.exp(np.array([theta for thetas in asked.values() for theta in thetas]))
        added, _ = sums_per_problem(customers, weights, sums, keys[of], np.hstack([points, extra[of]]), 1 + size + len(upper))
        results: dict[int, list[tuple]] = {k: [] for k in asked}
        for k, p, row in zip(of.tolist(), points, added, strict=True):
            hess = np.zeros((size, size))
            for (i, j), value in zip(upper, row[1 + size :], strict=True):
                hess[i, j] = hess[j, i] = value
            grad = -row[1 : 1 + size] / n[k] + 2 * penalizer * p
            hess = -hess / n[k] + 2 * penalizer * np.eye(size)
            results[k].append((-row[0] / n[k] + penalizer * float(p @ p), *to_log_space(p, grad, hess)))
        asked = {}
        for k, values in results.items():
            try:
                asked[k] = running[k].send(values)
            except StopIteration as end:
                if not end.value.converged:
                    raise ConvergenceError(f"the {model} fit of problem {keys[k]} stopped at a gradient of {end.value.gradient_norm:.3g}")
                found[k] = np.exp(end.value.params)
    return found


def fit_many(
    customers: DataFrame,
    weights: Weights,
    keys: Sequence[int],
    *,
    purchase_penalizer: float = 0.001,
    spend_penalizer: float = 0.01,
    start: tuple[PurchaseParams, SpendParams] | None = None,
    gtol: float = 1e-9,
) -> Fits:
    """Fit both models for every key.

    `customers` is a materialised table of part (a whole number), x, tx, T and
    m.  A fit equals a separate fit of its customers: times are divided by
    their greatest T meanwhile.  `start` gives parameters near the solutions.
    """
    keys = np.array(keys, np.int64)
    none = np.empty((len(keys), 0))
    n, oldest = sums_per_problem(customers, weights, range_sums, keys, none, 1)
    n, scale = n[:, 0], 1 / np.where(oldest > 0, oldest, 1.0)
    if not n.all():
        raise ValueError(f"no customers for {keys[n == 0].tolist()}")
    first = np.full((len(keys), 4), START), np.full((len(keys), 3), START)
    if start is not None:
        buying, spending = start
        first[0][:] = [buying.r, buying.alpha, buying.a, buying.b]
        first[0][:, 1] *= scale
        first[1][:] = [spending.p, spending.q, spending.v]
    purchase = _fit(customers, weights, purchase_sums, keys, n, first[0], scale[:, None], purchase_penalizer, gtol, start is not None, "purchase")
    purchase[:, 1] /= scale
    spend = _fit(customers, weights, spend_sums, keys, n, first[1], none, spend_penalizer, gtol, start is not None, "spend")
    return Fits(n, purchase, spend)


def forecast_many(
    customers: DataFrame, weights: Weights, keys: Sequence[int], fits: Fits, *, months: int = 3, discount_rate: float = 0.01
) -> np.ndarray:
    """Per key: customers, expected purchases in 1, 4 and 12 weeks and discounted value, summed over its customers."""
    params = np.hstack([fits.purchase, fits.spend])
    return sums_per_problem(customers, weights, forecast_sums(months, discount_rate), np.array(keys, np.int64), params, 5)[0]
