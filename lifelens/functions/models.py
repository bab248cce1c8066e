"""Column expressions of the BG/NBD purchase model and the Gamma-Gamma spend model.

All expressions are built from Spark built-ins.  Terms that depend only on
the parameters (gamma-function ratios) are computed once in Python and enter
as literals; the Gauss hypergeometric series is a Spark higher-order
`aggregate` over a per-row term count derived from its convergence rate.

Formulas (x = repeat-purchase count, tx = time of the last purchase, T =
customer age, m = spend per purchase; Fader, Hardie and Lee 2005; Fader and
Hardie 2013):

    E(t)  = (a+b+x−1)/(a−1) · [1 − (1−z)^(a−1) · ₂F₁(a+b−1−r, a−1; a+b+x−1; z)]
            / [1 + 1{x>0} · a/(b+x−1) · ((α+T)/(α+tx))^(r+x)],  z = t/(α+T+t)
    P(k)  = B(a,b+k)/B(a,b) · NB(k) + 1{k>0} · B(a+1,b+k−1)/B(a,b) · [1 − Σ_{j<k} NB(j)]
    E[M]  = p (v + x m) / (p x + q − 1)
    clv   = E[M] · Σ_{i=1..months} (E(w·i) − E(w·(i−1))) / (1+d)^i
    alive = 1 / [1 + 1{x>0} · a/(b+x−1) · ((α+T)/(α+tx))^(r+x)]

The first form of E(t) is Euler's transformation of the textbook one, which
converges in far fewer terms for large x.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weeks per month used to turn a horizon in months into weeks.
WEEKS_PER_MONTH = 4.345

# Series terms are added until a term falls below this fraction of the sum.
SERIES_TOLERANCE = 1e-16


@dataclass(frozen=True)
class PurchaseParams:
    """BG/NBD parameters: purchase rate shape r and scale alpha, dropout shapes a and b."""

    r: float = 0.243
    alpha: float = 4.414
    a: float = 0.793
    b: float = 2.426


@dataclass(frozen=True)
class SpendParams:
    """Gamma-Gamma parameters p, q and v."""

    p: float = 6.0
    q: float = 4.0
    v: float = 15.0


def _safe(params: PurchaseParams) -> PurchaseParams:
    # a = 1 and (x = 0, a + b = 1) are removable singularities of E(t); move off them
    # by far less than any fitting tolerance.
    a, b = params.a, params.b
    if abs(a - 1.0) < 1e-7:
        a = 1.0 + (1e-7 if a >= 1.0 else -1e-7)
    if abs(a + b - 1.0) < 1e-7:
        b = b + 2e-7
    return PurchaseParams(params.r, params.alpha, a, b)


def _num(v: float) -> str:
    return f"CAST({float(v)!r} AS DOUBLE)"


def expected_purchases_sql(t: float, params: PurchaseParams, x: str, tx: str, T: str) -> str:
    """SQL text of E(t) over the SQL expressions `x`, `tx` and `T`.

    ₂F₁(A, B; c; z) is summed by `aggregate` over a per-row number of terms
    that makes the last term negligible.  As T >= 0, that is at most about
    37 (1 + t / alpha) terms, for a customer who has only just arrived.
    """
    if t == 0:
        return "CAST(0.0 AS DOUBLE)"
    p = _safe(params)
    A, B = _num(p.a + p.b - 1.0 - p.r), _num(p.a - 1.0)
    xd = f"CAST(({x}) AS DOUBLE)"
    c = f"({_num(p.a + p.b - 1.0)} + {xd})"
    z = f"({_num(t)} / ({_num(p.alpha)} + ({T}) + {_num(t)}))"
    needed = f"(CAST(ceil({_num(math.log(SERIES_TOLERANCE))} / ln({z})) AS INT) + 25)"
    terms = f"CASE WHEN {z} <= 0 THEN 1 ELSE {needed} END"
    step = (
        f"(acc, k) -> named_struct('term', acc.term * ({A} + k - 1) * ({B} + k - 1) / (({c} + k - 1) * k) * {z}, "
        f"'total', acc.total + acc.term * ({A} + k - 1) * ({B} + k - 1) / (({c} + k - 1) * k) * {z})"
    )
    series = (
        f"aggregate(sequence(1, {terms}), named_struct('term', CAST(1.0 AS DOUBLE), 'total', CAST(1.0 AS DOUBLE)), "
        f"{step}, acc -> acc.total)"
    )
    numer = f"({c} / {_num(p.a - 1.0)} * (1.0 - pow(1.0 - {z}, {_num(p.a - 1.0)}) * {series}))"
    return f"({numer} / {dropout_odds_sql(p, x, tx, T)})"


def dropout_odds_sql(p: PurchaseParams, x: str, tx: str, T: str) -> str:
    """SQL text of one plus the odds that a customer has dropped out."""
    xd = f"CAST(({x}) AS DOUBLE)"
    ratio = f"pow(({_num(p.alpha)} + ({T})) / ({_num(p.alpha)} + ({tx})), {_num(p.r)} + {xd})"
    return f"(1.0 + CASE WHEN ({x}) > 0 THEN {_num(p.a)} / ({_num(p.b)} + {xd} - 1) * {ratio} ELSE 0.0 END)"


def alive_probability(params: PurchaseParams, x: str, tx: str, T: str) -> Column:
    """Probability that a customer is still active: 1 without repeat purchases, and higher the later the last one."""
    return F.expr(f"1.0 / {dropout_odds_sql(params, x, tx, T)}")


def expected_purchases(t: float, params: PurchaseParams, x: str, tx: str, T: str) -> Column:
    """Expected number of purchases in the next `t` weeks (0 for t = 0).

    `x`, `tx` and `T` are column names or SQL expressions.
    """
    return F.expr(expected_purchases_sql(t, params, x, tx, T))


def expected_average_profit(params: SpendParams, x: Column, m: Column) -> Column:
    """Expected spend per purchase given x purchases of mean value m."""
    xd = x.cast("double")
    return F.lit(params.p) * (F.lit(params.v) + xd * m) / (F.lit(params.p) * xd + F.lit(params.q - 1.0))


def discounted_clv(
    purchase: PurchaseParams,
    spend: SpendParams,
    x: str,
    tx: str,
    T: str,
    m: str,
    *,
    months: int = 3,
    discount_rate: float = 0.01,
    weeks_per_month: float = WEEKS_PER_MONTH,
) -> Column:
    """Discounted expected spend over `months` months."""
    monthly = [expected_purchases(weeks_per_month * i, purchase, x, tx, T) for i in range(1, months + 1)]
    return discount_monthly(expected_average_profit(spend, F.expr(x), F.expr(m)), monthly, discount_rate)


def month_horizons(months: int, weeks_per_month: float = WEEKS_PER_MONTH) -> list[float]:
    """Horizons in weeks at the end of each of the next `months` months."""
    return [weeks_per_month * i for i in range(1, months + 1)]


def discount_monthly(spend_per_purchase: Column, cumulative: list[Column], discount_rate: float) -> Column:
    """E[M] · Σ_i (E(month i) − E(month i−1)) / (1+d)^i from cumulative expected purchases per month."""
    total = F.lit(0.0)
    previous = F.lit(0.0)
    for i, current in enumerate(cumulative, start=1):
        total = total + (current - previous) / F.lit((1.0 + discount_rate) ** i)
        previous = current
    return spend_per_purchase * total


def _lbeta(u: float, w: float) -> float:
    return math.lgamma(u) + math.lgamma(w) - math.lgamma(u + w)


def purchase_count_probabilities(params: PurchaseParams, T: Column, max_count: int) -> list[Column]:
    """P(X(T) = k) for k = 0..max_count, for a customer observed for T weeks."""
    r, alpha, a, b = params.r, params.alpha, params.a, params.b
    base = _lbeta(a, b)
    g = F.pow(F.lit(alpha) / (F.lit(alpha) + T), F.lit(r))
    h = T / (F.lit(alpha) + T)
    nb = []
    for j in range(max_count + 1):
        coef = math.exp(math.lgamma(r + j) - math.lgamma(r) - math.lgamma(j + 1))
        nb.append(F.lit(coef) * g * F.pow(h, F.lit(float(j))))
    out = []
    cumulative = F.lit(0.0)
    for k in range(max_count + 1):
        first = F.lit(math.exp(_lbeta(a, b + k) - base)) * nb[k]
        if k > 0:
            first = first + F.lit(math.exp(_lbeta(a + 1, b + k - 1) - base)) * (F.lit(1.0) - cumulative)
        out.append(first)
        cumulative = cumulative + nb[k]
    return out
