"""Secrets in whole texts: known formats, and strings that look random.

Two character Markov models, one of random strings and one of ordinary
identifiers, give every long token a log-likelihood ratio.  Both are trained
on labelled samples from the texts: values in known secret formats against
all other identifiers.  Training and scoring are column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelens.llm.spans import joined, listed, with_spans
from lifelens.sources.tables import read_table

_ASSIGN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
PATTERNS = {
    "assign": _ASSIGN,
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "random": r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+",
}
KINDS = list(PATTERNS)
BASE_KINDS = KINDS[:3]
MIN_VALUE = 12

# At most about this many texts train the models.
SAMPLE_TEXTS = 20_000
# Log-likelihood ratio per character pair above which a token counts as random.
MIN_RATIO = 0.7

# Characters of tokens lie between "+" and "z".
_FIRST, _SPAN = ord("+"), ord("z") - ord("+") + 1
_BACKOFF = 20


def train_ratios(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> list[float]:
    """Log-likelihood ratios of all character pairs, random strings against identifiers.

    Counts come from about `sample_texts` texts, drawn by a hash of doc_id.
    Without any labelled secret the random model is uniform.
    """
    share = min(1.0, sample_texts / max(1, docs.count()))
    sample = docs.where(F.expr(f"pmod(xxhash64(doc_id), 1000000) < {math.ceil(share * 1_000_000)}"))
    values = F.array_distinct(
        F.concat(
            F.regexp_extract_all("text", F.lit(_ASSIGN), F.lit(1)),
            F.regexp_extract_all("text", F.lit(PATTERNS["access"]), F.lit(0)),
            F.regexp_extract_all("text", F.lit(PATTERNS["hex"]), F.lit(0)),
        )
    )
    tokens = sample.select(
        F.filter(values, lambda v: F.length(v) >= MIN_VALUE).alias("secrets"),
        F.array_distinct(F.regexp_extract_all("text", F.lit("[A-Za-z0-9_-]{6,}"), F.lit(0))).alias("plain"),
    )
    labelled = tokens.select(
        F.explode(
            F.expr(
                "concat(transform(secrets, v -> struct(1 AS secret, v AS token)), "
                "transform(array_except(plain, secrets), v -> struct(0 AS secret, v AS token)))"
            )
        ).alias("t")
    )
    pairs = labelled.select(
        "t.secret", F.explode(F.expr("transform(sequence(1, length(t.token) - 1), i -> substring(t.token, i, 2))")).alias("pair")
    )
    counts = [[[0] * _SPAN for _ in range(_SPAN)] for _ in range(2)]
    for row in pairs.groupBy("secret", "pair").count().collect():
        a, b = (ord(c) - _FIRST for c in row.pair)
        counts[row.secret][a][b] += row["count"]
    plain, random = (_model(c) for c in counts)
    return [math.log(r) - math.log(p) for p, r in zip(plain, random, strict=True)]


def _model(counts: list[list[int]]) -> list[float]:
    """Probability of each character after each other; pairs not seen fall back on how common the character is."""
    total = sum(map(sum, counts)) + _SPAN
    common = [(sum(row[b] for row in counts) + 1) / total for b in range(_SPAN)]
    return [(n + _BACKOFF * c) / (sum(row) + _BACKOFF) for row in counts for n, c in zip(row, common, strict=True)]


def find_secrets(docs: DataFrame, ratios: list[float], *, min_ratio: float = MIN_RATIO) -> DataFrame:
    """doc_id, text and one array of (start, end, value) for each of KINDS.

    Tokens of kind "random" have a mean ratio of at least `min_ratio` and
    overlap no span of another kind.  Null texts count as empty; other columns
    are ignored; repeated rows stay repeated.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = with_spans(texts, "text", {f"_{k}": p for k, p in PATTERNS.items()})
    known = found.select(
        "doc_id",
        "text",
        F.filter("_assign", lambda s: F.length(F.regexp_extract(s.value, _ASSIGN, 1)) >= MIN_VALUE).alias("assign"),
        F.col("_access").alias("access"),
        F.col("_hex").alias("hex"),
        "_random",
    )
    table = f"CAST(split('{','.join(f'{r:.4f}' for r in ratios)}', ',') AS ARRAY<DOUBLE>)"
    ratio = f"""
        aggregate(split(s.value, ''), CAST((-1, 0) AS STRUCT<last: INT, sum: DOUBLE>),
            (a, c) -> CASE WHEN c = '' THEN a ELSE named_struct(
                'last', ascii(c) - {_FIRST},
                'sum', a.sum + CASE WHEN a.last < 0 THEN 0D ELSE {table}[a.last * {_SPAN} + ascii(c) - {_FIRST}] END) END,
            a -> a.sum / (s.end - s.start - 1))"""
    apart = "NOT exists(concat(assign, access, hex), o -> o.start < s.end AND s.start < o.end)"
    return known.select(
        "doc_id", "text", *BASE_KINDS, F.expr(f"filter(_random, s -> {apart} AND {ratio} >= {min_ratio})").alias("random")
    )


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets: counts, a digest of the known formats, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = find_secrets(docs, train_ratios(docs))
    every = found.withColumns({"base": listed(BASE_KINDS), "every": listed(KINDS)})
    return every.select(
        "doc_id",
        *(F.size(k).cast("long").alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(joined("base"), 256).alias("base_sha256"),
        joined("every").alias("spans"),
    )
