"""Personal data in whole texts: found by pattern, confirmed by checksum, weighed by context.

Patterns propose spans.  Card numbers must pass the Luhn check and bank
accounts (IBAN) the mod-97 check.  Each span then gets a score that words
near it, such as "card" or "call", raise.  Candidates with no checksum of
their own, national phone numbers, count only where the context supports them.
Everything runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelens.llm.spans import joined, listed, with_spans
from lifelens.sources.tables import read_table

# Possessive repeats don't change what these match.  An address starts where a
# run of its characters starts, or where the previous address ended.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+(?![A-Za-z0-9])",
    "local_phone": r"(?<![0-9+().-])\(?0[0-9]{2,4}\)?[\x20/-][0-9]{3,4}[\x20-]?[0-9]{3,4}(?![0-9])",
}
KINDS = ["email", "ip", "card", "phone", "iban", "local_phone"]
BASE_KINDS = KINDS[:4]

# Score without context; words within CONTEXT code points of the span, on either side, that raise it.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "local_phone": 0.3}
CONTEXT = 40
CONTEXT_WORDS = {
    "email": "mail|contact|write",
    "ip": "address|server|host|client",
    "card": "card|visa|credit|payment|carte|karte|tarjeta",
    "phone": "phone|call|tel|mobile|fax",
    "iban": "iban|account|bank|konto|cuenta|compte",
    "local_phone": "phone|call|tel|mobile|fax",
}
CONTEXT_BONUS = 0.3
MIN_SCORE = 0.5

_DIGITS = "regexp_replace(s.value, '[^0-9]', '')"


def _luhn(digits: str) -> str:
    """SQL: the digits' weighted sum is divisible by ten, every second digit from the right doubled."""
    digit = f"CAST(substring({digits}, length({digits}) - i, 1) AS INT)"
    doubled = f"2 * {digit} - CASE WHEN {digit} > 4 THEN 9 ELSE 0 END"
    return (
        f"aggregate(sequence(0, length({digits}) - 1), 0, "
        f"(a, i) -> a + CASE WHEN i % 2 = 1 THEN {doubled} ELSE {digit} END) % 10 = 0"
    )


def _mod_97(value: str) -> str:
    """SQL: the account number, first four characters moved to the end and letters as 10 to 35, is 1 modulo 97."""
    moved = f"concat(substring({value}, 5), substring({value}, 1, 4))"
    return (
        f"aggregate(sequence(1, length({value})), 0, (a, i) -> CASE "
        f"WHEN ascii(substring({moved}, i, 1)) >= 65 THEN (a * 100 + ascii(substring({moved}, i, 1)) - 55) % 97 "
        f"ELSE (a * 10 + ascii(substring({moved}, i, 1)) - 48) % 97 END) = 1"
    )


CONFIRMED = {
    "email": "true",
    "ip": "forall(split(s.value, '[.]'), p -> p RLIKE '^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$')",
    "card": f"length({_DIGITS}) BETWEEN 14 AND 19 AND {_luhn(_DIGITS)}",
    "phone": f"length({_DIGITS}) BETWEEN 10 AND 15",
    "iban": f"length(replace(s.value, ' ', '')) BETWEEN 15 AND 34 AND {_mod_97("replace(s.value, ' ', '')")}",
    "local_phone": f"length({_DIGITS}) BETWEEN 9 AND 12",
}


def _scored(kind: str) -> Column:
    """The confirmed spans of one kind with their scores; kinds of the base list always stay."""
    score = (
        f"least(1D, {SCORES[kind]}D + CASE WHEN lower(s.near) RLIKE '{CONTEXT_WORDS[kind]}' THEN {CONTEXT_BONUS}D ELSE 0D END)"
    )
    spans = f"transform(filter(_{kind}, s -> {CONFIRMED[kind]}), s -> struct(s.start, s.end, s.value, {score} AS score))"
    return F.expr(spans if kind in BASE_KINDS else f"filter({spans}, s -> s.score >= {MIN_SCORE})")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, text and one array of (start, end, value, score) for each of KINDS.

    Null texts count as empty.  Rows stay as they are, repeated ones too;
    columns other than doc_id and text are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = with_spans(texts, "text", {f"_{k}": PATTERNS[k] for k in KINDS}, context=CONTEXT)
    return found.select("doc_id", "text", *(_scored(k).alias(k) for k in KINDS))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` with every found span in text replaced by its kind, like <EMAIL>.

    Overlapping spans become one, named after the first.  All other columns
    and rows stay; a null text stays null.
    """
    masked = """
        CASE WHEN size(listed) = 0 THEN text ELSE aggregate(listed,
            CAST((0, '') AS STRUCT<at: INT, out: STRING>),
            (a, s) -> CASE WHEN s.start < a.at THEN named_struct('at', greatest(a.at, s.end), 'out', a.out)
                ELSE named_struct('at', s.end, 'out',
                    concat(a.out, substring(text, a.at + 1, s.start - a.at), '<', upper(s.kind), '>')) END,
            a -> concat(a.out, substring(text, a.at + 1))) END"""
    whole = docs.select(F.struct("*").alias("_row"), "text")
    found = with_spans(whole, "text", {f"_{k}": PATTERNS[k] for k in KINDS}, context=CONTEXT)
    scored = found.select("_row", "text", *(_scored(k).alias(k) for k in KINDS))
    spans = scored.select("_row", "text", listed(KINDS).alias("listed"))
    text = spans.select("_row", F.expr(masked).alias("masked"))
    return text.select(*(F.col("masked").alias(c) if c == "text" else F.col(f"_row.`{c}`") for c in docs.columns))


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data: counts, a digest of the base spans, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    every = found.withColumns({"base": listed(BASE_KINDS), "every": listed(KINDS)})
    return every.select(
        "doc_id",
        *(F.size(k).cast("long").alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(joined("base"), 256).alias("base_sha256"),
        joined("every").alias("spans"),
    )
