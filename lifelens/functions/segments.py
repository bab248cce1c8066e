"""RFM score code and the ten named segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Segment names keyed by a pattern over the two-digit code "<recency score><frequency score>".
# The patterns cover the 25 cells of the score grid exactly once; the spelling
# "cant_loose" is part of the output.
SEGMENT_PATTERNS = {
    r"[1-2][1-2]": "hibernating",
    r"[1-2][3-4]": "at_risk",
    r"[1-2]5": "cant_loose",
    r"3[1-2]": "about_to_sleep",
    r"33": "need_attention",
    r"[3-4][4-5]": "loyal_customers",
    r"41": "promising",
    r"51": "new_customers",
    r"[4-5][2-3]": "potential_loyalist",
    r"5[4-5]": "champions",
}

SEGMENT_NAMES = sorted(set(SEGMENT_PATTERNS.values()))


def rfm_code(recency_score: Column, frequency_score: Column) -> Column:
    """Recency digit followed by frequency digit, such as '51'."""
    return F.concat(recency_score.cast("string"), frequency_score.cast("string"))


def segment_of(code: Column, patterns: dict[str, str] | None = None) -> Column:
    """Segment name of a score code; a code no pattern matches is returned unchanged."""
    patterns = patterns or SEGMENT_PATTERNS
    expr = None
    for pattern, name in patterns.items():
        cond = code.rlike(f"^(?:{pattern})$")
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(code)
