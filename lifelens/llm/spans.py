"""Spans of regular expressions in whole texts, as column expressions.

Positions count code points from 0; ends are exclusive.  Patterns must match
at least one character.  Repeated groups in them should be possessive, which
the regular-expression engine matches in a loop, however long the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def with_spans(df: DataFrame, text: str, patterns: dict[str, str], *, context: int = 0) -> DataFrame:
    """Add one array column of (start, end, value) for each pattern: its leftmost non-overlapping matches.

    With a `context`, spans also have `near`: as many characters before the
    match, a space, and as many after it, up to the pattern's next match.
    """
    # Context comes from the pieces at hand: a substring of the whole text for each match would take quadratic time.
    span = "struct<start: int, end: int, value: string" + (", near: string>" if context else ">")
    near = f", 'near', concat_ws(' ', right(concat(a.last, _{{k}}_gaps[i]), {context}), left(_{{k}}_gaps[i + 1], {context}))"
    found = df.withColumns({f"_{k}": F.regexp_extract_all(text, F.lit(p), F.lit(0)) for k, p in patterns.items()})
    # What lies between the matches gives their positions; only texts with a match are split.
    gaps = found.withColumns(
        {f"_{k}_gaps": F.when(F.size(f"_{k}") > 0, F.split(text, p, -1)) for k, p in patterns.items()}
    )
    spans = {
        k: F.expr(
            f"""
            CASE WHEN size(_{k}) > 0 THEN aggregate(
                sequence(0, size(_{k}) - 1),
                CAST((0, '', array()) AS STRUCT<at: INT, last: STRING, out: ARRAY<{span}>>),
                (a, i) -> named_struct(
                    'at', a.at + length(_{k}_gaps[i]) + length(_{k}[i]),
                    'last', {f"right(concat(a.last, _{k}_gaps[i], _{k}[i]), {context})" if context else "''"},
                    'out', concat(a.out, array(named_struct(
                        'start', a.at + length(_{k}_gaps[i]),
                        'end', a.at + length(_{k}_gaps[i]) + length(_{k}[i]),
                        'value', _{k}[i]{near.format(k=k) if context else ''})))),
                a -> a.out)
            ELSE CAST(array() AS ARRAY<{span}>) END"""
        )
        for k in patterns
    }
    return gaps.withColumns(spans).drop(*(f"_{k}" for k in patterns), *(f"_{k}_gaps" for k in patterns))


def listed(kinds: list[str]) -> Column:
    """All spans in the columns `kinds` as (start, order, end, kind), by start and then by the order of the kinds."""
    parts = [
        F.expr(
            f"transform({k}, s -> named_struct("
            f"'start', s.start, 'order', {i}, 'end', s.end, 'kind', '{k}'))"
        )
        for i, k in enumerate(kinds)
    ]
    return F.array_sort(F.concat(*parts))


def joined(spans: str) -> Column:
    """kind:start:end of each listed span, comma-joined."""
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")
