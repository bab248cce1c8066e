"""Validation of the raw change feed and its merge into the landed line table.

Validation is a single projection of built-in expressions (regular
expressions and `try_make_timestamp_ntz`, which needs no time zone, so a
wall-clock time is never shifted by a daylight-saving gap).  Redelivered
copies share a `feed_seq` and are dropped with one shuffle on that key.

The merge keeps, per line, the version (received_at, feed_seq) of the change
that produced it and a tombstone for deleted lines, so replaying records that
were already applied, or applying an older record after a newer one, changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifelens.schema import LINE_COLUMNS
from lifelens.session import materialize

NUMBER_RE = r"^-?[0-9]+(\.[0-9]+)?$"
ISO_TIME_RE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
DAY_FIRST_TIME_RE = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})$"
CUSTOMER_RE = r"^([0-9]+)(\.0)?$"

VERSION_COLUMNS = ["_received_at", "_feed_seq", "_deleted"]
# Words of 64 bits that mark changed lines, however many lines change.
MARK_WORDS = 1 << 20


def _part(s: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(s, pattern, idx).try_cast("int")


def parse_feed_time(text: Column) -> Column:
    """A real wall-clock time written 'YYYY-MM-DD HH:MM:SS' or day-first 'DD/MM/YYYY HH:MM', else null."""
    s = F.trim(text)
    iso = F.try_make_timestamp_ntz(
        _part(s, ISO_TIME_RE, 1),
        _part(s, ISO_TIME_RE, 2),
        _part(s, ISO_TIME_RE, 3),
        _part(s, ISO_TIME_RE, 4),
        _part(s, ISO_TIME_RE, 5),
        _part(s, ISO_TIME_RE, 6),
    )
    dmy = F.try_make_timestamp_ntz(
        _part(s, DAY_FIRST_TIME_RE, 3),
        _part(s, DAY_FIRST_TIME_RE, 2),
        _part(s, DAY_FIRST_TIME_RE, 1),
        _part(s, DAY_FIRST_TIME_RE, 4),
        _part(s, DAY_FIRST_TIME_RE, 5),
        F.lit(0),
    )
    # make_timestamp rolls second 60 into the next minute; a real time stops at 59.
    iso_ok = s.rlike(ISO_TIME_RE) & (_part(s, ISO_TIME_RE, 6) <= 59)
    return F.when(iso_ok, iso).when(s.rlike(DAY_FIRST_TIME_RE), dmy)


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def with_feed_checks(raw: DataFrame) -> DataFrame:
    """Add the normalised action, typed payload and the first failing check (`reason`, null if valid).

    Every field is parsed once in a first projection; the checks and the
    typed payload then read those columns, so no parse runs twice per row.
    """
    cust = F.trim(F.col("customer_id"))
    parsed = raw.select(
        "*",
        F.lower(F.trim(F.col("action"))).alias("_action"),
        parse_feed_time(F.col("invoice_date")).alias("_time"),
        F.trim(F.col("quantity")).alias("_quantity"),
        F.trim(F.col("price")).alias("_price"),
        cust.alias("_cust"),
    )
    action = F.col("_action")
    is_upsert = action == "upsert"
    cust_empty = F.col("_cust").isNull() | (F.col("_cust") == "")
    cust_ok = cust_empty | F.col("_cust").rlike(CUSTOMER_RE)
    reason = (
        F.when(action.isNull() | ~action.isin("upsert", "delete"), F.lit("action"))
        .when(is_upsert & _blank(F.col("invoice")), F.lit("invoice"))
        .when(is_upsert & _blank(F.col("stock_code")), F.lit("stock_code"))
        .when(is_upsert & ~F.coalesce(F.col("_quantity").rlike(NUMBER_RE), F.lit(False)), F.lit("quantity"))
        .when(is_upsert & ~F.coalesce(F.col("_price").rlike(NUMBER_RE), F.lit(False)), F.lit("price"))
        .when(is_upsert & F.col("_time").isNull(), F.lit("invoice_date"))
        .when(is_upsert & ~cust_ok, F.lit("customer_id"))
    )

    def keep(c: Column) -> Column:
        # A delete carries no payload.
        return F.when(is_upsert, c)

    return parsed.select(
        "feed_seq",
        "received_at",
        action.alias("action"),
        "line_id",
        keep(F.col("invoice")).alias("invoice"),
        keep(F.col("stock_code")).alias("stock_code"),
        keep(F.col("description")).alias("description"),
        keep(F.col("_quantity").try_cast("double")).alias("quantity"),
        keep(F.col("_time")).alias("invoice_date"),
        keep(F.col("_price").try_cast("double")).alias("price"),
        keep(F.when(~cust_empty, F.regexp_extract(F.col("_cust"), CUSTOMER_RE, 1).try_cast("long"))).alias("customer_id"),
        keep(F.col("country")).alias("country"),
        reason.alias("reason"),
    )


def distinct_records(raw: DataFrame) -> DataFrame:
    """Each delivered record once: copies share their feed_seq."""
    return raw.dropDuplicates(["feed_seq"])


def valid_records(raw: DataFrame) -> DataFrame:
    """Typed valid records, one per distinct feed_seq."""
    return valid_deliveries(distinct_records(raw))


def valid_deliveries(raw: DataFrame) -> DataFrame:
    """Typed valid records as delivered, copies included: a merge keeps one version of each line anyway."""
    checked = with_feed_checks(raw)
    return checked.where(F.col("reason").isNull()).drop("reason")


def rejected_records(raw: DataFrame) -> DataFrame:
    """feed_seq and the first failing check of each distinct invalid record."""
    checked = with_feed_checks(distinct_records(raw))
    return checked.where(F.col("reason").isNotNull()).select("feed_seq", "reason")


def latest_changes(valid: DataFrame) -> DataFrame:
    """Per line_id, the valid record with the greatest (received_at, feed_seq).

    `max_by` aggregates partially on the map side, so a line changed many
    times costs one row per map task in the shuffle.
    """
    order = F.struct("received_at", "feed_seq")
    payload = F.struct("received_at", "feed_seq", "action", *LINE_COLUMNS)
    return valid.groupBy("line_id").agg(F.max_by(payload, order).alias("c")).select("line_id", "c.*")


def with_versions(lines: DataFrame) -> DataFrame:
    """Landed lines with an empty version: older than any feed record."""
    if "_deleted" in lines.columns:
        return lines
    return lines.withColumns(
        {
            "_received_at": F.lit(None).cast("timestamp_ntz"),
            "_feed_seq": F.lit(None).cast("long"),
            "_deleted": F.lit(False),
        }
    )


def has_newer(lines: DataFrame, valid: DataFrame) -> bool:
    """Whether the valid feed holds a change that the versioned line table lacks."""
    versions = with_versions(lines).select("line_id", "_received_at", "_feed_seq")
    joined = latest_changes(valid).join(versions, "line_id", "left")
    newer = F.struct("received_at", "feed_seq") > F.struct("_received_at", "_feed_seq")
    return not joined.where(F.col("_received_at").isNull() | newer).isEmpty()


def with_maybe_changed(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """Lines with `_maybe_changed`: true if line_id is one of `ids`, and for a few lines besides.

    Each id marks two bits of one word by its hash.  The marks go to every
    task, so lines that surely have no change are told apart without a shuffle.
    """
    line_hash = "xxhash64(CAST(line_id AS BIGINT))"
    word = F.expr(f"pmod({line_hash}, {MARK_WORDS})").alias("_word")
    bits = F.expr(" | ".join(f"shiftleft(1L, CAST(shiftright({line_hash}, {at}) & 63 AS INT))" for at in (32, 40))).alias("_bits")
    marks = ids.select(word, bits).groupBy("_word").agg(F.bit_or("_bits").alias("_marks"))
    marked = lines.select("*", word, bits).join(F.broadcast(marks), "_word", "left")
    maybe = F.expr("coalesce(_marks & _bits = _bits, false)")
    return marked.select(*lines.columns, maybe.alias("_maybe_changed"))


def merge_changes(lines: DataFrame, valid: DataFrame) -> DataFrame:
    """Apply the valid feed to a versioned line table; returns the versioned merged table.

    Deleted lines stay as tombstones (`_deleted`), so an older upsert applied
    later cannot bring them back.  Use `current_lines` for the visible table.
    """
    # The change set feeds the marks and the join: compute it once.
    changes = materialize(latest_changes(valid), reliable=False)
    base = with_maybe_changed(with_versions(lines), changes)
    # Only lines that may have a change are shuffled; changes without a line are lines known only from the feed.
    touched = base.where("_maybe_changed").alias("b").join(changes.alias("c"), F.col("b.line_id") == F.col("c.line_id"), "full")
    newer = F.col("c.line_id").isNotNull() & (
        F.col("b._received_at").isNull()
        | (F.struct(F.col("c.received_at"), F.col("c.feed_seq")) > F.struct(F.col("b._received_at"), F.col("b._feed_seq")))
    )
    upsert = newer & (F.col("c.action") == "upsert")
    delete = newer & (F.col("c.action") == "delete")
    merged = touched.select(
        F.coalesce("b.line_id", "c.line_id").alias("line_id"),
        *[F.when(upsert, F.col(f"c.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in LINE_COLUMNS],
        F.col("b.sheet").alias("sheet"),
        F.when(newer, F.col("c.received_at")).otherwise(F.col("b._received_at")).alias("_received_at"),
        F.when(newer, F.col("c.feed_seq")).otherwise(F.col("b._feed_seq")).alias("_feed_seq"),
        (F.coalesce("b._deleted", F.lit(False)) & ~upsert | delete).alias("_deleted"),
    )
    return base.where("NOT _maybe_changed").select(*merged.columns).unionByName(merged)


def current_lines(versioned: DataFrame) -> DataFrame:
    """The visible line table: tombstones dropped, version columns removed."""
    return versioned.where(~F.col("_deleted")).drop(*VERSION_COLUMNS)
