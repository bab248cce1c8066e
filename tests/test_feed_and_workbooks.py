import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from lifelens.operators import feed as feed_ops
from lifelens.schema import LANDED_SCHEMA, RAW_FEED_SCHEMA
from lifelens.sources import workbooks as wb
from lifelens.sources.store import SnapshotTable


def _t(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def _raw(seq, received, action, line_id, *payload):
    payload = payload or (None,) * 8
    return (seq, _t(received), action, line_id, *payload)


# Made-up feed records, one per validation rule, plus a redelivered copy.
RAW = [
    _raw(1, "2011-12-01 10:00:00", " UPSERT ", 10, "581000", "85123A", "mug ", " 2 ", "2011-12-01 09:00:00", "1.50", "12345.0", "UK"),
    _raw(1, "2011-12-01 10:00:00", " UPSERT ", 10, "581000", "85123A", "mug ", " 2 ", "2011-12-01 09:00:00", "1.50", "12345.0", "UK"),
    _raw(2, "2011-12-01 11:00:00", "delete", 11),
    _raw(3, "2011-12-01 12:00:00", "merge", 12, "581001", "1", "x", "1", "2011-12-01 09:00:00", "1", "", "UK"),
    _raw(4, "2011-12-01 12:00:00", "upsert", 13, "  ", "1", "x", "1", "2011-12-01 09:00:00", "1", "", "UK"),
    _raw(5, "2011-12-01 12:00:00", "upsert", 14, "581002", None, "x", "1", "2011-12-01 09:00:00", "1", "", "UK"),
    _raw(6, "2011-12-01 12:00:00", "upsert", 15, "581003", "1", "x", "1O", "2011-12-01 09:00:00", "1", "", "UK"),
    _raw(7, "2011-12-01 12:00:00", "upsert", 16, "581004", "1", "x", "1", "2011-12-01 09:00:00", "£1", "", "UK"),
    _raw(8, "2011-12-01 12:00:00", "upsert", 17, "581005", "1", "x", "1", "2011-02-30 09:00:00", "1", "", "UK"),
    _raw(9, "2011-12-01 12:00:00", "upsert", 18, "581006", "1", "x", "1", "01/12/2011 25:00", "1", "", "UK"),
    _raw(10, "2011-12-01 12:00:00", "upsert", 19, "581007", "1", "x", "1", "2011-12-01 09:00:00", "1", "guest-7", "UK"),
    _raw(11, "2011-12-02 08:00:00", "Upsert", 20, "581008", "2", None, "-3", "02/12/2011 07:30", "0.5", " ", None),
]


@pytest.fixture()
def raw_feed(spark):
    return spark.createDataFrame(RAW, RAW_FEED_SCHEMA)


def test_validation_types_and_keeps_each_record_once(raw_feed):
    valid = {r["feed_seq"]: r for r in feed_ops.valid_records(raw_feed).collect()}
    assert sorted(valid) == [1, 2, 11]
    first = valid[1]
    assert (first["action"], first["invoice"], first["description"], first["quantity"], first["price"]) == (
        "upsert",
        "581000",
        "mug ",
        2.0,
        1.5,
    )
    assert first["customer_id"] == 12345
    assert first["invoice_date"] == _t("2011-12-01 09:00:00")
    assert valid[2]["action"] == "delete" and valid[2]["invoice"] is None
    day_first = valid[11]
    assert day_first["invoice_date"] == dt.datetime(2011, 12, 2, 7, 30)
    assert day_first["customer_id"] is None and day_first["quantity"] == -3.0


def test_rejects_name_the_first_failing_check(raw_feed):
    got = {r["feed_seq"]: r["reason"] for r in feed_ops.rejected_records(raw_feed).collect()}
    assert got == {
        3: "action",
        4: "invoice",
        5: "stock_code",
        6: "quantity",
        7: "price",
        8: "invoice_date",
        9: "invoice_date",
        10: "customer_id",
    }


def _lines(spark):
    rows = [
        (10, "500", "A", "old", 1.0, dt.datetime(2011, 11, 1), 1.0, 1, "UK", "Year 2010-2011"),
        (11, "501", "B", "gone", 1.0, dt.datetime(2011, 11, 1), 1.0, 2, "UK", "Year 2010-2011"),
        (12, "502", "C", "kept", 1.0, dt.datetime(2011, 11, 1), 1.0, 3, "UK", "Year 2010-2011"),
    ]
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def test_merge_applies_latest_change_and_is_idempotent(spark, raw_feed):
    valid = feed_ops.valid_records(raw_feed)
    merged = feed_ops.merge_changes(_lines(spark), valid)
    visible = {r["line_id"]: r for r in feed_ops.current_lines(merged).collect()}
    assert sorted(visible) == [10, 12, 20]
    assert visible[10]["description"] == "mug " and visible[10]["sheet"] == "Year 2010-2011"
    assert visible[20]["sheet"] is None
    again = feed_ops.current_lines(feed_ops.merge_changes(merged, valid))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, feed_ops.current_lines(merged).collect()))


def test_an_older_record_applied_later_changes_nothing(spark):
    newer = spark.createDataFrame(
        [_raw(20, "2011-12-05 10:00:00", "delete", 12)], RAW_FEED_SCHEMA
    )
    older = spark.createDataFrame(
        [_raw(19, "2011-12-04 10:00:00", "upsert", 12, "9", "X", "back", "1", "2011-12-04 09:00:00", "1", "", "UK")],
        RAW_FEED_SCHEMA,
    )
    step1 = feed_ops.merge_changes(_lines(spark), feed_ops.valid_records(newer))
    step2 = feed_ops.merge_changes(step1, feed_ops.valid_records(older))
    assert sorted(r["line_id"] for r in feed_ops.current_lines(step2).collect()) == [10, 11]


def test_snapshot_table_commits_and_replays(spark, raw_feed, scratch_dir):
    table = SnapshotTable(spark, os.path.join(scratch_dir, "lines"))
    assert table.initialize(_lines(spark)) == 0
    assert table.initialize(_lines(spark)) == 0
    valid = feed_ops.valid_records(raw_feed)
    assert table.apply(valid) == 1
    first = sorted(map(tuple, table.read().collect()))
    assert table.apply(valid) == 1
    assert sorted(map(tuple, table.read().collect())) == first
    assert sorted(r["line_id"] for r in table.read(0).collect()) == [10, 11, 12]


# -- workbooks ---------------------------------------------------------------

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def _cell(ref, value):
    if value is None:
        return ""
    kind, v = value
    if kind == "s":
        return f'<c r="{ref}" t="s"><v>{v}</v></c>'
    if kind == "inline":
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>'
    return f'<c r="{ref}"><v>{v}</v></c>'


def _sheet_xml(rows):
    body = []
    for i, row in enumerate(rows, start=1):
        cells = "".join(_cell(f"{chr(65 + j)}{i}", v) for j, v in enumerate(row))
        body.append(f'<row r="{i}">{cells}</row>')
    return f'<?xml version="1.0"?><worksheet {_NS}><sheetData>{"".join(body)}</sheetData></worksheet>'


def make_workbook(sheets, strings):
    """A minimal .xlsx with shared strings, built for the test."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        entries = "".join(
            f'<sheet name="{name}" sheetId="{i}" r:id="rId{i}"/>' for i, (name, _) in enumerate(sheets, start=1)
        )
        zf.writestr(
            "xl/workbook.xml",
            f'<?xml version="1.0"?><workbook {_NS} '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            f"<sheets>{entries}</sheets></workbook>",
        )
        rels = "".join(
            f'<Relationship Id="rId{i}" Type="worksheet" Target="worksheets/sheet{i}.xml"/>'
            for i in range(1, len(sheets) + 1)
        )
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            '<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f"{rels}</Relationships>",
        )
        sst = "".join(f'<si><t xml:space="preserve">{s}</t></si>' for s in strings)
        zf.writestr("xl/sharedStrings.xml", f'<?xml version="1.0"?><sst {_NS}>{sst}</sst>')
        for i, (_, rows) in enumerate(sheets, start=1):
            zf.writestr(f"xl/worksheets/sheet{i}.xml", _sheet_xml(rows))
    return buf.getvalue()


STRINGS = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country",
           "WHITE MUG ", "United Kingdom", "C489449", "InvoiceNo", "UnitPrice", "CustomerID"]


def test_workbook_decoding_round_trip(spark):
    new_header = [("s", i) for i in range(8)]
    old_header = [("s", 11), ("s", 1), ("s", 2), ("s", 3), ("s", 4), ("s", 12), ("s", 13), ("s", 7)]
    sheet1 = [
        new_header,
        [("n", "489434"), ("n", "85048"), ("s", 8), ("n", "12"), ("n", "40148.805555555555"), ("n", "6.95"), ("n", "13085"), ("s", 9)],
        [("s", 10), ("inline", "85123A"), None, ("n", "-1"), ("n", "40148.5"), ("n", "2.55"), None, ("s", 9)],
    ]
    sheet2 = [old_header, [("n", "539993"), ("n", "22386"), ("inline", "  JUMBO BAG"), ("n", "10"), ("n", "40513.25"), ("n", "1.95"), ("n", "12431"), ("s", 9)]]
    good = make_workbook([("Year 2009-2010", sheet1), ("Year 2010-2011", sheet2)], STRINGS)
    files = spark.createDataFrame(
        [("a.xlsx", dt.datetime(2011, 12, 12), good), ("b.xlsx", dt.datetime(2011, 12, 12), good[: len(good) // 2])],
        "file_name string, modified_at timestamp_ntz, content binary",
    )
    lines = {(r["sheet"], r["row_number"]): r for r in wb.workbook_lines(files).collect()}
    assert sorted(lines) == [("Year 2009-2010", 2), ("Year 2009-2010", 3), ("Year 2010-2011", 2)]
    first = lines[("Year 2009-2010", 2)]
    assert (first["invoice"], first["stock_code"], first["description"]) == ("489434", "85048", "WHITE MUG ")
    assert first["invoice_date"] == dt.datetime(2009, 12, 1, 19, 20)
    assert (first["quantity"], first["price"], first["customer_id"]) == (12.0, 6.95, 13085)
    second = lines[("Year 2009-2010", 3)]
    assert (second["invoice"], second["description"], second["customer_id"]) == ("C489449", None, None)
    assert second["invoice_date"] == dt.datetime(2009, 12, 1, 12, 0)
    old = lines[("Year 2010-2011", 2)]
    assert (old["description"], old["price"], old["customer_id"]) == ("  JUMBO BAG", 1.95, 12431)
    rejects = wb.workbook_rejects(files).collect()
    assert [r["file_name"] for r in rejects] == ["b.xlsx"]
    assert rejects[0]["reason"]


def test_landing_workbooks_replaces_earlier_output(spark, scratch_dir):
    good = make_workbook([("Year 2009-2010", [[("s", i) for i in range(8)], [("n", "1"), ("n", "2"), ("s", 8), ("n", "3"), ("n", "40148"), ("n", "1"), ("n", "5"), ("s", 9)]])], STRINGS)
    files = spark.createDataFrame([("a.xlsx", dt.datetime(2011, 12, 12), good)], "file_name string, modified_at timestamp_ntz, content binary")
    lines_path, rejects_path = os.path.join(scratch_dir, "lines"), os.path.join(scratch_dir, "rejects")
    for _ in range(2):
        wb.land_workbooks(files, lines_path, rejects_path)
    assert spark.read.parquet(lines_path).count() == 1
    assert spark.read.parquet(rejects_path).count() == 0


def test_csv_export_round_trip(spark, scratch_dir):
    from lifelens.plans import rfm

    rows = [r + ("Year 2009-2010",) for r in [
        (1, "100001", "S1", "mug", 2.0, dt.datetime(2010, 11, 1, 10), 5.0, 1, "UK"),
        (2, "100002", "S1", "mug", 1.0, dt.datetime(2010, 12, 9, 20), 7.0, 2, "UK"),
        (3, "100003", "S1", "mug", 3.0, dt.datetime(2010, 10, 1, 12), 4.0, 3, "UK"),
        (4, "100004", "S1", "mug", 1.0, dt.datetime(2010, 9, 1, 8), 1.0, 4, "UK"),
    ]]
    lines = spark.createDataFrame(rows, LANDED_SCHEMA)
    path = os.path.join(scratch_dir, "rfm_csv")
    out = rfm.rfm(lines, "2010-12-11 00:00:00", csv_path=path)
    back = spark.read.option("header", True).schema(out.schema).csv(path)
    assert back.columns == ["customer_id", "recency", "frequency", "monetary", "segment"]
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, out.collect()))


def test_feed_merge_through_snapshot_table_replays_as_no_op(spark, data_root, scratch_dir):
    from lifelens.plans import feed

    data_dir = os.path.join(data_root, "sf0.001")
    table = os.path.join(scratch_dir, "lines")
    first = sorted(map(tuple, feed.run_line_feed_upsert(spark, data_dir, table).collect()))
    again = sorted(map(tuple, feed.run_line_feed_upsert(spark, data_dir, table).collect()))
    direct = sorted(map(tuple, feed.run_line_feed_upsert(spark, data_dir).collect()))
    assert first == again == direct


def test_dated_report_rerun_replaces_the_day(spark, scratch_dir):
    from lifelens.sources.sinks import write_dated

    path = os.path.join(scratch_dir, "report")
    day1 = spark.createDataFrame([("a", 1, dt.date(2011, 12, 1))], "segment string, customers long, report_date date")
    day2 = spark.createDataFrame([("a", 2, dt.date(2011, 12, 2))], "segment string, customers long, report_date date")
    write_dated(day1, path)
    write_dated(day2, path)
    write_dated(day2, path)
    rows = sorted((r["report_date"], r["customers"]) for r in spark.read.parquet(path).collect())
    assert rows == [(dt.date(2011, 12, 1), 1), (dt.date(2011, 12, 2), 2)]


def test_a_commit_of_a_taken_version_fails_and_leaves_it_readable(spark, scratch_dir):
    table = SnapshotTable(spark, os.path.join(scratch_dir, "taken"))
    table.initialize(_lines(spark))
    with pytest.raises(Exception, match="exist"):
        table._commit(feed_ops.with_versions(_lines(spark).limit(1)), 0)
    assert table.read().count() == 3


def test_odd_cells_are_null_and_damaged_files_rejected(spark):
    # Made-up damage: cells that no number or date can hold, and broken compressed data.
    header = [("s", i) for i in range(8)]
    odd = [("NaN", "NaN"), ("INF", "INF"), ("1e300", "1e300"), ("40148.5", "5")]
    rows = [[("n", "1"), ("n", "2"), ("s", 8), ("n", "3"), ("n", day), ("n", "1"), ("n", customer), ("s", 9)] for day, customer in odd]
    good = make_workbook([("Year 2009-2010", [header, *rows])], STRINGS)
    packed = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(good)) as old, zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as new:
        for name in old.namelist():
            new.writestr(name, old.read(name))
    damaged = bytearray(packed.getvalue())
    at = damaged.index(b"xl/worksheets/sheet1.xml") + 24
    damaged[at : at + 20] = b"\xff" * 20
    files = [("a.xlsx", None, good), ("b.xlsx", None, bytes(damaged))]
    frame = spark.createDataFrame(files, "file_name string, modified_at timestamp_ntz, content binary")
    lines = sorted(wb.workbook_lines(frame).collect(), key=lambda r: r.row_number)
    assert [(r.invoice_date, r.customer_id) for r in lines] == [(None, None)] * 3 + [(dt.datetime(2009, 12, 1, 12), 5)]
    assert [r.file_name for r in wb.workbook_rejects(frame).collect()] == ["b.xlsx"]


def test_elapsed_days_ignore_clock_changes(spark):
    from lifelens.functions.expressions import as_timestamp_ntz, elapsed_days

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        days = elapsed_days(as_timestamp_ntz("2010-03-28 01:30:00"), as_timestamp_ntz("2010-03-29 01:30:00"))
        assert spark.range(1).select(days).first()[0] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_only_lines_that_may_have_a_change_are_marked(spark):
    ids = spark.range(0, 100_000, 50).withColumnRenamed("id", "line_id")
    marked = feed_ops.with_maybe_changed(spark.range(100_000).withColumnRenamed("id", "line_id"), ids).where("_maybe_changed")
    assert ids.join(marked, "line_id", "left_anti").isEmpty()
    assert marked.count() < 2100


def test_lines_without_a_change_are_told_apart_among_many_changes(spark):
    lines = spark.range(2_000_000).withColumnRenamed("id", "line_id")
    marked = feed_ops.with_maybe_changed(lines, lines.where("line_id % 2 = 0"))
    counts = {r.odd: r.maybe for r in marked.groupBy(F.expr("line_id % 2 = 1").alias("odd")).agg(F.count_if("_maybe_changed").alias("maybe")).collect()}
    assert counts[False] == 1_000_000
    assert counts[True] < 5_000
