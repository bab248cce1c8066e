import os

from pyspark.sql import functions as F

from lifelens.operators.feed import valid_records
from lifelens.plans import feed, refresh
from lifelens.plans.refresh import CustomerMetrics
from lifelens.plans.rfm import rfm_metrics
from lifelens.operators.cleaning import clean_lines
from lifelens.sources.tables import invoice_lines, line_feed


def _rows(df):
    return sorted(map(str, df.collect()))


def test_days_applied_in_any_portions_give_the_same_metrics(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    lines, valid = invoice_lines(spark, data_dir), valid_records(line_feed(spark, data_dir)).cache()
    at_once = CustomerMetrics(spark, f"{scratch_dir}/at_once")
    at_once.land(lines)
    at_once.refresh(lines, valid)
    in_portions = CustomerMetrics(spark, f"{scratch_dir}/in_portions")
    in_portions.land(lines)
    for end in ("2011-12-02", "2011-12-03", "2011-12-15", "2012-01-01"):
        in_portions.refresh(lines, valid.where(F.col("received_at") < F.lit(end).cast("timestamp_ntz")))
    want = _rows(at_once.changes())
    assert want and _rows(in_portions.changes()) == want

    # Repeating days, and landing again, changes nothing.
    in_portions.land(lines)
    in_portions.refresh(lines, valid)
    assert _rows(in_portions.changes()) == want

    merged = feed.run_line_feed_upsert(spark, data_dir).where("sheet = 'Year 2010-2011' OR sheet IS NULL")
    full = clean_lines(merged, "rfm").groupBy("customer_id").agg(F.max("invoice_date").alias("last_purchase"))
    full = full.join(rfm_metrics(clean_lines(merged, "rfm"), "2012-01-01"), "customer_id")
    columns = ["customer_id", "last_purchase", "frequency", F.round("monetary", 6).alias("monetary")]
    assert _rows(in_portions.current().select(*columns)) == _rows(full.select(*columns))


def test_a_stopped_refresh_is_done_again(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    lines, valid = invoice_lines(spark, data_dir), valid_records(line_feed(spark, data_dir))
    state = CustomerMetrics(spark, f"{scratch_dir}/state")
    state.land(lines)

    def stop(rows):
        raise RuntimeError("stopped")

    write, state.versions.write = state.versions.write, stop
    try:
        state.refresh(lines, valid)
    except RuntimeError:
        pass
    first = _rows(state.changes())
    state.versions.write = write
    state.refresh(lines, valid)
    assert first and _rows(state.changes()) == first


def test_a_feed_without_valid_records(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    lines, valid = invoice_lines(spark, data_dir), valid_records(line_feed(spark, data_dir))
    state = CustomerMetrics(spark, f"{scratch_dir}/state")
    state.land(lines)
    state.refresh(lines, valid.limit(0))
    assert state.changes().count() == 0 and state.current().count() > 0


def test_more_purchases_are_compared_in_more_tasks(spark, data_root, scratch_dir, monkeypatch):
    data_dir = os.path.join(data_root, "sf0.001")
    lines, valid = invoice_lines(spark, data_dir), valid_records(line_feed(spark, data_dir))
    changes = []
    for most in (100, 1_000_000):
        monkeypatch.setattr(refresh, "TASK_PURCHASES", most)
        state = CustomerMetrics(spark, f"{scratch_dir}/{most}")
        state.land(lines)
        state.refresh(lines, valid)
        changes.append(_rows(state.changes()))
    assert changes[0] and changes[0] == changes[1]
