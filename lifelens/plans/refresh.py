"""Customer metrics kept current from the daily line changes.

The stored state has three tables with one partition per day of changes:

* `versions`: the changed lines as each day left them;
* `purchases`: by how much each day changed the lines and the spend of a
  customer, an invoice and a time;
* `metrics`: the customers whose metrics a day changed, with the new values.

The landed lines are added up once, into a first partition.  From then on a
day looks up the earlier versions of its changed lines, turns old and new
versions into differences, and adds up purchases of the customers concerned
only.  A removed line may have been a customer's last or an invoice's only
one, which is why purchases are kept and not just the metrics.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifelens.functions.expressions import to_money
from lifelens.operators.cleaning import clean_lines
from lifelens.operators.feed import valid_records, with_maybe_changed
from lifelens.plans import feed
from lifelens.schema import LINE_COLUMNS, SHEET_2010
from lifelens.session import dealt, default_work_dir, materialize
from lifelens.sources.runs import DatedTable
from lifelens.sources.tables import invoice_lines, line_feed

METRIC_COLUMNS = ["customer_id", "last_purchase", "frequency", "monetary"]
# The partition of what was there before the first change.
LANDED = dt.date(1900, 1, 1)
# Spend that differs by less is the same.
LEAST_DIFFERENCE = 0.005
# Purchases whose customers are compared day by day in one task.
TASK_PURCHASES = 20_000

_LINE_TYPES = (
    "invoice string, stock_code string, description string, quantity double, invoice_date timestamp_ntz, price double, "
    "customer_id long, country string"
)
_KEY = ["customer_id", "invoice", "invoice_date"]


def _added_up(lines: DataFrame, *by: str) -> DataFrame:
    """Lines and spend per customer, invoice and time; each line counts `sign` times."""
    return clean_lines(lines, "rfm").groupBy(*by, *_KEY).agg(
        F.sum("sign").alias("lines"),
        F.sum(to_money(F.col("total_price")) * F.col("sign").cast("decimal(9,0)")).cast("decimal(38,8)").alias("spend"),
    )


def _metrics(purchases: DataFrame, *by: str) -> DataFrame:
    """Metrics per customer from purchases, which may hold several differences of one key."""
    keys = purchases.groupBy(*by, *_KEY).agg(F.sum("lines").alias("lines"), F.sum("spend").alias("spend"))
    held = F.col("lines") > 0
    return keys.groupBy(*by, "customer_id").agg(
        F.max(F.when(held, F.col("invoice_date"))).alias("last_purchase"),
        F.count_distinct(F.when(held, F.col("invoice"))).alias("frequency"),
        F.sum("spend").cast("decimal(38,8)").alias("monetary"),
    )


class CustomerMetrics:
    """Metrics of the customers of one sheet and of lines that only the change feed knows."""

    def __init__(self, spark: SparkSession, path: str, sheet: str = SHEET_2010):
        self.sheet = sheet
        self.versions = DatedTable(
            spark, f"{path}/versions", f"line_id long, received_at timestamp_ntz, feed_seq long, action string, {_LINE_TYPES}", "day"
        )
        self.purchases = DatedTable(
            spark,
            f"{path}/purchases",
            "customer_id long, invoice string, invoice_date timestamp_ntz, lines long, spend decimal(38,8)",
            "day",
        )
        self.metrics = DatedTable(
            spark, f"{path}/metrics", "customer_id long, last_purchase timestamp_ntz, frequency long, monetary double", "day"
        )

    def land(self, lines: DataFrame) -> None:
        """Add up the landed lines, unless that has been done."""
        if LANDED in self.metrics.dates():
            return
        own = lines.where(F.col("sheet") == F.lit(self.sheet)).withColumn("sign", F.lit(1))
        self.purchases.write(_added_up(own).withColumn("day", F.lit(LANDED)))
        landed = _metrics(self.purchases.read().where(F.col("day") == F.lit(LANDED)))
        self.metrics.write(landed.withColumns({"monetary": F.col("monetary").cast("double"), "day": F.lit(LANDED)}))

    def refresh(self, lines: DataFrame, valid: DataFrame) -> None:
        """Apply the valid feed records of all days that are not applied yet; days are applied once, in order.

        `lines` are the landed lines.  Run it after a day has ended: records
        dated on or before a day already applied change nothing.
        """
        known = self.versions.dates()
        day = F.to_date("received_at")
        due = valid.where(day > F.lit(known[-1])) if known else valid
        order = F.struct("received_at", "feed_seq")
        payload = F.struct("received_at", "feed_seq", "action", *LINE_COLUMNS)
        latest = due.groupBy("line_id", day.alias("day")).agg(F.max_by(payload, order).alias("c")).select("line_id", "day", "c.*")
        changed = materialize(latest)
        first = changed.agg(F.min("day")).first()[0]
        if first is None:
            return
        differences = materialize(self._differences(lines, changed, first))
        # Versions are written last: until they are, the days count as not applied, and a rerun replaces the rest.
        self.metrics.write(self._changed_metrics(differences, first))
        self.purchases.write(differences.select(*_KEY, "lines", "spend", "day"))
        self.versions.write(changed)

    def _differences(self, lines: DataFrame, changed: DataFrame, first: dt.date) -> DataFrame:
        """What each day's new line versions add to the purchases, and what the versions before them take away."""
        ids = changed.select("line_id").distinct()
        landed = with_maybe_changed(lines, ids).where("_maybe_changed").join(ids, "line_id", "left_semi").select("line_id", "sheet", *LINE_COLUMNS, F.lit("landed").alias("action"))
        earlier = self.versions.read().where(F.col("day") < F.lit(first)).drop("day").join(ids, "line_id", "left_semi")
        versions = changed.unionByName(earlier, allowMissingColumns=True).unionByName(landed, allowMissingColumns=True)
        of_line = Window.partitionBy("line_id")
        version = F.struct("action", *LINE_COLUMNS)
        before = F.lag(version).over(of_line.orderBy(F.asc_nulls_first("received_at"), F.asc_nulls_first("feed_seq")))
        is_landed = F.max(F.col("action") == "landed").over(of_line)
        in_sheet = F.max(F.coalesce(F.col("sheet") == F.lit(self.sheet), F.lit(False))).over(of_line)
        both = versions.select("day", version.alias("after"), before.alias("before"), (in_sheet | ~is_landed).alias("counts"))
        signed = both.where("day IS NOT NULL AND counts").select(
            "day",
            F.explode(
                F.array(
                    F.struct(F.lit(1).alias("sign"), F.col("after").alias("line")),
                    F.struct(F.lit(-1).alias("sign"), F.col("before").alias("line")),
                )
            ).alias("s"),
        )
        exists = signed.select("day", "s.sign", "s.line.*").where("action != 'delete'")
        return _added_up(exists, "day").where("lines != 0 OR spend != 0")

    def _changed_metrics(self, differences: DataFrame, first: dt.date) -> DataFrame:
        """New metrics of each day's changed customers."""
        customers = differences.select("customer_id").distinct()
        start = F.lit(first - dt.timedelta(days=1))
        stored = self.purchases.read().where(F.col("day") < F.lit(first)).join(customers, "customer_id", "left_semi")
        before = stored.groupBy(*_KEY).agg(F.sum("lines").alias("lines"), F.sum("spend").alias("spend"))
        purchases = materialize(before.where("lines != 0 OR spend != 0").withColumn("day", start).unionByName(differences))
        # Dealt by customer once, purchases stay where they are for all that follows.
        purchases = dealt(purchases, TASK_PURCHASES, "customer_id")
        asked = differences.select("customer_id", F.col("day").alias("change_date")).unionByName(
            customers.withColumn("change_date", start)
        ).distinct()
        upto = purchases.join(asked, "customer_id").where("day <= change_date")
        in_order = Window.partitionBy("customer_id").orderBy("change_date")

        def earlier(column: str, default: object) -> F.Column:
            return F.coalesce(F.lag(column).over(in_order), F.lit(default))

        compared = _metrics(upto, "change_date").select(
            "*",
            F.lag("last_purchase").over(in_order).alias("last_before"),
            earlier("frequency", 0).alias("frequency_before"),
            earlier("monetary", 0).alias("monetary_before"),
        )
        differs = (
            ~F.col("last_purchase").eqNullSafe(F.col("last_before"))
            | (F.col("frequency") != F.col("frequency_before"))
            | (F.abs(F.col("monetary") - F.col("monetary_before")) >= F.lit(LEAST_DIFFERENCE).cast("decimal(4,3)"))
        )
        changed = compared.where((F.col("change_date") > start) & differs).select(
            "customer_id", "last_purchase", "frequency", F.col("monetary").cast("double").alias("monetary"), F.col("change_date").alias("day")
        )
        # A few files for each day, not one from every task.
        return changed.hint("rebalance", "day")

    def changes(self) -> DataFrame:
        """One row per day and customer whose metrics changed on it."""
        return self.metrics.read().where(F.col("day") > F.lit(LANDED)).select(F.col("day").alias("change_date"), *METRIC_COLUMNS)

    def current(self) -> DataFrame:
        """The latest metrics of every customer with lines."""
        row = F.struct(*METRIC_COLUMNS[1:])
        latest = self.metrics.read().groupBy("customer_id").agg(F.max_by(row, "day").alias("m"))
        return latest.select("customer_id", "m.*").where("frequency > 0")


# -- jobs --------------------------------------------------------------------


def run_customer_metrics_refresh(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Customers whose purchase metrics each day of the change feed changed, with the new values.

    With `table_path` the state is kept there, and a later call applies only the days that followed.
    """
    state = CustomerMetrics(spark, table_path or default_work_dir(spark, "customer_metrics"))
    lines = invoice_lines(spark, data_dir)
    state.land(lines)
    state.refresh(lines, valid_records(line_feed(spark, data_dir)))
    return state.changes()


# -- the same result as DuckDB SQL over the views invoice_lines and line_feed, for tests --

CUSTOMER_METRICS_REFRESH_SQL = f"""
WITH v AS MATERIALIZED ({feed.LINE_FEED_VALIDATE_SQL}),
received AS (SELECT DISTINCT CAST(received_at AS DATE) AS day FROM v),
days AS (
  SELECT day, row_number() OVER (ORDER BY day) AS n
  FROM (SELECT day FROM received UNION ALL SELECT min(day) - 1 FROM received)
),
latest AS MATERIALIZED (
  SELECT * FROM (
    SELECT n, v.*, row_number() OVER (PARTITION BY n, line_id ORDER BY received_at DESC, feed_seq DESC) AS pos
    FROM days JOIN v ON CAST(v.received_at AS DATE) <= day
  ) WHERE pos = 1
),
state AS (
  SELECT d.n, l.invoice, l.stock_code, l.description, l.quantity, l.invoice_date, l.price, l.customer_id, l.country
  FROM days d CROSS JOIN invoice_lines l
  WHERE l.sheet = 'Year 2010-2011' AND NOT EXISTS (SELECT 1 FROM latest c WHERE c.n = d.n AND c.line_id = l.line_id)
  UNION ALL
  SELECT c.n, c.invoice, c.stock_code, c.description, c.quantity, c.invoice_date, c.price, c.customer_id, c.country
  FROM latest c LEFT JOIN invoice_lines l ON l.line_id = c.line_id
  WHERE c.action = 'upsert' AND (l.line_id IS NULL OR l.sheet = 'Year 2010-2011')
),
metrics AS MATERIALIZED (
  SELECT n, customer_id, max(invoice_date) AS last_purchase, count(DISTINCT invoice) AS frequency,
         sum(CAST(quantity * price AS DECIMAL(28,8))) AS monetary
  FROM state
  WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
    AND quantity IS NOT NULL AND NOT isnan(quantity) AND invoice_date IS NOT NULL
    AND price IS NOT NULL AND NOT isnan(price) AND customer_id IS NOT NULL AND country IS NOT NULL
    AND NOT contains(invoice, 'C')
  GROUP BY n, customer_id
),
compared AS (
  SELECT coalesce(a.n, b.n + 1) AS n, coalesce(a.customer_id, b.customer_id) AS customer_id,
         a.last_purchase, b.last_purchase AS last_before,
         coalesce(a.frequency, 0) AS frequency, coalesce(b.frequency, 0) AS frequency_before,
         coalesce(a.monetary, 0) AS monetary, coalesce(b.monetary, 0) AS monetary_before
  FROM metrics a FULL JOIN metrics b ON a.customer_id = b.customer_id AND a.n = b.n + 1
)
SELECT d.day AS change_date, c.customer_id, c.last_purchase, c.frequency, CAST(c.monetary AS DOUBLE) AS monetary
FROM compared c JOIN days d ON d.n = c.n
WHERE c.n > 1 AND (c.last_purchase IS DISTINCT FROM c.last_before OR c.frequency <> c.frequency_before
                   OR abs(c.monetary - c.monetary_before) >= 0.005)
"""
