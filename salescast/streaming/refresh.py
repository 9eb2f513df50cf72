"""Company monthly sales kept current from batches of line versions.

The state is the current version of every line, narrowed to what the totals need and
kept in buckets of neighbouring line numbers, and the totals per (company, month).
Applying a batch:

1. reads only the buckets that the batch's lines fall into, and writes them anew with each line's
   highest revision (so repeats and stale versions change no line);
2. adds what these buckets now contribute to the totals and takes off what they did before.

One commit marker naming the buckets, the totals, the batch id and the high-water mark is
written last.  A stop before the marker leaves the previous state in force; replaying a
committed batch id is skipped.  Replaying an uncommitted one recomputes it from the same inputs.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.functions.values import decimal_sum, line_value
from salescast.operators.ledger import CalendarLookup, attach_local_month
from salescast.session import join_path
from salescast.sources import buckets, store

STATE_SCHEMA = ("line_id bigint, revision int, company_code string, period string, "
                "value decimal(27,4), counted boolean")
TOTALS_SCHEMA = "company_code string, period string, sales decimal(38,4), n_lines bigint"


def line_state(lines: DataFrame, lookup: CalendarLookup) -> DataFrame:
    """The highest revision per line in ``lines``, with its month, value and whether it counts."""
    w = Window.partitionBy("line_id").orderBy(F.col("revision").desc())
    top = lines.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    top = attach_local_month(top, lookup, how="left")
    counted = ((F.col("deleted_flag") == "N") & F.col("company_code").isNotNull()
               & F.col("sales_date").isNotNull() & F.col("period").isNotNull())
    return top.select("line_id", "revision", "company_code", "period",
                      line_value().cast("decimal(27,4)").alias("value"),
                      F.coalesce(counted, F.lit(False)).alias("counted"))


def contribution(state: DataFrame, sign: int) -> DataFrame:
    """What each counted line adds to the totals (``sign`` 1) or takes off them (-1)."""
    return state.filter("counted").select("company_code", "period", (F.col("value") * sign).cast("decimal(38,4)").alias("sales"),
                                          F.lit(sign).cast("bigint").alias("n_lines"))


class MonthlySalesState:
    """Committed line state and monthly totals under ``root``."""

    def __init__(self, spark: SparkSession, root: str, lookup: CalendarLookup, width: int = buckets.BUCKET_KEYS):
        self.spark = spark
        self.root = root
        self.lookup = lookup
        self.width = width  # line numbers in a bucket; the same whenever a state is opened

    def marker(self) -> dict | None:
        text = store.read_text(self.spark, join_path(self.root, "_BUCKETS.json"))
        return json.loads(text) if text else None

    def lines(self) -> DataFrame:
        return buckets.read_buckets(self.spark, (self.marker() or {}).get("lines", {}), STATE_SCHEMA)

    def totals(self) -> DataFrame:
        m = self.marker()
        if m is None or m["totals"] is None:
            return self.spark.createDataFrame([], TOTALS_SCHEMA)
        return self.spark.read.parquet(m["totals"])

    def high_water_mark(self):
        m = self.marker()
        return None if m is None else m.get("mark")

    def applied(self, batch_id: int) -> bool:
        m = self.marker()
        return m is not None and batch_id in set(m.get("batches", []))

    def apply(self, batch: DataFrame, batch_id: int | None = None, mark=None) -> bool:
        """Fold one batch of line versions into the state; False when it was already applied."""
        if batch_id is not None and self.applied(batch_id):
            return False
        previous = self.marker()
        folders = dict(previous["lines"]) if previous else {}
        totals = previous["totals"] if previous else None
        touched = buckets.buckets_in(batch, "line_id", self.width)
        if touched:
            stored = buckets.read_buckets(self.spark, folders, STATE_SCHEMA, touched)
            merged = buckets.merge_buckets(stored, line_state(batch, self.lookup), join_path(self.root, "lines"), "line_id", "revision",
                                           self.width)
            folders |= merged
            new_totals = (self.totals().unionByName(contribution(buckets.read_buckets(self.spark, merged, STATE_SCHEMA), 1))
                          .unionByName(contribution(stored, -1)).groupBy("company_code", "period")
                          .agg(decimal_sum(F.col("sales")).alias("sales"), F.sum("n_lines").alias("n_lines")).filter("n_lines > 0"))
            totals = join_path(self.root, "totals", store.new_name("totals"))
            new_totals.write.parquet(totals)
        version = (previous["version"] + 1) if previous else 1
        batches = list(previous.get("batches", [])) if previous else []
        if batch_id is not None:
            batches.append(batch_id)
        marker = {"version": version, "lines": folders, "totals": totals, "batches": batches,
                  "mark": mark if mark is not None else (previous or {}).get("mark")}
        store.write_text(self.spark, join_path(self.root, "_BUCKETS.json"), json.dumps(marker, default=str))
        return True


def incremental_refresh(spark: SparkSession, lines: DataFrame, lookup: CalendarLookup, root: str,
                        n_batches: int = 4) -> DataFrame:
    """Process ``lines`` in batches of increasing ``entered_at`` after the stored high-water mark.

    Batch boundaries are approximate quantiles of ``entered_at`` among the
    rows after the mark (a handful of values reach the driver).  Each batch
    commits its totals and the new mark, so a rerun after a stop resumes from
    the mark without double counting.
    """
    state = MonthlySalesState(spark, root, lookup)
    mark = state.high_water_mark()
    pending = lines if mark is None else lines.filter(F.col("entered_at") > F.lit(mark).cast("timestamp_ntz"))
    epoch = F.unix_micros(F.col("entered_at").cast("timestamp"))
    probs = [i / n_batches for i in range(1, n_batches)]
    cuts = pending.select(epoch.alias("t")).approxQuantile("t", probs, 0.001) if probs else []
    top = pending.agg(F.max("entered_at")).first()[0]
    if top is None:
        return state.totals()
    bounds = sorted({int(c) for c in cuts if c is not None})
    lower = mark
    for cut in bounds + [None]:
        if cut is None:
            upper = top
        else:
            upper = spark.range(1).select(F.timestamp_micros(F.lit(cut)).cast("timestamp_ntz")).first()[0]
        batch = lines.filter(F.col("entered_at") <= F.lit(str(upper)).cast("timestamp_ntz"))
        if lower is not None:
            batch = batch.filter(F.col("entered_at") > F.lit(lower).cast("timestamp_ntz"))
        state.apply(batch, mark=str(upper))
        lower = str(upper)
    return state.totals()
