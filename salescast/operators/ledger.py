"""Invoice ledger operators: current revisions, the local calendar, validation and audits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.functions.values import decimal_sum, line_value, safe_ratio

LINE_COLUMNS = ["line_id", "revision", "invoice_no", "line_no", "company_code", "outlet_id",
                "customer_id", "item_code", "sales_date", "quantity", "net_gross_rate",
                "deleted_flag", "entered_at", "line_note"]

# A calendar above this many days is joined with a shuffle instead of a broadcast.
BROADCAST_DAYS_LIMIT = 2_000_000
# A dimension table above this many rows is joined with a shuffle instead of a broadcast.
BROADCAST_ROWS_LIMIT = 1_000_000


def current_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``: its highest revision, columns unchanged.

    Rows equal in (line_id, revision) are exact copies, so picking the first
    row of the highest revision is deterministic.  Idempotent: merging the
    output again, or the input plus already-merged rows, gives the same table.
    Spark keeps only the top row per line within each map task before the
    shuffle, so repeated copies of one line collapse before they move.
    """
    w = Window.partitionBy("line_id").orderBy(F.col("revision").desc())
    return (lines.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def duplicate_versions(lines: DataFrame) -> DataFrame:
    """(line_id, revision) pairs the ledger sent more than once, with their copy count."""
    return (lines.groupBy("line_id", "revision").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


class CalendarError(ValueError):
    """The local calendar has overlapping months, gaps or impossible month lengths."""


@dataclass
class CalendarLookup:
    """The local calendar exploded to one row per Gregorian day."""

    days: DataFrame
    n_days: int

    def with_month_number(self, number: Column) -> "CalendarLookup":
        """The same days with a running ``month_number``."""
        return CalendarLookup(self.days.withColumn("month_number", number), self.n_days)


def validate_calendar(calendar: DataFrame) -> int:
    """Reject a calendar whose months overlap, leave gaps or last outside 29..32 days.

    Returns the number of days the calendar covers.
    """
    months = calendar.select("period", "start_date", "n_days",
                             F.date_add("start_date", F.col("n_days")).alias("next_start"))
    stats = months.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("start_date").alias("n_starts"),
        F.sum(F.when(~F.col("n_days").between(29, 32) | F.col("n_days").isNull()
                     | F.col("start_date").isNull(), 1).otherwise(0)).alias("bad_length"),
        F.sum("n_days").alias("total_days"),
        F.min("start_date").alias("first"),
        F.max("next_start").alias("end"),
    ).first()
    if stats["n"] == 0:
        raise CalendarError("the calendar has no months")
    if stats["bad_length"]:
        raise CalendarError(f"{stats['bad_length']} months last outside 29 to 32 days")
    if stats["n_starts"] != stats["n"]:
        raise CalendarError("two months start on the same day")
    span = (stats["end"] - stats["first"]).days
    if span != stats["total_days"]:
        kind = "overlap" if stats["total_days"] > span else "leave gaps"
        raise CalendarError(f"calendar months {kind}: {stats['total_days']} days over a {span}-day span")
    # Equal span and total length with distinct starts can still hide one
    # overlap balancing one gap; every month but the last must be followed
    # by a month starting the day after it ends.
    starts = months.select(F.col("start_date").alias("next_start"))
    unfollowed = (months.filter(F.col("next_start") != F.lit(stats["end"]))
                  .join(starts, "next_start", "left_anti").limit(1).count())
    if unfollowed:
        raise CalendarError("calendar months leave gaps")
    return int(stats["total_days"])


def calendar_lookup(calendar: DataFrame) -> CalendarLookup:
    """Validate the calendar and explode it to (day, local year, month, day, period)."""
    n_days = validate_calendar(calendar)
    days = calendar.select(
        "period", "local_year", "local_month", "start_date", "n_days",
        F.posexplode(F.sequence(F.col("start_date"),
                                F.date_add("start_date", F.col("n_days") - 1))).alias("_pos", "day"),
    ).select(
        "day", "period", "local_year", "local_month",
        (F.col("_pos") + 1).cast("int").alias("local_day"),
        F.date_add("start_date", F.col("n_days") - 1).alias("month_last_day"),
    )
    return CalendarLookup(days=days, n_days=n_days)


def attach_local_month(df: DataFrame, lookup: CalendarLookup, date_col: str = "sales_date",
                       how: str = "left", columns: tuple[str, ...] = ("period",)) -> DataFrame:
    """Add the local-calendar columns of the day in ``date_col`` by an equi-join on the day.

    The day table is bounded by the calendar's span (about 365 rows a year),
    measured in ``calendar_lookup``; it is broadcast below the limit, so the
    fact table is never shuffled for this join.
    """
    days = lookup.days.select(F.col("day").alias("_cal_day"), *columns)
    if lookup.n_days <= BROADCAST_DAYS_LIMIT:
        days = F.broadcast(days)
    return df.join(days, F.col(date_col) == F.col("_cal_day"), how).drop("_cal_day")


def live(df: DataFrame) -> DataFrame:
    """Lines whose deleted flag is exactly ``N`` (no trimming or case folding)."""
    return df.filter(F.col("deleted_flag") == "N")


def with_line_value(df: DataFrame, name: str = "value") -> DataFrame:
    return df.withColumn(name, line_value())


def broadcast_if_small(dim: DataFrame, limit: int = BROADCAST_ROWS_LIMIT) -> DataFrame:
    """Broadcast a dimension table only after checking its row count."""
    return F.broadcast(dim) if dim.count() <= limit else dim


VALIDATION_RULES = ["no_company", "unknown_company", "no_date", "date_outside_calendar",
                    "bad_flag", "no_quantity", "no_rate"]


def validate_lines(current: DataFrame, companies: DataFrame, lookup: CalendarLookup) -> DataFrame:
    """Each current line with the first rule it fails, or ``valid``."""
    codes = broadcast_if_small(companies.select(F.col("company_code").alias("_known")).distinct())
    checked = current.join(codes, F.col("company_code") == F.col("_known"), "left")
    checked = attach_local_month(checked, lookup, columns=("period",))
    reason = (F.when(F.col("company_code").isNull(), "no_company")
              .when(F.col("_known").isNull(), "unknown_company")
              .when(F.col("sales_date").isNull(), "no_date")
              .when(F.col("period").isNull(), "date_outside_calendar")
              .when(~F.coalesce(F.col("deleted_flag").isin("N", "Y"), F.lit(False)), "bad_flag")
              .when(F.col("quantity").isNull(), "no_quantity")
              .when(F.col("net_gross_rate").isNull(), "no_rate")
              .otherwise("valid"))
    return checked.withColumn("reason", reason).drop("_known", "period")


def late_entries(lines: DataFrame, lookup: CalendarLookup) -> DataFrame:
    """Per company and local month: live original entries, and those entered after the month closed."""
    # Copies of a (line_id, revision) are identical, so filtering before the
    # de-duplication gives the same rows and lets the filters reach the scan.
    originals = live(lines.filter(F.col("revision") == 1)).filter(
        F.col("company_code").isNotNull() & F.col("sales_date").isNotNull())
    kept = originals.dropDuplicates(["line_id", "revision"])
    kept = attach_local_month(kept, lookup, how="inner", columns=("period", "month_last_day"))
    days_late = F.datediff(F.to_date("entered_at"), F.col("month_last_day"))
    late = days_late > 0
    return (kept.groupBy("company_code", "period").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(late, 1)).alias("n_late"),
        decimal_sum(F.when(late, line_value()).otherwise(F.lit(0))).alias("late_value"),
        F.coalesce(F.max(F.when(late, days_late)), F.lit(0)).cast("int").alias("max_days_late"),
    ))


def deletion_audit(current: DataFrame, lookup: CalendarLookup) -> DataFrame:
    """Per company and local month: all, live, deleted and other-flag lines, and deleted value."""
    kept = current.filter(F.col("company_code").isNotNull() & F.col("sales_date").isNotNull())
    kept = attach_local_month(kept, lookup, how="inner")
    flag = F.col("deleted_flag")
    deleted = F.coalesce(flag == "Y", F.lit(False))
    live_flag = F.coalesce(flag == "N", F.lit(False))
    return (kept.groupBy("company_code", "period").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(live_flag, 1)).alias("n_live"),
        F.count(F.when(deleted, 1)).alias("n_deleted"),
        F.count(F.when(~live_flag & ~deleted, 1)).alias("n_other"),
        decimal_sum(F.when(deleted, line_value()).otherwise(F.lit(0))).alias("deleted_value"),
    ).withColumn("deleted_share", safe_ratio(F.col("n_deleted"), F.col("n_lines"))))


def invoice_totals(current: DataFrame) -> DataFrame:
    """Per invoice with live lines: line count, quantity and value, and the first live line's header."""
    kept = live(current)
    first = F.min(F.struct("line_no", "line_id", "company_code", "outlet_id", "sales_date"))
    return (kept.groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").cast("decimal(38,2)").alias("quantity"),
        decimal_sum(line_value()).alias("value"),
        first.alias("_first"),
    ).select("invoice_no", "_first.company_code", "_first.outlet_id", "_first.sales_date",
             "n_lines", "quantity", "value"))
