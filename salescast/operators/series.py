"""Monthly series: cleaning extracts, views, extents and per-series summaries.

A series is the rows of one key (``series_id`` by default) ordered by
period.  Series are short (one row a month), so per-series windows and
arrays are bounded by the calendar, never by the data volume; the number of
series is what grows, and that is what the partitioning spreads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescast.functions import periods as P
from salescast.functions.values import plain_double_text
from salescast.session import ship_package

CLEAN_COLUMNS = ["series_id", "period", "company_code", "sales", "loaded_at"]


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def series_window(keys="series_id", order: str = "midx") -> Window:
    return Window.partitionBy(*_keys(keys)).orderBy(order)


def with_month_index(df: DataFrame, period: str = "period") -> DataFrame:
    return df.withColumn("midx", P.month_index(period))


def parse_labels(raw: DataFrame) -> DataFrame:
    """The raw extract with ``clean_period``: the normalised label, NULL when rejected."""
    return raw.withColumn("clean_period", P.parse_period("period"))


def latest_loads(parsed: DataFrame) -> DataFrame:
    """Per (series_id, clean_period), the row of the latest load; exact repeats collapse.

    Partitioning by series and month (not by series alone) spreads a heavily
    reloaded series over many tasks, and because only the first row per
    group is kept Spark trims each group to one row before the shuffle, so a
    group of copies never reaches one task whole.
    """
    w = Window.partitionBy("series_id", "clean_period").orderBy(
        F.col("loaded_at").desc(), F.col("period"), F.col("sales").desc_nulls_last())
    return (parsed.filter(F.col("clean_period").isNotNull())
            .withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn"))


def is_complete(sales: str = "sales"):
    return F.col(sales).isNotNull() & ~F.isnan(F.col(sales))


def clean_series(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean extracts into one row per (series_id, period), and the rejected-label quarantine.

    Labels are trimmed and accepted as YYYY-M, YYYY-MM, YYYY/MM or
    YYYY-MM-DD; the latest load of each month wins; months whose kept row has
    NULL or NaN sales are dropped.  Nothing is filled.
    """
    parsed = parse_labels(raw)
    quarantine = (parsed.filter(F.col("clean_period").isNull()).drop("clean_period")
                  .withColumn("reason", F.lit("unparseable_period")))
    latest = latest_loads(parsed)
    clean = (latest.filter(is_complete())
             .select("series_id", F.col("clean_period").alias("period"), "company_code", "sales",
                     "loaded_at"))
    return clean, quarantine


def series_extent(raw: DataFrame) -> DataFrame:
    """Per raw series: clean months, first and last month, inner gaps and extract problems."""
    parsed = parse_labels(raw)
    per_month = (parsed.filter(F.col("clean_period").isNotNull())
                 .groupBy("series_id", "clean_period")
                 .agg(F.count_distinct("loaded_at").alias("n_loads")))
    # The kept row per month is the latest load (see ``latest_loads``).
    kept = latest_loads(parsed).select("series_id", "clean_period", is_complete().alias("ok"))
    months = (per_month.join(kept, ["series_id", "clean_period"], "inner")
              .withColumn("midx", P.month_index("clean_period")))
    month_stats = months.groupBy("series_id").agg(
        F.count(F.when(F.col("ok"), 1)).alias("n_months"),
        F.min(F.when(F.col("ok"), F.col("clean_period"))).alias("first_period"),
        F.max(F.when(F.col("ok"), F.col("clean_period"))).alias("last_period"),
        (F.max(F.when(F.col("ok"), F.col("midx"))) - F.min(F.when(F.col("ok"), F.col("midx"))) + 1)
        .alias("_span"),
        F.count(F.when(F.col("n_loads") >= 2, 1)).alias("n_restated"),
        F.count(F.when(~F.col("ok"), 1)).alias("n_incomplete"),
    )
    bad = parsed.groupBy("series_id").agg(
        F.count(F.when(F.col("clean_period").isNull(), 1)).alias("n_bad_labels"))
    out = bad.join(month_stats, "series_id", "left")
    return out.select(
        "series_id",
        F.coalesce("n_months", F.lit(0)).cast("bigint").alias("n_months"),
        "first_period", "last_period",
        F.coalesce(F.col("_span") - F.col("n_months"), F.lit(0)).cast("bigint").alias("n_missing"),
        F.col("n_bad_labels").cast("bigint"),
        F.coalesce("n_restated", F.lit(0)).cast("bigint").alias("n_restated"),
        F.coalesce("n_incomplete", F.lit(0)).cast("bigint").alias("n_incomplete"),
    )


def missing_months(clean: DataFrame, keys="series_id") -> DataFrame:
    """Months absent from a series strictly between its first and last month."""
    k = _keys(keys)
    indexed = with_month_index(clean)
    bounds = indexed.groupBy(*k).agg(F.min("midx").alias("lo"), F.max("midx").alias("hi"))
    inner = (bounds.filter(F.col("hi") - F.col("lo") >= 2)
             .select(*k, F.explode(F.sequence(F.col("lo") + 1, F.col("hi") - 1)).alias("midx")))
    return (inner.join(indexed.select(*k, "midx"), [*k, "midx"], "left_anti")
            .select(*k, P.index_period("midx").alias("period")))


def fiscal_view(clean: DataFrame) -> DataFrame:
    """Year, month, fiscal-spelling month name, fiscal year and zero-based fiscal position."""
    year, month = P.period_year("period"), P.period_month("period")
    return clean.select(
        "series_id", "period", "sales", year.alias("year"), month.alias("month"),
        P.month_name(month, "fiscal").alias("month_name"),
        P.fiscal_year(year, month).alias("fiscal_year"),
        P.fiscal_position(month).alias("month_order"))


def fiscal_trend(view: DataFrame) -> DataFrame:
    """One row per (series, fiscal year) with the twelve months as columns in fiscal order.

    A conditional aggregate per month instead of ``pivot`` keeps it one
    hash aggregate with a fixed output schema.
    """
    order = [(m - 1 + 3) % 12 + 1 for m in range(1, 13)]  # months 4..12, 1..3
    cols = [F.max(F.when(F.col("month") == m, F.col("sales"))).alias(P.FISCAL_VIEW_NAMES[m - 1])
            for m in order]
    return view.groupBy("series_id", "fiscal_year").agg(
        *cols, F.count("sales").cast("int").alias("n_months"))


def calendar_parts(clean: DataFrame) -> DataFrame:
    month = P.period_month("period")
    return clean.select(
        "series_id", "period", P.label_date("period").alias("period_date"),
        P.period_year("period").alias("year"), month.alias("month"),
        P.quarter_of(month).alias("quarter"), P.label_weekday("period").alias("weekday"))


def display_labels(clean: DataFrame) -> DataFrame:
    month = P.period_month("period")
    return clean.select("series_id", "period", P.month_name(month, "history").alias("month_name"),
                        P.display_label("period", "history").alias("display_label"))


def recent(clean: DataFrame, n: int = 12, keys="series_id") -> DataFrame:
    """The ``n`` latest rows of each series; position 1 is the latest."""
    w = Window.partitionBy(*_keys(keys)).orderBy(F.col("period").desc())
    return (clean.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= n)
            .select(*_keys(keys), "period", "sales", F.col("position").cast("int")))


def restrict_periods(clean: DataFrame, start: str, end: str) -> DataFrame:
    """Rows whose period lies in [start, end], compared as year and month."""
    lo = int(start[:4]) * 12 + int(start[5:7]) - 1
    hi = int(end[:4]) * 12 + int(end[5:7]) - 1
    return clean.filter(P.month_index("period").between(lo, hi))


def trailing_state(clean: DataFrame, keys="series_id") -> DataFrame:
    """Per series: last month and value, means of the last 3 and 6 rows, history mean and length."""
    k = _keys(keys)
    w = Window.partitionBy(*k).orderBy(F.col("period").desc())
    ranked = clean.withColumn("_rn", F.row_number().over(w))
    return ranked.groupBy(*k).agg(
        F.max(F.when(F.col("_rn") == 1, F.col("period"))).alias("last_period"),
        F.max(F.when(F.col("_rn") == 1, F.col("sales"))).alias("last_sales"),
        F.avg(F.when(F.col("_rn") <= 3, F.col("sales"))).alias("mean_last_3"),
        F.avg(F.when(F.col("_rn") <= 6, F.col("sales"))).alias("mean_last_6"),
        F.avg("sales").alias("history_mean"),
        F.count(F.lit(1)).alias("n_months"),
    )


def history_payload(clean: DataFrame, keys="series_id") -> DataFrame:
    """Each series as parallel text arrays: ``YYYY-Name`` labels and sales as plain decimals."""
    k = _keys(keys)
    ship_package(clean.sparkSession)
    texts = clean.select(*k, "period", P.display_label("period", "history").alias("_label"),
                         plain_double_text(F.col("sales")).alias("_text"))
    grouped = texts.groupBy(*k).agg(
        F.array_sort(F.collect_list(F.struct("period", "_label", "_text"))).alias("_rows"))
    return grouped.select(*k, F.transform("_rows", lambda r: r["_label"]).alias("date"),
                          F.transform("_rows", lambda r: r["_text"]).alias("sales"))


def future_periods(clean: DataFrame, horizon: int = 6, keys="series_id") -> DataFrame:
    """The ``horizon`` months after each series' last month, with calendar parts."""
    k = _keys(keys)
    last = clean.groupBy(*k).agg(F.max(P.month_index("period")).alias("_last"))
    grid = last.select(*k, "_last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    period = P.index_period(F.col("_last") + F.col("step"))
    month = (F.pmod(F.col("_last") + F.col("step"), F.lit(12)) + 1).cast("int")
    return grid.select(*k, F.col("step").cast("int"), period.alias("period"),
                       F.floor((F.col("_last") + F.col("step")) / 12).cast("int").alias("year"),
                       month.alias("month"), P.quarter_of(month).alias("quarter"))


def sort_series(df: DataFrame, fiscal: bool = False, keys="series_id") -> DataFrame:
    """Output order: by series and period, or by series, fiscal year and fiscal position."""
    k = _keys(keys)
    if not fiscal:
        return df.orderBy(*k, "period")
    year, month = P.period_year("period"), P.period_month("period")
    return df.orderBy(*k, P.fiscal_year(year, month), P.fiscal_position(month))


def head(clean: DataFrame, n: int, keys="series_id") -> DataFrame:
    """The first ``n`` rows of each series by period."""
    w = Window.partitionBy(*_keys(keys)).orderBy("period")
    return clean.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def extend_series(history: DataFrame, future: DataFrame) -> DataFrame:
    """History followed by future rows; columns absent on one side become NULL."""
    return history.unionByName(future, allowMissingColumns=True)


def actual_vs_forecast(actuals: DataFrame, predictions: DataFrame, models: list[str],
                       keys="series_id") -> DataFrame:
    """Actual sales and each model's prediction side by side per series and period.

    ``predictions`` is long (keys, period, model, prediction); pivoting on the
    given model names keeps the output schema fixed and the pivot one aggregate.
    """
    k = _keys(keys)
    wide = predictions.groupBy(*k, "period").pivot("model", models).agg(F.first("prediction"))
    return actuals.select(*k, "period", F.col("sales").alias("actual")).join(wide, [*k, "period"], "left")
