"""Monthly sales aggregates from current invoice lines.

All aggregates are map-side combined by Spark (partial then final
aggregation), so a company holding a third of the ledger costs one partial
row per map task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescast.functions.periods import add_months_label, fiscal_year, period_month, period_year
from salescast.functions.values import decimal_sum, line_value, safe_ratio
from salescast.operators.ledger import CalendarLookup, attach_local_month, broadcast_if_small, live


def kept_company_lines(current: DataFrame, lookup: CalendarLookup, how: str = "inner",
                       columns: tuple[str, ...] = ("period",)) -> DataFrame:
    """Live current lines with a company and a sales date, tagged with their local month."""
    kept = live(current).filter(F.col("company_code").isNotNull() & F.col("sales_date").isNotNull())
    return attach_local_month(kept, lookup, how=how, columns=columns)


def company_monthly_sales(current: DataFrame, lookup: CalendarLookup) -> DataFrame:
    """Exact sales and line count per (company_code, period); months without lines give no row."""
    kept = kept_company_lines(current, lookup)
    return kept.groupBy("company_code", "period").agg(
        decimal_sum(line_value()).alias("sales"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def pooled_monthly_sales(current: DataFrame, lookup: CalendarLookup, companies: list[str]) -> DataFrame:
    """Sales of the listed companies pooled into one series by local month.

    Codes match exactly.  Lines with no sales date (or a date outside the
    calendar) form one row with a NULL month.
    """
    kept = live(current).filter(F.col("company_code").isin(*companies))
    kept = attach_local_month(kept, lookup, how="left")
    return kept.groupBy(F.col("period").alias("BS_YEAR_MONTH")).agg(
        decimal_sum(line_value()).alias("SALES_VALUE"))


def group_monthly_sales(current: DataFrame, lookup: CalendarLookup, companies: DataFrame) -> DataFrame:
    """Sales per (reporting_group, period), companies mapped by exact code."""
    groups = broadcast_if_small(companies.select("company_code", "reporting_group"))
    kept = kept_company_lines(current, lookup).join(groups, "company_code", "inner")
    return kept.groupBy("reporting_group", "period").agg(
        decimal_sum(line_value()).alias("sales"),
        F.count_distinct("company_code").alias("n_companies"),
    )


def outlet_monthly_series(current: DataFrame, lookup: CalendarLookup) -> DataFrame:
    """Sales (double) and distinct invoices per (company_code, outlet_id, period)."""
    kept = kept_company_lines(current, lookup).filter(F.col("outlet_id").isNotNull())
    return kept.groupBy("company_code", "outlet_id", "period").agg(
        decimal_sum(line_value()).cast("double").alias("sales"),
        F.count_distinct("invoice_no").alias("n_invoices"),
    )


def with_fiscal_year(df: DataFrame, period: str = "period") -> DataFrame:
    return df.withColumn("fiscal_year", fiscal_year(period_year(period), period_month(period)))


def fiscal_year_totals(monthly: DataFrame) -> DataFrame:
    """Per company and fiscal year: exact total, months present and growth over the year before."""
    totals = (with_fiscal_year(monthly).groupBy("company_code", "fiscal_year")
              .agg(F.sum("sales").cast("decimal(38,4)").alias("total"),
                   F.count(F.lit(1)).alias("n_months")))
    first_year = F.split_part(F.col("fiscal_year"), F.lit("-"), F.lit(1)).cast("int")
    prev = totals.select(
        "company_code",
        F.concat_ws("-", (first_year + 1).cast("string"), (first_year + 2).cast("string")).alias("fiscal_year"),
        F.col("total").alias("prev_total"))
    out = totals.join(prev, ["company_code", "fiscal_year"], "left")
    growth = F.when(F.col("prev_total") != 0,
                    F.try_divide(F.col("total").cast("double"), F.col("prev_total").cast("double")) - 1)
    return out.select("company_code", "fiscal_year", "total", "n_months", "prev_total",
                      growth.alias("growth"))


def year_over_year(monthly: DataFrame) -> DataFrame:
    """Each (company, period) against the same company's month exactly twelve months before."""
    prev = monthly.select("company_code", add_months_label("period", 12).alias("period"),
                          F.col("sales").alias("prev_sales"))
    out = monthly.join(prev, ["company_code", "period"], "inner")
    growth = F.when(F.col("prev_sales") != 0,
                    F.try_divide(F.col("sales").cast("double"), F.col("prev_sales").cast("double")) - 1)
    return out.select("company_code", "period", "sales", "prev_sales", growth.alias("growth"))


def top_outlets(outlet_monthly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling outlets per (company, fiscal year); ties by smaller outlet id.

    Outlet totals are aggregated first, so the ranking window sees one row
    per outlet and year rather than the ledger.
    """
    yearly = (with_fiscal_year(outlet_monthly)
              .groupBy("company_code", "fiscal_year", "outlet_id").agg(F.sum("sales").alias("sales")))
    w = Window.partitionBy("company_code", "fiscal_year").orderBy(F.col("sales").desc(), F.col("outlet_id"))
    return (yearly.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("company_code", "fiscal_year", F.col("rank").cast("int"), "outlet_id", "sales"))


def monthly_active_customers(current: DataFrame, lookup: CalendarLookup) -> DataFrame:
    """Exact distinct buying customers and walk-in lines per (company, period)."""
    kept = kept_company_lines(current, lookup)
    return kept.groupBy("company_code", "period").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.when(F.col("customer_id").isNull(), 1)).alias("walk_in_lines"),
    )


def approx_monthly_active_customers(current: DataFrame, lookup: CalendarLookup,
                                    rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per (company, period).

    A fixed-size sketch per group, merged map-side, so the cost stays one
    pass with no per-customer shuffle however large the ledger grows.
    """
    kept = kept_company_lines(current, lookup)
    return kept.groupBy("company_code", "period").agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers_est"))


def line_value_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of live line values per company, exact counts.

    ``percentile_approx`` keeps a bounded quantile summary per group (rank
    error about 1/accuracy), merged across partitions.
    """
    kept = live(current).filter(F.col("company_code").isNotNull() & F.col("quantity").isNotNull()
                                & F.col("net_gross_rate").isNotNull())
    value = (F.col("quantity") * F.col("net_gross_rate")).cast("double")
    q = F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy)
    return (kept.groupBy("company_code").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("company_code", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


MAX_AGE = 12  # months after a month's close for which its sales are followed


def sales_vintages(versions: DataFrame, lookup: CalendarLookup) -> DataFrame:
    """Company monthly sales as they were known when each month closed and up to a year later.

    A line version is in force from the day it was entered until a higher revision was, so each
    version adds to a range of ages and the ledger is grouped once, not once per age.
    Closes on or after the day of the latest entry are left out: more may still come in that day.
    """
    number = (F.col("local_year") * 12 + F.col("local_month")).cast("int")
    last_entry = versions.agg(F.max(F.to_date("entered_at"))).first()[0]
    span = lookup.days.agg(F.min("day"), F.max(F.when(F.col("month_last_day") < F.lit(last_entry), number))).first()
    columns = ["line_id", "revision", "company_code", "sales_date", "deleted_flag", "quantity", "net_gross_rate"]
    distinct = (versions.select(*columns, F.to_date("entered_at").alias("entered")).dropDuplicates(["line_id", "revision"]))
    higher = Window.partitionBy("line_id").orderBy(F.desc("revision"))
    ranged = (distinct.withColumn("replaced", F.min("entered").over(higher.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("latest", F.row_number().over(higher) == 1))
    numbered = lookup.with_month_number(number)
    dated = kept_company_lines(ranged, numbered, columns=("period", "month_number"))
    for name in ("entered", "replaced"):
        dated = (attach_local_month(dated.withColumnRenamed("month_number", "_sold"), numbered, name, columns=("month_number",))
                 .withColumnsRenamed({"month_number": f"{name}_month", "_sold": "month_number"}))
    # Days outside the calendar are before all its closes or after them.
    month_of = lambda name: F.coalesce(f"{name}_month", F.when(F.col(name) < F.lit(span[0]), 0).when(F.col(name).isNotNull(), 1_000_000))
    known = dated.select("company_code", "period", "month_number", "latest", line_value().alias("value"),
                         (month_of("entered") - F.col("month_number")).alias("first_age"),
                         F.coalesce(month_of("replaced") - F.col("month_number"), F.lit(1_000_000)).alias("end_age"))
    at_age = lambda age: (F.col("first_age") <= age) & (F.col("end_age") > age)
    sums = [part for age in range(MAX_AGE + 1) for part in (decimal_sum(F.when(at_age(age), F.col("value"))).alias(f"sales_{age}"),
                                                            F.count_if(at_age(age)).alias(f"lines_{age}"))]
    months = known.groupBy("company_code", "period", "month_number").agg(decimal_sum(F.when(F.col("latest"), F.col("value"))).alias("latest_sales"), *sums)
    ages = F.array(*[F.struct(F.lit(a).alias("age"), F.col(f"sales_{a}").alias("sales"), F.col(f"lines_{a}").alias("n_lines")) for a in range(MAX_AGE + 1)])
    return (months.select("company_code", "period", "month_number", "latest_sales", F.inline(ages))
            .where((F.col("n_lines") > 0) & (F.col("month_number") + F.col("age") <= F.lit(span[1])))
            .select("company_code", "period", "age", "sales", "n_lines", "latest_sales", safe_ratio(F.col("sales"), F.col("latest_sales")).alias("share_known")))
