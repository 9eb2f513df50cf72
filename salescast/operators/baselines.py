"""Baseline forecasts that need no fitted model, as per-series expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescast.functions import periods as P
from salescast.operators.features import calendar_lag


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def moving_average_forecast(clean: DataFrame, horizon: int = 6, window: int = 3, keys="series_id") -> DataFrame:
    """Recursive forecast: each step is the mean of the ``window`` latest values, forecasts included.

    Only each series' last ``window`` values are carried; the recursion runs
    as an ``aggregate`` over the steps.  Series shorter than the window get
    NULL forecasts.
    """
    k = _keys(keys)
    w = Window.partitionBy(*k).orderBy(F.col("period").desc())
    last = (clean.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= window)
            .groupBy(*k).agg(
                F.max(P.month_index("period")).alias("_last"),
                F.count(F.lit(1)).alias("_n"),
                F.array_sort(F.collect_list(F.struct(P.month_index("period").alias("i"),
                                                     F.col("sales").alias("v")))).alias("_tail")))
    recursion = (
        f"aggregate(sequence(1, {horizon}), "
        "named_struct('win', transform(_tail, r -> r.v), 'out', cast(array() as array<double>)), "
        f"(acc, s) -> transform(array(aggregate(acc.win, 0D, (a, x) -> a + x) / {window}), f -> "
        "named_struct('win', concat(slice(acc.win, 2, size(acc.win) - 1), array(f)), "
        "'out', concat(acc.out, array(f))))[0], acc -> acc.out)")
    forecasts = F.when(F.col("_n") >= window, F.expr(recursion))
    out = last.select(*k, "_last", forecasts.alias("_f"),
                      F.posexplode(F.sequence(F.lit(1), F.lit(horizon))).alias("_pos", "step"))
    return out.select(*k, F.col("step").cast("int"),
                      P.index_period(F.col("_last") + F.col("step")).alias("forecast_period"),
                      F.try_element_at("_f", F.col("step")).alias("forecast_sales"))


def seasonal_difference_forecast(clean: DataFrame, horizon: int = 6, season: int = 12,
                                 keys="series_id") -> DataFrame:
    """Forecast of the model with one ordinary and one seasonal difference and no other terms.

    ``y(P + h) = y(P + h - season) + y(P) - y(P - season)`` by calendar month;
    a step whose needed month is missing is NULL.
    """
    k = _keys(keys)
    indexed = clean.withColumn("midx", P.month_index("period"))
    w = Window.partitionBy(*k).orderBy(F.col("midx").desc())
    with_lag = indexed.select(*k, "midx", "sales", calendar_lag(season, k).alias("_y_prev_season"),
                              F.row_number().over(w).alias("_rn"))
    last = with_lag.filter(F.col("_rn") == 1).select(
        *k, F.col("midx").alias("_last"), F.col("sales").alias("_y_last"), "_y_prev_season")
    grid = last.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    grid = grid.withColumn("midx", F.col("_last") + F.col("step") - season)
    hist = indexed.select(*k, "midx", F.col("sales").alias("_y_base"))
    joined = grid.join(hist, [*k, "midx"], "left")
    forecast = F.col("_y_base") + F.col("_y_last") - F.col("_y_prev_season")
    return joined.select(*k, F.col("step").cast("int"),
                         P.index_period(F.col("_last") + F.col("step")).alias("forecast_period"),
                         forecast.alias("forecast_sales"))
