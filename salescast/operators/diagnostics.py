"""Series diagnostics: autocorrelation, partial autocorrelation and lag selection.

Each series is gathered into one array of its values in period order (bounded
by the series' length in months), and ACF, both PACF variants and the
confidence bands are computed with SQL higher-order functions on that array,
so the work stays in the JVM and runs in parallel across series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.functions import periods as P

Z_95 = 1.959964


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _pacf_expr(r: str, k_max: str) -> str:
    """Durbin-Levinson recursion over the autocorrelations in array ``r`` (r[0] = 1).

    Returns an array of partial autocorrelations for lags 0..k_max.
    """
    num = f"aggregate(transform(acc.phi, (p, i) -> p * {r}[k - 1 - i]), 0D, (a, x) -> a + x)"
    den = f"aggregate(transform(acc.phi, (p, i) -> p * {r}[i + 1]), 0D, (a, x) -> a + x)"
    pkk = f"try_divide({r}[k] - {num}, 1D - {den})"
    step = (f"transform(array({pkk}), pk -> named_struct("
            f"'phi', concat(transform(acc.phi, (p, i) -> p - pk * acc.phi[k - 2 - i]), array(pk)), "
            f"'out', concat(acc.out, array(pk))))[0]")
    return (f"IF({k_max} < 1, array(1D), aggregate(sequence(1, {k_max}), "
            f"named_struct('phi', cast(array() as array<double>), 'out', array(1D)), "
            f"(acc, k) -> {step}, acc -> acc.out))")


def correlogram(series: DataFrame, nlags: int = 13, keys="series_id", value: str = "sales",
                period: str = "period") -> DataFrame:
    """ACF, adjusted and plain PACF and 95% bands for lags 0..min(nlags, n - 1) of every series.

    Lags are by rows in period order.  PACF is NULL where 2k > n; a constant
    series gets NULL statistics.
    """
    k = _keys(keys)
    arrays = (series.groupBy(*k)
              .agg(F.array_sort(F.collect_list(F.struct(P.month_index(period).alias("i"),
                                                        F.col(value).cast("double").alias("v"))))
                   .alias("_rows"))
              .select(*k, F.expr("transform(_rows, r -> r.v)").alias("y")))
    stats = (arrays
             .withColumn("n", F.size("y"))
             .withColumn("mu", F.expr("aggregate(y, 0D, (a, x) -> a + x) / n"))
             .withColumn("d", F.expr("transform(y, x -> x - mu)"))
             .withColumn("ss", F.expr("aggregate(d, 0D, (a, x) -> a + x * x)"))
             .withColumn("L", F.least(F.lit(nlags), F.col("n") - 1))
             .withColumn("acf", F.expr(
                 "IF(array_max(y) = array_min(y), NULL, transform(sequence(0, L), k -> "
                 "aggregate(sequence(k, n - 1), 0D, (a, t) -> a + d[t] * d[t - k]) / ss))"))
             .withColumn("K", F.least(F.col("L"), F.floor(F.col("n") / 2).cast("int")))
             .withColumn("r_adj", F.expr("transform(acf, (x, j) -> IF(j = 0, 1D, x * n / (n - j)))"))
             .withColumn("pacf_adj", F.expr(_pacf_expr("r_adj", "K")))
             .withColumn("pacf_plain", F.expr(_pacf_expr("acf", "K")))
             .withColumn("acf_band", F.expr(
                 f"IF(acf IS NULL, NULL, transform(sequence(0, L), k -> IF(k = 0, 0D, {Z_95} * "
                 "sqrt((1 + 2 * aggregate(slice(acf, 2, k - 1), 0D, (a, x) -> a + x * x)) / n))))")))
    rows = stats.select(*k, "n", "acf", "pacf_adj", "pacf_plain", "acf_band",
                        F.explode(F.sequence(F.lit(0), F.col("L"))).alias("lag"))
    return rows.select(
        *k, F.col("lag").cast("int"),
        F.try_element_at("acf", F.col("lag") + 1).alias("acf"),
        F.when(F.col("acf").isNotNull(), F.try_element_at("pacf_adj", F.col("lag") + 1)).alias("pacf_adjusted"),
        F.when(F.col("acf").isNotNull(), F.try_element_at("pacf_plain", F.col("lag") + 1)).alias("pacf_plain"),
        F.try_element_at("acf_band", F.col("lag") + 1).alias("acf_band"),
        F.when(F.col("lag") == 0, F.lit(0.0)).otherwise(F.lit(Z_95) / F.sqrt("n")).alias("pacf_band"),
    )


def select_lags(corr: DataFrame, threshold: float = 0.2, max_lag: int = 13, absolute: bool = False,
                keys="series_id") -> DataFrame:
    """Lags 1..max_lag whose ACF or adjusted PACF exceeds the threshold (signed by default)."""
    acf, pacf = F.col("acf"), F.col("pacf_adjusted")
    if absolute:
        acf, pacf = F.abs(acf), F.abs(pacf)
    by_acf = F.coalesce(acf > threshold, F.lit(False))
    by_pacf = F.coalesce(pacf > threshold, F.lit(False))
    return (corr.filter((F.col("lag") >= 1) & (F.col("lag") <= max_lag))
            .select(*_keys(keys), "lag", by_acf.alias("by_acf"), by_pacf.alias("by_pacf"))
            .filter(F.col("by_acf") | F.col("by_pacf")))


def merge_lag_sets(selected: DataFrame, keys="series_id") -> DataFrame:
    """Distinct union of all series' lags, with how many series chose each."""
    return selected.groupBy("lag").agg(F.count_distinct(*_keys(keys)).alias("n_series"))
