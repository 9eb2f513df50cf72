"""Per-series scalers fitted with aggregates and applied with a join on the series key.

MLlib's scalers work on a whole column; here each series gets its own mean
and scale, so series at very different levels can share one pooled model.
The fitted table has one row per series; it is joined (not broadcast) because
it grows with the number of series, and AQE broadcasts it when it is small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


@dataclass
class SeriesScaler:
    """Per-series ``offset`` and ``scale`` for each column: ``z = (x - offset) / scale``."""

    table: DataFrame  # keys, then <col>__offset and <col>__scale for each column
    columns: list[str]
    keys: list[str]

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Replace (or, with ``suffix``, add) each column by its scaled value.

        Series missing from the fitted table get offset 0 and scale 1.
        """
        joined = df.join(self.table, self.keys, "left")
        for c in self.columns:
            off = F.coalesce(F.col(f"{c}__offset"), F.lit(0.0))
            scale = F.coalesce(F.col(f"{c}__scale"), F.lit(1.0))
            joined = joined.withColumn(f"{c}{suffix}", (F.col(c).cast("double") - off) / scale)
        return joined.drop(*[f"{c}__offset" for c in self.columns], *[f"{c}__scale" for c in self.columns])

    def inverse(self, df: DataFrame, column: str, fitted_as: str, output: str | None = None) -> DataFrame:
        """Map ``column`` (scaled like ``fitted_as``) back to original units."""
        t = self.table.select(*self.keys, F.col(f"{fitted_as}__offset").alias("_off"),
                              F.col(f"{fitted_as}__scale").alias("_scale"))
        out = df.join(t, self.keys, "left")
        value = F.col(column) * F.coalesce("_scale", F.lit(1.0)) + F.coalesce("_off", F.lit(0.0))
        return out.withColumn(output or column, value).drop("_off", "_scale")

    def long(self, offset_name: str = "mean") -> DataFrame:
        """One row per (series, feature) with its offset and scale, for saving and reports."""
        pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"{c}__offset").alias("offset"),
                                   F.col(f"{c}__scale").alias("scale")) for c in self.columns])
        return (self.table.select(*self.keys, F.explode(pairs).alias("_p"))
                .select(*self.keys, "_p.feature", F.col("_p.offset").alias(offset_name), "_p.scale"))

    @staticmethod
    def from_long(long_df: DataFrame, keys: list[str], columns: list[str],
                  offset_name: str = "mean") -> "SeriesScaler":
        aggs = []
        for c in columns:
            aggs.append(F.max(F.when(F.col("feature") == c, F.col(offset_name))).alias(f"{c}__offset"))
            aggs.append(F.max(F.when(F.col("feature") == c, F.col("scale"))).alias(f"{c}__scale"))
        return SeriesScaler(long_df.groupBy(*keys).agg(*aggs), list(columns), list(keys))


def fit_standard(train: DataFrame, columns: list[str], keys="series_id") -> SeriesScaler:
    """Mean and population deviation per series over ``train``; a zero deviation becomes 1."""
    k = _keys(keys)
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs.append(F.avg(x).alias(f"{c}__offset"))
        sd = F.stddev_pop(x)
        aggs.append(F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd).alias(f"{c}__scale"))
    return SeriesScaler(train.groupBy(*k).agg(*aggs), list(columns), k)


def fit_minmax(train: DataFrame, columns: list[str], keys="series_id") -> SeriesScaler:
    """Minimum and range per series; a zero range becomes 1 (so a constant maps to 0)."""
    k = _keys(keys)
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        rng = F.max(x) - F.min(x)
        aggs.append(F.min(x).alias(f"{c}__offset"))
        aggs.append(F.when(rng == 0, F.lit(1.0)).otherwise(rng).alias(f"{c}__scale"))
    return SeriesScaler(train.groupBy(*k).agg(*aggs), list(columns), k)


def minmax_columns(df: DataFrame, column: str = "sales", keys="series_id") -> DataFrame:
    """``lo``, ``hi`` and ``scaled`` over all rows of each series, as window aggregates (no join)."""
    w = Window.partitionBy(*_keys(keys))
    lo, hi = F.min(column).over(w), F.max(column).over(w)
    out = df.withColumn("lo", lo).withColumn("hi", hi)
    scaled = F.when(F.col("hi") == F.col("lo"), F.lit(0.0)).otherwise(
        (F.col(column) - F.col("lo")) / (F.col("hi") - F.col("lo")))
    return out.withColumn("scaled", scaled)
