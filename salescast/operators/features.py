"""Feature tables over monthly series, built with window functions.

Two kinds of lag exist and both are kept:

* row lags (``lag(k)`` over the series' rows), as the training experiments use;
* calendar lags (the month exactly k months earlier, NULL when absent), as
  serving uses; a RANGE frame over the month index finds them without a join.

Every column of one feature table is computed over the same partitioning and
ordering, so the whole table costs one exchange and one sort.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.functions import periods as P


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def ordered(keys="series_id") -> Window:
    return Window.partitionBy(*_keys(keys)).orderBy("midx")


def calendar_lag(k: int, keys="series_id", value: str = "sales") -> Column:
    """The value exactly ``k`` calendar months earlier in the same series, NULL when absent."""
    return F.first(value).over(ordered(keys).rangeBetween(-k, -k))


def row_lag(k: int, keys="series_id", value: str = "sales") -> Column:
    return F.lag(value, k).over(ordered(keys))


def rolling(fn, n: int, include_current: bool, keys="series_id", value: str = "sales") -> Column:
    """``fn`` over the n rows ending at this row (or just before it); NULL until n rows exist."""
    frame = ordered(keys).rowsBetween(1 - n, 0) if include_current else ordered(keys).rowsBetween(-n, -1)
    return F.when(F.count(value).over(frame) == n, fn(value).over(frame))


def rolling_mean(n: int, include_current: bool, keys="series_id", value: str = "sales") -> Column:
    return rolling(F.avg, n, include_current, keys, value)


def rolling_std(n: int, include_current: bool, keys="series_id", value: str = "sales") -> Column:
    """Sample standard deviation (divisor n - 1) over the rolling frame."""
    return rolling(F.stddev_samp, n, include_current, keys, value)


@dataclass(frozen=True)
class FeatureSpec:
    """What a feature table holds; drives training and serving alike.

    ``lag_kind`` is ``calendar`` (month lookups) or ``rows``; rolling means are
    leak-free (earlier rows only) unless ``include_current`` is set.
    """

    calendar: tuple[str, ...] = ("year", "month", "quarter")
    lags: tuple[int, ...] = (1, 11, 12, 13)
    lag_kind: str = "calendar"
    rolling_means: tuple[int, ...] = (3, 6)
    rolling_stds: tuple[int, ...] = ()
    include_current: bool = False
    target: str = "sales"
    keys: tuple[str, ...] = field(default=("series_id",))

    @property
    def features(self) -> list[str]:
        return ([*self.calendar] + [f"lag_{k}" for k in self.lags]
                + [f"rolling_mean_{n}" for n in self.rolling_means]
                + [f"rolling_std_{n}" for n in self.rolling_stds])

    def to_json(self) -> dict:
        return {"calendar": list(self.calendar), "lags": list(self.lags), "lag_kind": self.lag_kind,
                "rolling_means": list(self.rolling_means), "rolling_stds": list(self.rolling_stds),
                "include_current": self.include_current, "target": self.target,
                "keys": list(self.keys), "features": self.features}

    @staticmethod
    def from_json(d: dict) -> "FeatureSpec":
        return FeatureSpec(calendar=tuple(d["calendar"]), lags=tuple(d["lags"]), lag_kind=d["lag_kind"],
                           rolling_means=tuple(d["rolling_means"]), rolling_stds=tuple(d["rolling_stds"]),
                           include_current=d["include_current"], target=d["target"], keys=tuple(d["keys"]))


# The serving preset: calendar parts, month lags 1, 11, 12, 13 and leak-free means of 3 and 6.
SERVING = FeatureSpec()

# The training-experiment preset: month, year, weekday, row lags 1, 2, 12 and
# rolling means of 3 and 6 that include the month being predicted.
TRAINING = FeatureSpec(calendar=("month", "year", "weekday"), lags=(1, 2, 12), lag_kind="rows",
                       rolling_means=(3, 6), include_current=True)


def calendar_column(part: str, period: str = "period") -> Column:
    month = P.period_month(period)
    return {"year": P.period_year(period), "month": month, "quarter": P.quarter_of(month),
            "weekday": P.label_weekday(period)}[part]


def feature_table(series: DataFrame, spec: FeatureSpec = SERVING, drop_incomplete: bool = True,
                  period: str = "period") -> DataFrame:
    """Calendar, lag and rolling columns for every series row; incomplete rows dropped.

    Output columns: keys, period, the spec's features in order, then the target.
    """
    keys = list(spec.keys)
    indexed = series.withColumn("midx", P.month_index(period))
    lag_fn = calendar_lag if spec.lag_kind == "calendar" else row_lag
    cols = [calendar_column(c, period).alias(c) for c in spec.calendar]
    cols += [lag_fn(k, keys, spec.target).alias(f"lag_{k}") for k in spec.lags]
    cols += [rolling_mean(n, spec.include_current, keys, spec.target).alias(f"rolling_mean_{n}")
             for n in spec.rolling_means]
    cols += [rolling_std(n, spec.include_current, keys, spec.target).alias(f"rolling_std_{n}")
             for n in spec.rolling_stds]
    out = indexed.select(*keys, period, *cols, spec.target)
    if drop_incomplete:
        out = out.na.drop(subset=spec.features)
    return out


def calendar_lag_lookup(clean: DataFrame, lags=(1, 11, 12, 13), keys="series_id") -> DataFrame:
    """Sales exactly k months earlier for each k, NULL when that month has no row."""
    indexed = clean.withColumn("midx", P.month_index("period"))
    cols = [calendar_lag(k, keys).alias(f"lag_{k}") for k in lags]
    out = indexed.select(*_keys(keys), "period", *cols)
    found = sum((F.col(f"lag_{k}").isNotNull().cast("int") for k in lags), F.lit(0))
    return out.withColumn("n_found", found.cast("int"))


def rolling_window_stats(clean: DataFrame, keys="series_id") -> DataFrame:
    """Means of 3 and 6 and the 6-row sample deviation, with and without the current row."""
    indexed = clean.withColumn("midx", P.month_index("period"))
    return indexed.select(
        *_keys(keys), "period",
        rolling_mean(3, True, keys).alias("mean_3_incl"),
        rolling_mean(6, True, keys).alias("mean_6_incl"),
        rolling_std(6, True, keys).alias("std_6_incl"),
        rolling_mean(3, False, keys).alias("mean_3_prior"),
        rolling_mean(6, False, keys).alias("mean_6_prior"),
        rolling_std(6, False, keys).alias("std_6_prior"))


def lag_sequences(clean: DataFrame, lags=(1, 11, 12), keys="series_id") -> DataFrame:
    """Recurrent-model samples: values ``lags`` rows back, newest first, and the target.

    The first ``max(lags)`` rows of a series give no sample.
    """
    indexed = clean.withColumn("midx", P.month_index("period"))
    w = ordered(keys)
    x = F.array(*[F.lag("sales", k).over(w) for k in lags])
    out = indexed.select(*_keys(keys), "period", x.alias("x"), F.col("sales").alias("y"),
                         F.row_number().over(w).alias("_t"))
    return out.filter(F.col("_t") > max(lags)).drop("_t")


def selected_lag_values(clean: DataFrame, lags: list[int], keys="series_id") -> DataFrame:
    """One row per series row and lag k: the value k rows earlier, NULL when fewer precede it.

    ``lags`` is a small, bounded list (lags 1 to 13 at most), so each lag is a
    window column and the rows come from one explode.
    """
    if not lags:
        schema = "series_id bigint, period string, lag int, value double"
        return clean.sparkSession.createDataFrame([], schema)
    indexed = clean.withColumn("midx", P.month_index("period"))
    w = ordered(keys)
    ks = sorted(int(k) for k in lags)
    wide = indexed.select(*_keys(keys), "period", *[F.lag("sales", k).over(w).alias(f"_lag_{k}") for k in ks])
    pairs = F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"_lag_{k}").alias("value")) for k in ks])
    return (wide.select(*_keys(keys), "period", F.explode(pairs).alias("_p"))
            .select(*_keys(keys), "period", F.col("_p.lag").cast("int").alias("lag"),
                    F.col("_p.value").alias("value")))


def seasonal_naive(clean: DataFrame, season: int = 12, keys="series_id") -> DataFrame:
    """Prediction = the same series' value exactly ``season`` months earlier, with the error."""
    indexed = clean.withColumn("midx", P.month_index("period"))
    pred = calendar_lag(season, keys)
    out = indexed.select(*_keys(keys), "period", "sales", pred.alias("prediction"))
    out = out.filter(F.col("prediction").isNotNull())
    err = F.col("sales") - F.col("prediction")
    return out.select("*", err.alias("error"), F.abs(err).alias("abs_error"))
