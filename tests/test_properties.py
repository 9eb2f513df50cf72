"""General properties of the series operators on randomly generated series."""

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from oracle import normalised
from salescast.operators import features, scaling, splits
from salescast.operators.features import SERVING


def random_series(seed: int, n_series: int = 3) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    rows = []
    for sid in range(1, n_series + 1):
        start = 2070 * 12 + int(rng.integers(0, 24))
        length = int(rng.integers(5, 60))
        level = float(10 ** rng.integers(2, 9))
        for m in range(start, start + length):
            if rng.random() < 0.1:
                continue  # a missing month
            value = level * (1 + 0.3 * np.sin(2 * np.pi * (m % 12) / 12) + 0.1 * rng.normal())
            rows.append((sid, f"{m // 12:04d}-{m % 12 + 1:02d}", float(value)))
    return pd.DataFrame(rows, columns=["series_id", "period", "sales"])


def frame(spark, pdf):
    return spark.createDataFrame(pdf, "series_id long, period string, sales double")


def rows_of(df, key=("series_id", "period")):
    return normalised([tuple(r) for r in df.orderBy(*key).collect()])


@settings(max_examples=4, deadline=None)
@given(seed=st.integers(0, 10_000))
def test_order_and_partitioning_do_not_change_features(spark, seed):
    pdf = random_series(seed)
    base = features.feature_table(frame(spark, pdf), SERVING)
    shuffled = frame(spark, pdf.sample(frac=1.0, random_state=seed)).repartition(5)
    assert rows_of(base) == rows_of(features.feature_table(shuffled, SERVING))


@settings(max_examples=3, deadline=None)
@given(seed=st.integers(0, 10_000))
def test_adding_a_series_changes_no_other_series(spark, seed):
    pdf = random_series(seed, 2)
    extra = random_series(seed + 1, 1).assign(series_id=99)
    before = features.feature_table(frame(spark, pdf), SERVING)
    after = features.feature_table(frame(spark, pd.concat([pdf, extra])), SERVING).filter("series_id != 99")
    assert rows_of(before) == rows_of(after)
    cols = ["lag_1", "sales"]
    s1 = scaling.fit_standard(splits.time_split(before, 0.2).filter("split = 'train'"), cols).long()
    s2 = scaling.fit_standard(splits.time_split(after, 0.2).filter("split = 'train'"), cols).long()
    assert rows_of(s1, ("series_id", "feature")) == rows_of(s2, ("series_id", "feature"))


def test_changing_a_month_does_not_change_its_own_leak_free_features(spark):
    pdf = random_series(5, 1)
    target = pdf["period"].iloc[len(pdf) - 1]
    changed = pdf.copy()
    changed.loc[changed["period"] == target, "sales"] *= 10
    a = features.feature_table(frame(spark, pdf), SERVING).filter(f"period = '{target}'").drop("sales")
    b = features.feature_table(frame(spark, changed), SERVING).filter(f"period = '{target}'").drop("sales")
    assert a.count() == 1
    assert rows_of(a) == rows_of(b)
