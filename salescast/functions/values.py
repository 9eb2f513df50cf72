"""Money and number expressions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUM_TYPE = T.DecimalType(38, 4)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_value(quantity="quantity", rate="net_gross_rate") -> Column:
    """``quantity * rate`` in exact decimal, 0 when either is NULL."""
    product = _col(quantity) * _col(rate)
    return F.coalesce(product, F.lit(0))


def decimal_sum(value: Column) -> Column:
    """Exact decimal sum typed as ``decimal(38,4)``."""
    return F.sum(value).cast(SUM_TYPE)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


@F.pandas_udf(T.StringType())
def plain_double_text(values: pd.Series) -> pd.Series:
    """Shortest plain decimal text that reads back as the same double.

    At least one digit follows the point and there is never an exponent, so
    1000 gives ``1000.0``.  The JVM's own double-to-text conversion switches to
    exponents above 10^7 and, on older runtimes, is not always shortest, so
    this small formatter runs on Arrow batches instead.
    """
    def fmt(x):
        if x is None or np.isnan(x):
            return None
        if np.isinf(x):
            return "Infinity" if x > 0 else "-Infinity"
        return np.format_float_positional(float(x), unique=True, trim="0")
    return pd.Series([fmt(x) for x in values], index=values.index, dtype=object)


def rescale_units(value, divisor: float) -> Column:
    """Sales in larger units, for example thousands, as double."""
    return _col(value).cast("double") / F.lit(float(divisor))
