"""Small hand-made inputs with expected values worked out from the definitions."""

import datetime as dt
from decimal import Decimal

import pytest

from salescast.functions import periods as P
from salescast.operators import baselines, diagnostics, features, ledger, scaling, series, splits


def one_to_six(spark, sid=1):
    rows = [(sid, f"2081-{m:02d}", float(m)) for m in range(1, 7)]
    return spark.createDataFrame(rows, "series_id long, period string, sales double")


def by_period(df, col):
    return [r[col] for r in df.orderBy("period").collect()]


def approx(values, expected, tol=1e-6):
    assert len(values) == len(expected)
    for v, e in zip(values, expected):
        if e is None:
            assert v is None
        else:
            assert v == pytest.approx(e, abs=tol)


def test_correlogram_one_to_six(spark):
    corr = diagnostics.correlogram(one_to_six(spark), 3).orderBy("lag").collect()
    approx([r["acf"] for r in corr], [1, 0.5, 0.057143, -0.271429])
    approx([r["pacf_adjusted"] for r in corr], [1, 0.6, -0.428571, -0.6875])
    approx([r["pacf_plain"] for r in corr], [1, 0.5, -0.257143, -0.255245])
    sel = diagnostics.select_lags(diagnostics.correlogram(one_to_six(spark), 3), 0.2)
    assert [r["lag"] for r in sel.collect()] == [1]
    sel_abs = diagnostics.select_lags(diagnostics.correlogram(one_to_six(spark), 3), 0.2, absolute=True)
    assert sorted(r["lag"] for r in sel_abs.collect()) == [1, 2, 3]


def test_constant_series_gives_null_statistics(spark):
    df = spark.createDataFrame([(1, f"2081-{m:02d}", 5.0) for m in range(1, 9)],
                               "series_id long, period string, sales double")
    rows = diagnostics.correlogram(df, 3).collect()
    assert all(r["acf"] is None and r["pacf_adjusted"] is None for r in rows)


def test_rolling_means_with_and_without_current(spark):
    stats = features.rolling_window_stats(one_to_six(spark))
    approx(by_period(stats, "mean_3_incl"), [None, None, 2, 3, 4, 5])
    approx(by_period(stats, "mean_3_prior"), [None, None, None, 2, 3, 4])
    approx(by_period(stats, "std_6_incl")[-1:], [1.870829])


def test_lag_sequences(spark):
    seq = features.lag_sequences(one_to_six(spark), (1, 4)).orderBy("period").collect()
    assert [(list(r["x"]), r["y"]) for r in seq] == [([4.0, 1.0], 5.0), ([5.0, 2.0], 6.0)]


def test_scalers_and_splits(spark):
    df = one_to_six(spark)
    scaler = scaling.fit_standard(df, ["sales"])
    z = by_period(scaler.transform(df, suffix="_z"), "sales_z")
    approx(z[:1], [-1.463850])
    approx(by_period(scaling.minmax_columns(df), "scaled"), [0, 0.2, 0.4, 0.6, 0.8, 1])
    assert by_period(splits.time_split(df, 0.2), "split") == ["train"] * 4 + ["test"] * 2
    assert by_period(splits.contiguous_folds(df, 4), "fold") == [0, 0, 1, 1, 2, 3]


def test_moving_average_recursion(spark):
    out = baselines.moving_average_forecast(one_to_six(spark)).orderBy("step").collect()
    approx([r["forecast_sales"] for r in out], [5, 5.333333, 5.444444, 5.259259, 5.345679, 5.349794])
    assert [r["forecast_period"] for r in out] == ["2081-07", "2081-08", "2081-09", "2081-10", "2081-11",
                                                   "2081-12"]


def test_period_label_parsing(spark):
    raw = [" 2072-11 ", "2073-4", "2074/10", "2082-01-01", "N/A", "2080-13", "2080/1", "２０８０-01"]
    df = spark.createDataFrame([(r,) for r in raw], "period string")
    got = [r[0] for r in df.select(P.parse_period("period")).collect()]
    assert got == ["2072-11", "2073-04", "2074-10", "2082-01", None, None, None, None]


def test_history_payload_text(spark):
    df = spark.createDataFrame([(1, "2082-01", 1000.0), (1, "2081-12", 0.1), (1, "2082-02", 1.23456789012e9)],
                               "series_id long, period string, sales double")
    row = series.history_payload(df).collect()[0]
    assert row["date"] == ["2081-Chaitra", "2082-Baisakh", "2082-Jestha"]
    assert row["sales"] == ["0.1", "1000.0", "1234567890.12"]


def forecast_fixture(spark):
    values = [("2081-11", 10.0), ("2081-12", 20.0), ("2082-01", 30.0), ("2082-02", 40.0), ("2082-03", 50.0),
              ("2082-04", 90.0)]
    rows = [(7, i + 1, p, v, 1, "forest", dt.datetime(2081, 1, 1)) for i, (p, v) in enumerate(values)]
    return spark.createDataFrame(
        rows, "series_id long, step int, forecast_period string, forecast_sales double, run_id long, "
              "model_name string, run_at timestamp_ntz")


QUESTIONS = [
    (1, "What is the sales of 11th month?", "unknown", None),
    (2, "What is the forecasted sales of 2082-01?", "point", 30.0),
    (3, "Give me the average sales from 11 to 04.", "average", 50.0),
    (4, "Give me the average sales of 2082 Baisakh.", "point", 30.0),
    (5, "sales for 2082-4", "point", 90.0),
    (6, "baisakh 2082", "unknown", None),
    (7, "mean of jeth and asar and jestha", "average", 45.0),
    (8, "average of kartik", "average", None),
    (9, "2083-01", "point", None),
    (10, "2082 sales", "invalid_month", None),
    (11, None, "unknown", None),
]


def question_frame(spark):
    rows = [(qid, 7, dt.datetime(2025, 1, 1), text, None, None) for qid, text, _, _ in QUESTIONS]
    return spark.createDataFrame(rows, "question_id long, series_id long, asked_at timestamp_ntz, "
                                       "query_text string, from_period string, to_period string")


def test_calendar_rejects_overlaps_gaps_and_lengths(spark):
    schema = "period string, local_year int, local_month int, start_date date, n_days int"
    good = [("2081-01", 2081, 1, dt.date(2024, 4, 13), 31), ("2081-02", 2081, 2, dt.date(2024, 5, 14), 32)]
    assert ledger.validate_calendar(spark.createDataFrame(good, schema)) == 63
    overlap = [good[0], ("2081-02", 2081, 2, dt.date(2024, 5, 13), 32)]
    gap = [good[0], ("2081-02", 2081, 2, dt.date(2024, 5, 16), 32)]
    too_long = [("2081-01", 2081, 1, dt.date(2024, 4, 13), 33)]
    for bad in (overlap, gap, too_long):
        with pytest.raises(ledger.CalendarError):
            ledger.validate_calendar(spark.createDataFrame(bad, schema))


def test_series_helpers(spark):
    df = one_to_six(spark)
    assert by_period(series.head(df, 2), "sales") == [1.0, 2.0]
    fiscal = [r["period"] for r in series.sort_series(df, fiscal=True).collect()]
    assert fiscal == ["2081-01", "2081-02", "2081-03", "2081-04", "2081-05", "2081-06"]
    future = spark.createDataFrame([(1, "2081-07")], "series_id long, period string")
    extended = series.extend_series(df, future)
    assert extended.count() == 7 and extended.filter("sales IS NULL").count() == 1
    preds = spark.createDataFrame([(1, "2081-06", "forest", 5.5), (1, "2081-06", "sarima", 6.5)],
                                  "series_id long, period string, model string, prediction double")
    side = {r["period"]: r for r in series.actual_vs_forecast(df, preds, ["forest", "sarima"]).collect()}
    assert side["2081-06"]["forest"] == 5.5 and side["2081-06"]["sarima"] == 6.5
    assert side["2081-01"]["forest"] is None


def test_missing_months_and_extent(spark):
    df = spark.createDataFrame([(1, "2081-11", 1.0), (1, "2082-02", 2.0), (2, "2081-01", 3.0)],
                               "series_id long, period string, sales double")
    assert sorted(r["period"] for r in series.missing_months(df).collect()) == ["2081-12", "2082-01"]
    raw = spark.createDataFrame(
        [(1, "06", "2081-11", 1.0, dt.datetime(2082, 1, 1)), (1, "06", "2081-11", 2.0, dt.datetime(2082, 2, 1)),
         (1, "06", "N/A", 3.0, dt.datetime(2082, 1, 1)), (1, "06", "2081/12", float("nan"), dt.datetime(2082, 1, 1))],
        "series_id long, company_code string, period string, sales double, loaded_at timestamp_ntz")
    clean, quarantine = series.clean_series(raw)
    assert [(r["period"], r["sales"]) for r in clean.collect()] == [("2081-11", 2.0)]
    assert quarantine.count() == 1
    ext = series.series_extent(raw).collect()[0]
    assert (ext["n_months"], ext["n_bad_labels"], ext["n_restated"], ext["n_incomplete"]) == (1, 1, 1, 1)


def test_validation_rules_in_order(spark):
    # A made-up two-month calendar and company list for the rules.
    cal = spark.createDataFrame([("2081-01", 2081, 1, dt.date(2024, 4, 13), 31),
                                 ("2081-02", 2081, 2, dt.date(2024, 5, 14), 32)],
                                "period string, local_year int, local_month int, start_date date, n_days int")
    companies = spark.createDataFrame([("06", "A", "G06", dt.date(2000, 1, 1), True)],
                                      "company_code string, company_name string, reporting_group string, "
                                      "opened_on date, is_active boolean")
    inside, outside = dt.date(2024, 5, 1), dt.date(2030, 1, 1)
    cases = [(1, None, inside, "N", 1, 1, "no_company"), (2, " 06", inside, "N", 1, 1, "unknown_company"),
             (3, "06", None, "N", 1, 1, "no_date"), (4, "06", outside, "N", 1, 1, "date_outside_calendar"),
             (5, "06", inside, "N ", 1, 1, "bad_flag"), (6, "06", inside, None, 1, 1, "bad_flag"),
             (7, "06", inside, "Y", None, 1, "no_quantity"), (8, "06", inside, "N", 1, None, "no_rate"),
             (9, "06", inside, "Y", 1, 1, "valid")]
    def dec(v):
        return None if v is None else Decimal(v)

    rows = [(lid, 1, "SI-1", 1, code, 1, 1, "ITM-1", day, dec(q), dec(r), flag, dt.datetime(2024, 6, 1), None)
            for lid, code, day, flag, q, r, _ in cases]
    lines = spark.createDataFrame(rows, ledger_schema())
    got = {r["line_id"]: r["reason"] for r in
           ledger.validate_lines(lines, companies, ledger.calendar_lookup(cal)).collect()}
    assert got == {lid: reason for lid, *_, reason in cases}


def ledger_schema():
    from salescast.sources.tables import INVOICE_LINES
    return INVOICE_LINES


def test_selected_lag_values_and_pooled_lags(spark):
    """Lags count rows, not months, and the pooled set says how many series chose each lag."""
    months = ["2081-01", "2081-02", "2081-04", "2081-05"]
    series_rows = spark.createDataFrame([(1, m, float(i)) for i, m in enumerate(months)], "series_id long, period string, sales double")
    got = {(r.period, r.lag): r.value for r in features.selected_lag_values(series_rows, [2, 1]).collect()}
    assert got == {(m, k): float(i - k) if i >= k else None for i, m in enumerate(months) for k in (1, 2)}
    chosen = spark.createDataFrame([(1, 1), (1, 12), (2, 12), (2, 12)], "series_id long, lag int")
    assert sorted(map(tuple, diagnostics.merge_lag_sets(chosen).collect())) == [(1, 1), (12, 2)]
