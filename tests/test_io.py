"""Sinks and sources round-trip: what is written reads back the same."""

import json
import os
import tempfile

from pyspark.sql import types as T

from datasets import data_dir
from salescast.plans import sales_jobs
from salescast.sources import store, tables


def scratch(spark):
    return tempfile.mkdtemp(prefix="io-test-")


def test_marker_is_replaced(spark):
    path = "file:" + os.path.join(scratch(spark), "table", "_CURRENT.json")
    assert store.read_text(spark, path) is None
    for text in ("first", "zweite é\nline\n"):
        store.write_text(spark, path, text)
        assert store.read_text(spark, path) == text


def test_headed_csv_round_trip_in_month_order(spark):
    extract = sales_jobs.monthly_sales_extract(spark, data_dir("sf0.001"))
    path = os.path.join(scratch(spark), "extract")
    store.write_headed_csv(extract, path, order_by=["BS_YEAR_MONTH"])
    schema = T.StructType([T.StructField("BS_YEAR_MONTH", T.StringType()),
                           T.StructField("SALES_VALUE", T.DecimalType(38, 4))])
    back = tables.read_series_csv(spark, path, schema)
    lines = []
    for name in sorted(f for f in os.listdir(path) if f.startswith("part-")):
        with open(os.path.join(path, name)) as fh:
            lines += [ln for ln in fh.read().splitlines() if ln and not ln.startswith("BS_YEAR_MONTH")]
    months = [ln.split(",")[0] for ln in lines]
    labelled = [m for m in months if m]
    assert labelled == sorted(labelled)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, extract.collect()), key=repr)


def test_json_records_keep_null_fields(spark):
    df = spark.createDataFrame([(1, None, [1.5])], "question_id long, value double, xs array<double>")
    path = os.path.join(scratch(spark), "json")
    store.write_json_records(df, path)
    records = []
    for name in os.listdir(path):
        if name.startswith("part-"):
            with open(os.path.join(path, name)) as fh:
                records += [json.loads(ln) for ln in fh if ln.strip()]
    assert records == [{"question_id": 1, "value": None, "xs": [1.5]}]
    texts = [r[0] for r in store.to_json_records(df).collect()]
    assert json.loads(texts[0]) == {"question_id": 1, "value": None, "xs": [1.5]}


def test_versioned_publish_reads_latest_commit(spark):
    root = scratch(spark)
    assert store.read_published(spark, root, "t") is None
    store.publish(spark.createDataFrame([(1,)], "x int"), root, "t")
    store.publish(spark.createDataFrame([(2,), (3,)], "x int"), root, "t")
    assert sorted(r.x for r in store.read_published(spark, root, "t").collect()) == [2, 3]
    assert store.current_version(spark, root, "t")["version"] == 2


def test_declared_schema_reader_types(spark):
    lines = tables.invoice_lines(spark, data_dir("sf0.001"))
    assert lines.schema == tables.INVOICE_LINES
    assert lines.count() > 0
