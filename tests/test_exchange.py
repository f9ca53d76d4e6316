"""CSV round trips with awkward text, and request monitoring in several batches."""

import datetime
import os

import pytest

from riskweave.plans import exchange, monitoring
from riskweave.schema import PATIENT_SCHEMA
from riskweave.sources.tables import SchemaMismatch, read_requests


def test_csv_keeps_every_value(spark, scratch_dir):
    # Made-up patients: text with commas, quotes, line breaks, spaces and other alphabets.
    texts = ['a,b', 'say "hi"', "two\nlines", "two\r\nlines", "  spaced  ", "Ünïcode 日本", "\\", '"', "#x", None, ""]
    number = [0.1 + 0.2, 1e-300, 1.7976931348623157e308, -0.0, float("nan"), None, 5.0, 1 / 3, 1e16, 2.5, 100.0]
    rows = [tuple(t if f.dataType.typeName() == "string" else n if f.dataType.typeName() == "double" else i
                  for f in PATIENT_SCHEMA.fields) for i, (t, n) in enumerate(zip(texts, number))]
    table = spark.createDataFrame(rows, PATIENT_SCHEMA)
    path = os.path.join(scratch_dir, "cohort.csv")
    for _ in range(2):  # the second write replaces the first
        exchange.write_csv_table(table.select(*reversed(table.columns)), path)
    got = sorted(exchange.read_csv_table(spark, path, PATIENT_SCHEMA).collect(), key=lambda r: r["age"])
    want = [tuple(None if v == "" or v != v else v for v in row) for row in rows]
    assert [tuple(r) for r in got] == want
    exchange.write_csv_table(table.drop("bmi"), path)
    with pytest.raises(SchemaMismatch, match="bmi"):
        exchange.read_csv_table(spark, path, PATIENT_SCHEMA)


def test_quality_figures_do_not_depend_on_the_batches(spark, data_dir, scratch_dir):
    table = read_requests(spark, f"{data_dir}/sf0.001").orderBy("received_at", "request_id").collect()
    inbox, path = f"{scratch_dir}/inbox", f"{scratch_dir}/inbox/score_requests.parquet"
    schema = read_requests(spark, f"{data_dir}/sf0.001").schema
    for part in (table[200:], table[:200]):  # the oldest rows come last
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(path)
        figures = monitoring.run_request_quality(spark, inbox, f"{scratch_dir}/out").collect()
    whole = monitoring.monitor_request_quality(spark, f"{data_dir}/sf0.001").collect()
    assert sorted(map(str, figures)) == sorted(map(str, whole))
    assert sum(r["n_requests"] + r["n_redelivered"] for r in figures) == len(table)
    assert all(isinstance(r["day"], datetime.date) for r in figures)
