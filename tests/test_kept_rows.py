"""Loads, streams and readers keep every row that they should.  All inputs are made up for these tests."""

import datetime as dt

import pytest
from ledgerlake.operators.dedup import flag_repeats
from ledgerlake.operators.quality import QualityError
from ledgerlake.plans import landing, loads, order_files
from ledgerlake.sources import landed, sinks
from pyspark.sql import functions as F

T0 = dt.datetime(2025, 3, 1)
LINES = "file_name string, line_no int, line string"


def marks(spark, folder):
    spark.createDataFrame([], "pipeline_name string, last_processed_at date").write.parquet(f"{folder}/load_marks.parquet")


def test_reconciliations_can_fail(spark):
    orders = spark.createDataFrame([(7, 5), (None, 2)], "customer_id long, amount int")
    mart = spark.createDataFrame([(7, 5, 1)], "customer_id long, revenue int, orders int")
    without = spark.createDataFrame([(2, 1)], "revenue int, orders int")
    loads.check_mart(mart, without, orders)
    for bad in ((mart.where("false"), without), (mart, without.where("false")), (mart.withColumn("revenue", F.lit(None).cast("int")), without)):
        with pytest.raises(QualityError):
            loads.check_mart(*bad, orders)
    with pytest.raises(QualityError):
        loads.check_report(spark.sql("select 'f' source_file, 5L raw, 1L rejected, 2L accepted, 1L duplicates"))
    summary = "select date'2025-01-01' order_day, * from values ('input', 3, 9), ('invalid', 1, 0), ('matched', 1, 5), ('unmatched', 1, {}) t(class, rows, amount)"
    order_files.sales_reconciliation(spark.sql(summary.format(4)))
    with pytest.raises(order_files.ReconciliationError):
        order_files.sales_reconciliation(spark.sql(summary.format(3)))


def test_exported_lines_are_plain_text(spark, work_dir):
    sinks.write_lines(spark.createDataFrame([('1,"a, b",,x,y',)], "l string").coalesce(1), "l", f"{work_dir}/csv", header="a,b,c,d,e")
    text = "".join(r[0] for r in spark.read.text(f"{work_dir}/csv", wholetext=True).collect())
    assert text == 'a,b,c,d,e\n1,"a, b",,x,y\n'


def test_odd_landed_lines(spark):
    texts = ["header", "\t \t", '1,"Ann, ""B""",DE,1.50,2025-01-02', "2,Bo,DE,12.50\n,2025-01-02"]
    rows = landed.read_csv_lines(spark.createDataFrame([("a.csv", n, t) for n, t in enumerate(texts, 1)], LINES)).orderBy("line_no").collect()
    assert [(r.line_no, r.customer) for r in rows] == [(3, 'Ann, "B"'), (4, None)]
    texts = ['{"order_id": 1} junk', '{"order_id": 2}', '{"order_id": 3},{"order_id": 4}', "  "]
    rows = landed.read_jsonl_lines(spark.createDataFrame([("a.jsonl", n, t) for n, t in enumerate(texts)], LINES)).collect()
    assert sorted((r.line_no, r.order_id, r.corrupt_record is None) for r in rows) == [(0, None, False), (1, 2, True), (2, None, False)]


def test_payload_elements_are_judged_one_by_one(spark):
    bodies = ['[5, {"id": 3, "name": "c"}, {"id": "4"}, {"id": -2}, {"id": 1.5}, null]', '[{"id": 9}] junk']
    payloads = spark.createDataFrame([(n, T0, 200, b) for n, b in enumerate(bodies)], "payload_id long, fetched_at timestamp_ntz, status_code int, body string")
    users, aside = landing.user_rows(payloads)
    assert sorted(r.id for r in users.collect()) == [-2, 3, 4]
    assert sorted((r.payload_id, r.element) for r in aside.collect() if r.element is not None) == [(0, 0), (0, 4), (0, 5)]
    assert [r.payload_id for r in aside.collect() if r.element is None] == [1]


def test_one_of_each_set_of_equal_rows_is_no_repeat(spark, work_dir):
    spark.createDataFrame([(1, "a")] * 5 + [(1, None)] * 2 + [(2, "b")], "k int, v string").repartition(3).write.parquet(f"{work_dir}/r")
    df = spark.read.parquet(f"{work_dir}/r")
    flagged = flag_repeats(df, [F.col("_metadata.file_path"), F.col("_metadata.row_index")])
    assert sorted(((r.k, r.v or "", r.is_repeat) for r in flagged.collect())) == sorted(
        [(1, "a", False), *[(1, "a", True)] * 4, (1, "", False), (1, "", True), (2, "b", False)]
    )


def test_one_archived_day_reads_one_folder(spark, work_dir):
    df = spark.sql("select id, date_add(date'2025-01-01', cast(id % 3 as int)) order_day from range(9)")
    sinks.write_compacted(df, f"{work_dir}/archive", "order_day")
    day = order_files.read_archive_day(spark, f"{work_dir}/archive", dt.date(2025, 1, 2))
    assert sorted(r.id for r in day.collect()) == [1, 4, 7] and len(day.inputFiles()) <= 3
    assert {r.f.count("order_day=2025-01-02") for r in day.select(F.input_file_name().alias("f")).collect()} == {1}
