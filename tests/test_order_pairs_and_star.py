"""Orders sent twice, status intervals and sales without a parent.  All inputs are made up for these tests."""

import datetime as dt

from ledgerlake.plans import invoices, order_feed, order_status

T0 = dt.datetime(2025, 3, 1, 23, 30)


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_retries_pair_up_to_exactly_one_day_apart(spark, work_dir):
    day = 86_400
    rows = [(1, 7, "80", 0), (2, 7, " 80.00", 60), (2, 7, "80.00", 60), (3, 7, "80.0", day), (4, 7, "80", 2 * day + 1)]
    rows += [(5, 8, "80", 0), (6, 7, "81", 0), (7, None, "80", 0), (8, 7, "x", 0), (1, 7, "80", 30)]
    rows = [(o, c, a, T0 + dt.timedelta(seconds=s)) for o, c, a, s in rows] + [(9, 7, "80", None)]
    write(spark, work_dir, "order_feed", rows, "order_id long, customer_id long, amount string, created_at timestamp_ntz")
    got = order_feed.suspected_retries(spark, work_dir).collect()
    assert sorted((r.order_id, r.other_order_id, r.seconds_apart) for r in got) == [
        (1, 2, 30), (1, 3, day - 30), (2, 3, day - 60),
    ]


def test_a_status_may_return_as_a_new_interval(spark, work_dir):
    rows = [(1, "Paid", 0), (2, "paid ", 1), (3, "open", 2), (4, "held", 2), (5, None, 3), (6, "paid", 4)]
    rows = [(i, 1, s, T0 + dt.timedelta(minutes=m)) for i, s, m in rows] + [(7, 2, "open", T0), (8, 2, "paid", None)]
    write(spark, work_dir, "order_updates", rows, "update_id long, order_id long, status string, updated_at timestamp_ntz")
    got = order_status.order_status_history(spark, work_dir).orderBy("order_id", "valid_from").collect()
    minutes = [r.valid_to and (r.valid_to - T0).seconds // 60 for r in got]
    assert [(r.order_id, r.status, r.update_count) for r in got] == [(1, "paid", 2), (1, "held", 1), (1, "paid", 1), (2, "open", 1)]
    assert minutes == [2, 4, None, None]


def test_sales_without_a_parent_are_set_aside_by_name(spark, work_dir):
    write(spark, work_dir, "accounts", [(1, "Ann", None, "Rome", "IT", T0), (1, "Anne", None, "Rome", "IT", T0 + dt.timedelta(1))],
          "customer_id long, first_name string, last_name string, city string, country string, updated_at timestamp_ntz")
    write(spark, work_dir, "products", [(1, "Tea", "food", "x")], "product_id long, product_name string, category string, brand string")
    write(spark, work_dir, "invoices", [(1, 1, T0), (2, 9, T0)], "invoice_id long, customer_id long, invoice_date timestamp_ntz")
    lines = [(1, 1, 1, 2), (2, 5, 1, 1), (3, 1, 5, 1), (4, 2, 1, 1), (5, 1, 1, None)]
    write(spark, work_dir, "invoice_lines", [(*r, 3) for r in lines],
          "invoice_line_id long, invoice_id long, product_id long, quantity int, unit_price int")
    sales = invoices.sales_star(spark, work_dir, f"{work_dir}/star").collect()
    assert sorted((r.sale_id, r.date_id, r.total_amount and int(r.total_amount)) for r in sales) == [(1, 20250301, 6), (5, 20250301, None)]
    aside = spark.read.parquet(f"{work_dir}/star/sales_without_parent").collect()
    assert {r.sale_id: r.missing_parent for r in aside} == {2: "invoice", 3: "product", 4: "customer"}
    assert [r.customer_name for r in spark.read.parquet(f"{work_dir}/star/dim_customer").collect()] == ["Anne"]
