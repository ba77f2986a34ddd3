"""Named models and tables with declared types; all small rows are made up here."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import load_preview, profiles
from ledgerlake.sources import catalog
from tests.compare import assert_same


@pytest.fixture()
def schema(spark, work_dir):
    return catalog.use_schema(spark, f"models_{uuid.uuid4().hex[:8]}", work_dir)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profiles_match_sql_from_views_and_from_tables(spark, data_root, schema, folder):
    base = os.path.join(data_root, folder)
    for as_tables in (False, True, True, False):
        found = profiles.customer_profile_build(spark, base, schema, as_tables)
        kinds = {t.name: t.tableType for t in spark.catalog.listTables(schema)}
        assert (kinds["current_orders"] == "VIEW") != as_tables and kinds["customer_profile"] != "VIEW"
        assert_same(found, base, profiles.CUSTOMER_PROFILE_SQL)


def test_table_refuses_wrong_types_and_columns(spark, schema):
    name = catalog.create_table(spark, f"{schema}.t", "id BIGINT, day DATE")
    catalog.fill_table(spark.sql("SELECT DATE'2024-05-01' AS day, 1 AS id"), name)
    catalog.create_table(spark, name, "id STRING")
    for wrong in ("SELECT 'x' AS id, DATE'2024-05-01' AS day", "SELECT 1L AS id, 2 AS other", "SELECT 1L AS id, DATE'2024-05-01' AS day, 3 AS more"):
        with pytest.raises(Exception, match="INCOMPATIBLE|CANNOT|COLUMN|EXTRA"):
            catalog.fill_table(spark.sql(wrong), name)
    assert [(r.id, str(r.day)) for r in spark.table(name).collect()] == [(1, "2024-05-01")]
    assert dict(spark.table(name).dtypes) == {"id": "bigint", "day": "date"}


def test_temporary_copy_leaves_the_table(spark):
    table, extra = spark.range(3), spark.range(5, 7)
    copy = catalog.temporary_copy(table, extra, "numbers_and_more")
    assert spark.sql("SELECT max(id) AS m FROM numbers_and_more").first().m == 6
    assert copy.where("is_extra").count() == 2 and table.agg(F.max("id")).first()[0] == 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_preview_matches_sql_and_reports_totals(spark, data_root, work_dir, folder):
    base = os.path.join(data_root, folder)
    found = load_preview.order_load_preview(spark, base, work_dir)
    assert_same(found, base, load_preview.ORDER_LOAD_PREVIEW_SQL)
    state = {r.state: r for r in spark.read.parquet(f"{work_dir}/totals").collect()}
    actions = {r.action: r for r in found.groupBy("action").agg(F.count("*").alias("n"), F.sum(F.col("batch_amount") - F.coalesce("held_amount", F.lit(0))).alias("more")).collect()}
    assert state["after"].orders - state["before"].orders == actions["new"].n
    assert state["after"].amount - state["before"].amount == sum(actions[a].more for a in ("new", "changed") if a in actions)
    assert spark.table(load_preview.PREVIEW_VIEW).count() == state["after"].orders
