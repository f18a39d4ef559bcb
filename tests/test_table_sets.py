"""Written table sets read back whole, appends included, and load/write round trips."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from shoplens.session import new_folder
from shoplens.sources.io import load_shop_tables, read_table_set, write_shop_tables
from shoplens.sources.schemas import SHOP_TABLES
from shoplens.sources.tables import Tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_write_shop_tables_round_trip(spark, sf0001):
    t = Tables.at(spark, sf0001)
    folder = new_folder(spark, "test-write")
    manifest = {r.table_name: (r.row_count, r.partitions) for r in
                write_shop_tables({n: t[n] for n in SHOP_TABLES}, folder).collect()}
    back = read_table_set(spark, folder)
    for name in SHOP_TABLES:
        got = back[name].select(*t[name].columns)
        assert _rows(got) == _rows(t[name]), name
        assert manifest[name][0] == t[name].count()
    months = t.sales_orders.select(F.date_format("order_date", "yyyy-MM")).distinct().count()
    assert manifest["sales_orders"][1] == months


def test_load_shop_tables_defaults_for_missing_columns(spark, sf0001, tmp_path):
    src = str(tmp_path / "src")
    t = Tables.at(spark, sf0001)
    for name in SHOP_TABLES:
        df = t[name]
        if name == "products":
            df = df.drop("stock_quantity")
        if name == "sales_orders":
            df = df.drop("status")
        df.write.parquet(os.path.join(src, f"{name}.parquet"))
    target = str(tmp_path / "typed")
    stats = {r.table_name: r for r in load_shop_tables(spark, src, "parquet", target).collect()}
    assert stats["products"].row_count == t.products.count()
    typed = spark.read.parquet(os.path.join(target, "products"))
    assert typed.filter(F.col("stock_quantity") != 0).count() == 0
    orders = spark.read.parquet(os.path.join(target, "sales_orders"))
    assert orders.filter(F.col("status") != "Pending").count() == 0


def test_csv_without_a_defaulted_column(spark, sf0001, tmp_path):
    t = Tables.at(spark, sf0001)
    for name in SHOP_TABLES:
        df = t[name].drop("stock_quantity") if name == "products" else t[name]
        df.write.option("header", "true").csv(str(tmp_path / "src" / name))
    load_shop_tables(spark, str(tmp_path / "src"), "csv", str(tmp_path / "typed"))
    typed = spark.read.parquet(str(tmp_path / "typed" / "products"))
    columns = ["product_id", "selling_price", "supplier_id", "date_added"]
    assert _rows(typed.select(*columns).fillna(-1)) == _rows(t.products.select(*columns).fillna(-1))
    assert typed.filter("stock_quantity <> 0").isEmpty()


def test_shop_without_orders_is_written(spark, sf0001):
    t = Tables.at(spark, sf0001)
    tables = {n: t[n].filter("false") if n == "sales_orders" else t[n] for n in SHOP_TABLES}
    manifest = {r.table_name: r.row_count for r in write_shop_tables(tables, new_folder(spark, "test-none")).collect()}
    assert manifest["sales_orders"] == 0 and len(manifest) == len(SHOP_TABLES)
