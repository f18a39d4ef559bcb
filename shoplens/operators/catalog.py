"""Catalogue and inventory: product search, categories, price extremes, stock views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.exprs import MONEY_SUM, equals_ignore_case, matches, or_zero, stock_band
from shoplens.sources.tables import Tables


def _with_supplier_name(products: DataFrame, t: Tables) -> DataFrame:
    return products.join(t.suppliers.select("supplier_id", "supplier_name"), "supplier_id", "left")


def product_search(t: Tables, search: str = "", category: str = "") -> DataFrame:
    """Products at any stock level whose name or material contains ``search`` and
    whose category equals ``category`` (both ignoring case), with supplier name."""
    found = t.products.filter(
        matches(search, "product_name", "material") & equals_ignore_case("category_name", category))
    return _with_supplier_name(found, t).select(
        "product_id", "product_name", "material", "category_name", "selling_price", "stock_quantity",
        "supplier_id", "supplier_name")


def catalog(t: Tables, search: str = "", category: str = "") -> DataFrame:
    """The shopper catalogue: as ``product_search`` but only products in stock."""
    found = t.products.filter(
        (F.col("stock_quantity") > 0)
        & matches(search, "product_name", "material")
        & equals_ignore_case("category_name", category))
    return _with_supplier_name(found, t).select(
        "product_id", "product_name", "material", "category_name", "selling_price", "stock_quantity",
        "supplier_name")


def categories(t: Tables) -> DataFrame:
    """Distinct stored categories, without NULL and ''."""
    return (t.products.select("category_name")
            .filter(F.col("category_name").isNotNull() & (F.col("category_name") != ""))
            .distinct())


def price_extremes(t: Tables) -> DataFrame:
    """The dearest and the cheapest product; ties to the smaller id; no rows if empty.

    One scan with a global ``max_by`` / ``min_by``, then the pair is unstacked.
    """
    item = F.struct("product_id", "product_name", "selling_price")
    picked = t.products.agg(
        F.max_by(item, F.struct(F.col("selling_price"), (-F.col("product_id")).alias("i"))).alias("max"),
        F.min_by(item, F.struct(F.col("selling_price"), F.col("product_id"))).alias("min"),
    )
    pairs = picked.select(F.explode(F.array(
        F.struct(F.lit("max").alias("kind"), F.col("max").alias("p")),
        F.struct(F.lit("min").alias("kind"), F.col("min").alias("p")),
    )).alias("x"))
    return pairs.filter(F.col("x.p").isNotNull()).select(
        F.col("x.kind").alias("kind"), F.col("x.p.product_id").alias("product_id"),
        F.col("x.p.product_name").alias("product_name"), F.col("x.p.selling_price").alias("selling_price"))


def stock_value(price: str = "selling_price", stock: str = "stock_quantity"):
    return (F.col(price) * F.coalesce(F.col(stock), F.lit(0))).cast(MONEY_SUM)


def inventory_status(t: Tables) -> DataFrame:
    """Every product with supplier name, stock band and value at selling price."""
    return _with_supplier_name(t.products, t).select(
        "product_id", "product_name", "category_name", "selling_price", "stock_quantity",
        stock_band("stock_quantity").alias("stock_band"), stock_value().alias("stock_value"), "supplier_name")


def inventory_summary(t: Tables) -> DataFrame:
    """One row: product count, units, value, and counts per stock band."""
    s = F.col("stock_quantity")
    return t.products.agg(
        F.count(F.lit(1)).alias("product_count"),
        or_zero(F.sum(s)).alias("total_units"),
        or_zero(F.sum(s * F.col("selling_price")), MONEY_SUM).alias("total_value"),
        F.count_if(s < 10).cast("bigint").alias("low_count"),
        F.count_if((s >= 10) & (s < 20)).cast("bigint").alias("medium_count"),
        F.count_if(s.isNull() | (s >= 20)).cast("bigint").alias("good_count"),
    )


def inventory_by_category(t: Tables) -> DataFrame:
    """Stock value per category; NULL and '' are gathered under 'Other'."""
    category = F.coalesce(F.nullif(F.col("category_name"), F.lit("")), F.lit("Other"))
    return t.products.groupBy(category.alias("category")).agg(
        F.count(F.lit(1)).alias("product_count"),
        or_zero(F.sum(F.col("selling_price") * F.coalesce(F.col("stock_quantity"), F.lit(0))), MONEY_SUM)
        .alias("stock_value"),
    )


def inventory_charts(t: Tables) -> DataFrame:
    """One row with the inventory page's chart data as JSON: product counts per
    stock band and stock value per category (missing categories under 'Other')."""
    band = stock_band("stock_quantity")
    category = F.coalesce(F.nullif(F.col("category_name"), F.lit("")), F.lit("Other"))
    per_band = t.products.groupBy(band.alias("k")).agg(F.count(F.lit(1)).alias("v"))
    per_category = t.products.groupBy(category.alias("k")).agg(
        or_zero(F.sum(F.col("selling_price") * F.coalesce(F.col("stock_quantity"), F.lit(0))), MONEY_SUM).alias("v"))
    bands = per_band.select(F.lit(1).alias("chart"), F.struct("k", F.col("v").cast("string").alias("v")).alias("e"))
    cats = per_category.select(F.lit(2).alias("chart"), F.struct("k", F.col("v").cast("string").alias("v")).alias("e"))
    entries = bands.unionByName(cats).groupBy("chart").agg(
        F.to_json(F.map_from_entries(F.sort_array(F.collect_list("e")))).alias("json"))
    return entries.agg(
        F.max(F.when(F.col("chart") == 1, F.col("json"))).alias("stock_bands_json"),
        F.max(F.when(F.col("chart") == 2, F.col("json"))).alias("category_values_json"),
    )
