"""Which products are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.partitions import dealt as in_tasks
from shoplens.sources.tables import Tables

#: An order with more products than this is paired in blocks, each in a task of its own.
BLOCK_PRODUCTS = 1000


def bought_together(t: Tables, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """All pairs of products that a completed order holds together, with their lift.

    ``lift`` says how much more often that happens than if each were bought
    regardless of the other. Repeated lines and quantities don't count. The
    products of a very large order are dealt into blocks, every two of which
    are paired by themselves.
    """
    n_lines = t.order_lines.count()
    completed = t.sales_orders.filter(F.col("status") == "Completed").select("order_id")
    lines = t.order_lines.filter("product_id is not null").select("order_id", "product_id")
    held = in_tasks(lines, n_lines, "order_id").join(
        in_tasks(completed, n_lines, "order_id"), "order_id", "left_semi").distinct()
    orders = held.groupBy("order_id").agg(F.count(F.lit(1)).alias("products"))
    counts = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    n_orders, n_pairs = orders.agg(
        F.count(F.lit(1)), F.coalesce(F.sum(F.expr("products * (products - 1) div 2")), F.lit(0))).first()

    blocks = F.ceil(F.col("products") / block_products)
    dealt = held.join(orders.filter("products > 1"), "order_id").select(
        "order_id", "product_id", F.pmod(F.xxhash64("product_id"), blocks).alias("own"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("other"))
    a = dealt.select("order_id", F.col("own").alias("block_a"), F.col("other").alias("block_b"),
                     F.col("product_id").alias("product_a"))
    b = dealt.select("order_id", F.col("other").alias("block_a"), F.col("own").alias("block_b"),
                     F.col("product_id").alias("product_b"))
    block = ["order_id", "block_a", "block_b"]
    met = in_tasks(a, n_lines, *block).join(in_tasks(b, n_lines, *block), block).filter("product_a < product_b")
    pairs = in_tasks(met.select("product_a", "product_b"), n_pairs, "product_a", "product_b").groupBy(
        "product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))

    def count_of(side: str) -> DataFrame:
        found = counts.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
        return found.hint("shuffle_hash")  # the pairs, which are many more, pass by unsorted

    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = F.col("orders_together").cast("double") * n_orders / by_chance
    return pairs.join(count_of("a"), "product_a").join(count_of("b"), "product_b").select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
