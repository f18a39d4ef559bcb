"""Customer reports: order counts, spend, statistics, search and recent orders."""

from __future__ import annotations

from decimal import ROUND_FLOOR, Decimal, InvalidOperation

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.exprs import MONEY_SUM, matches, money_sum, or_zero, strip
from shoplens.operators.change_rules import settle
from shoplens.operators.sales import COMPLETED, line_totals, with_totals
from shoplens.sources.io import replaced
from shoplens.sources.tables import Tables

DEFAULT_MIN_SPENT = 2000


def normalise_min_spent(value: object) -> Decimal:
    """Threshold argument: negative means 0, unparsable means 2000."""
    try:
        number = Decimal(str(value).strip())
    except InvalidOperation:
        return Decimal(DEFAULT_MIN_SPENT)
    return max(number, Decimal(0)) if number.is_finite() else Decimal(DEFAULT_MIN_SPENT)


def completed_spend(t: Tables) -> DataFrame:
    """Per customer id: Completed orders having lines, and their summed totals."""
    completed = t.sales_orders.filter(
        (F.col("status") == COMPLETED) & F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    return (
        completed.join(line_totals(t).select("order_id", "total"), "order_id", "inner")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("completed_orders"), F.sum("total").cast(MONEY_SUM).alias("spend"))
    )


def customer_order_counts(t: Tables) -> DataFrame:
    """Orders of any status per customer; customers without orders get 0."""
    counts = t.sales_orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"))
    return (
        t.customers.select("customer_id", "first_name", "last_name")
        .join(counts, "customer_id", "left")
        .select("customer_id", "first_name", "last_name", or_zero("order_count").alias("order_count"))
    )


def customers_over_amount(t: Tables, min_spent: object = DEFAULT_MIN_SPENT) -> DataFrame:
    """Existing customers whose Completed spend is strictly above ``min_spent``."""
    # spends are whole cents, so one is above the threshold just when it is above its whole cents
    whole_cents = min(normalise_min_spent(min_spent), Decimal(10**15)).quantize(Decimal("0.01"), ROUND_FLOOR)
    spend = completed_spend(t).filter(F.col("spend") > F.lit(whole_cents))
    return (
        t.customers.select("customer_id", "first_name", "last_name", "email")
        .join(spend, "customer_id", "inner")
        .select("customer_id", "first_name", "last_name", "email", "completed_orders", "spend")
    )


def top_customers(t: Tables, k: int = 1) -> DataFrame:
    """The k existing customers with the highest Completed spend; ties by smaller id."""
    order = [F.col("spend").desc(), F.col("customer_id").asc()]
    top = (
        t.customers.select("customer_id", "first_name", "last_name")
        .join(completed_spend(t), "customer_id", "inner")
        .orderBy(*order).limit(int(k))
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "customer_id", "first_name", "last_name", "spend")


def customer_stats(t: Tables) -> DataFrame:
    """Per customer: all, Pending and Completed order counts, and Completed spend."""
    orders = with_totals(
        t.sales_orders.filter(F.col("customer_id").isNotNull()).select("order_id", "customer_id", "status"), t)
    stats = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("status") == "Pending").alias("pending_orders"),
        F.count_if(F.col("status") == COMPLETED).alias("completed_orders"),
        money_sum(F.when(F.col("status") == COMPLETED, F.col("total"))).alias("completed_spend"),
    )
    return t.customers.select("customer_id").join(stats, "customer_id", "left").select(
        "customer_id",
        or_zero("total_orders").alias("total_orders"),
        or_zero("pending_orders").alias("pending_orders"),
        or_zero("completed_orders").alias("completed_orders"),
        or_zero("completed_spend", MONEY_SUM).alias("completed_spend"),
    )


def customer_search(t: Tables, search: str = "") -> DataFrame:
    """Customers whose id (as text), names, email, phone or address contain ``search``."""
    c = t.customers
    return c.filter(matches(search, "customer_id", "first_name", "last_name", "email", "phone_number", "address"))


def customer_recent_orders(t: Tables, n: int = 10) -> DataFrame:
    """Each customer's n most recent orders with totals.

    Ranked by date then larger id; ``row_number() <= n`` lets Spark cut each
    customer's rows to n before the shuffle (a per-partition group limit), so a
    trade account with a huge order history moves only n rows.
    """
    w = Window.partitionBy("customer_id").orderBy(F.col("order_date").desc(), F.col("order_id").desc())
    ranked = (
        t.sales_orders.filter(F.col("customer_id").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= int(n))
    )
    return with_totals(ranked, t).select(
        "customer_id", "rank", "order_id", "order_date", "status", "total")


def merge_customers(t: Tables) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Merge customers who registered more than once with the same email.

    Emails are compared without regard to case and white space around them;
    missing ones match nothing. The row with the smallest id stays, and takes
    over all orders. Returns per customer the kept id and its number of orders
    before merging, and the merged customers and orders.
    """
    email = F.lower(strip("email"))
    named = t.customers.withColumn("address_key", F.when(email != "", email))
    shared = named.filter("address_key is not null").groupBy("address_key").agg(
        F.min("customer_id").alias("first_id"), F.count(F.lit(1)).alias("rows")).filter("rows > 1")
    merged = settle(named.join(shared, "address_key").filter("customer_id <> first_id").select(
        "customer_id", F.col("first_id").alias("kept_id")))
    counts = t.sales_orders.filter("customer_id is not null").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"))
    outcomes = t.customers.select("customer_id").join(merged, "customer_id", "left").join(
        counts, "customer_id", "left").select(
        "customer_id", F.coalesce("kept_id", "customer_id").alias("kept_id"), or_zero("orders").alias("orders"))
    moved = t.sales_orders.join(merged, "customer_id", "left").withColumn(
        "customer_id", F.coalesce("kept_id", "customer_id")).select(*t.sales_orders.columns)
    return outcomes, {"customers": replaced(t.customers, "customer_id", removed=merged), "sales_orders": moved}
