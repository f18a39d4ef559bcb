"""Bulk changes of restock purchases: create, edit, delete and receive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.exprs import MONEY_SUM, parse_int
from shoplens.operators.change_rules import (
    decide, found, last_accepted, lookup, max_key, new_key, new_line_key, overwrite, requests_with_target,
    role_in, settle, stride_for, with_first_eligible,
)
from shoplens.operators.quality import first_failure, purchase_form_checks
from shoplens.operators.requests import field, requests_of
from shoplens.operators.stock import restock
from shoplens.sources.io import appended, replaced
from shoplens.sources.tables import Tables


def priced_lines(lines: DataFrame) -> DataFrame:
    """Checked purchase lines at their product's selling price; lines of unknown products drop out."""
    return lines.withColumnRenamed("selling_price", "cost_per_unit").filter(
        F.col("cost_per_unit").isNotNull()).withColumn("amount", F.col("quantity") * F.col("cost_per_unit"))


def line_totals(priced: DataFrame) -> DataFrame:
    return priced.groupBy("seq").agg(F.count(F.lit(1)).cast("int").alias("line_count"),
                                     F.max("quantity").alias("most"),
                                     F.sum("amount").alias("sum"), F.sum("amount").try_cast(MONEY_SUM)
                                     .alias("total_cost"))


def too_large() -> Column:
    """The reason of a purchase whose quantities or total its tables cannot hold."""
    return F.when((F.col("most") > 2**31 - 1) | (F.col("sum") >= 10**8), F.lit("too_large"))


def create_purchases(t: Tables, as_of: dt.date) -> tuple[DataFrame, dict[str, DataFrame]]:
    """New pending purchases from valid restock forms, priced at today's selling price."""
    forms = requests_of(t.form_submissions, "add_purchase")
    checked, lines = purchase_form_checks(forms, as_of, t.products)
    totals = line_totals(priced_lines(lines))
    reason = F.coalesce(F.when(~role_in("manager"), F.lit("role")), F.col("reason"), too_large())
    decided = checked.join(totals, "seq", "left").select("seq", "supplier_id", "purchase_date", *decide(reason))
    decided = settle(decided)
    accepted = decided.filter("accepted")
    priced = priced_lines(lines.join(accepted.select("seq"), "seq", "left_semi"))
    base, line_base = max_key(t.purchases, "purchase_id"), max_key(t.purchase_lines, "purchase_line_id")
    stride = stride_for(lines)
    new_purchases = accepted.join(totals, "seq", "left").select(
        new_key(base).alias("purchase_id"), "supplier_id", "purchase_date",
        F.coalesce("total_cost", F.lit(0)).cast("decimal(10,2)").alias("total_cost"),
        F.lit(None).cast("bigint").alias("received_by"))
    new_lines = priced.select(
        new_line_key(line_base, stride).alias("purchase_line_id"), new_key(base).alias("purchase_id"),
        "product_id", F.col("quantity").cast("int").alias("quantity_purchased"), "cost_per_unit")
    out = decided.join(totals, "seq", "left").select(
        "seq", "accepted", "reason",
        F.when(F.col("accepted"), F.col("line_count")).alias("line_count"),
        F.when(F.col("accepted"), F.col("total_cost")).alias("total_cost"),
        F.when(F.col("accepted"), new_key(base)).cast("bigint").alias("purchase_id"))
    return out, {
        "purchases": appended(t.purchases, new_purchases),
        "purchase_lines": appended(t.purchase_lines, new_lines),
    }


def update_purchases(t: Tables, as_of: dt.date) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Rewrite pending purchases from valid edit forms; the last accepted edit wins."""
    forms = requests_of(t.form_submissions, "update_purchase").withColumn(
        "purchase_id", parse_int(field("purchase_id")))
    checked, lines = purchase_form_checks(forms, as_of, t.products)
    checked = checked.join(lookup(t.purchases, "purchase_id", received="received_by"), "purchase_id", "left")
    reason = F.coalesce(
        first_failure((~role_in("manager"), "role"), (~found(), "not_found"),
                      (F.col("received").isNotNull(), "received")),
        F.col("reason"), too_large())
    totals = line_totals(priced_lines(lines))
    decided = checked.join(totals, "seq", "left").select("seq", "purchase_id", "supplier_id", "purchase_date",
                                                         *decide(reason))
    decided = settle(decided)
    priced = priced_lines(lines.join(decided.filter("accepted").select("seq"), "seq", "left_semi"))
    decided = decided.join(totals, "seq", "left").withColumn(
        "total_cost", F.when(F.col("accepted"), F.coalesce("total_cost", F.lit(0)).cast(MONEY_SUM)))
    winners = last_accepted(decided, "purchase_id", "seq", "supplier_id", "purchase_date", "total_cost")
    new_purchases = overwrite(
        t.purchases, "purchase_id",
        winners.withColumn("total_cost", F.col("total_cost").cast("decimal(10,2)")),
        "supplier_id", "purchase_date", "total_cost")
    line_base = max_key(t.purchase_lines, "purchase_line_id")
    stride = stride_for(lines)
    replacement = priced.join(winners.select("seq", "purchase_id"), "seq", "inner").select(
        new_line_key(line_base, stride).alias("purchase_line_id"), "purchase_id", "product_id",
        F.col("quantity").cast("int").alias("quantity_purchased"), "cost_per_unit")
    outdated = t.purchase_lines.join(winners.select("purchase_id"), "purchase_id", "left_semi").select(
        "purchase_line_id")
    out = decided.select("seq", "purchase_id", "accepted", "reason", "total_cost")
    return out, {"purchases": new_purchases,
                 "purchase_lines": replaced(t.purchase_lines, "purchase_line_id", replacement, outdated)}


def delete_purchases(t: Tables) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete pending purchases with their lines; the first eligible request wins."""
    r = requests_with_target(t, "delete_purchase", "purchase_id").join(
        lookup(t.purchases, "purchase_id", received="received_by"), "purchase_id", "left")
    static = first_failure((~role_in("manager"), "role"), (~found(), "not_found"))
    r = with_first_eligible(r.withColumn("_static", static), "purchase_id",
                            F.col("_static").isNull() & F.col("received").isNull())
    reason = F.coalesce("_static", F.when(F.col("first_seq") < F.col("seq"), F.lit("not_found")),
                        F.when(F.col("received").isNotNull(), F.lit("received")))
    d = r.select("*", *decide(reason))
    d = settle(d)
    counts = t.purchase_lines.groupBy("purchase_id").agg(F.count(F.lit(1)).alias("lines"))
    gone = d.filter("accepted").select("purchase_id")
    out = d.join(counts, "purchase_id", "left").select(
        "seq", "purchase_id", "accepted", "reason",
        F.when(F.col("accepted"), F.coalesce("lines", F.lit(0))).cast("bigint").alias("lines_removed"))
    return out, {
        "purchases": replaced(t.purchases, "purchase_id", removed=gone),
        "purchase_lines": replaced(t.purchase_lines, "purchase_line_id",
                                  removed=t.purchase_lines.join(gone, "purchase_id", "left_semi")
                                  .select("purchase_line_id")),
    }


def receive_purchases(t: Tables) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Record receipt of pending purchases once and add their lines to stock."""
    r = requests_with_target(t, "receive_purchase", "purchase_id").join(
        lookup(t.purchases, "purchase_id", received="received_by"), "purchase_id", "left")
    static = first_failure((~role_in("employee", "manager"), "role"), (~found(), "not_found"))
    r = with_first_eligible(r.withColumn("_static", static), "purchase_id",
                            F.col("_static").isNull() & F.col("received").isNull())
    reason = F.coalesce("_static", F.when(F.col("received").isNotNull() | (F.col("first_seq") < F.col("seq")),
                                          F.lit("already_received")))
    d = r.select("*", *decide(reason))
    d = settle(d)
    units = t.purchase_lines.groupBy("purchase_id").agg(F.sum("quantity_purchased").alias("units"))
    accepted = d.filter("accepted").select("purchase_id", F.col("actor_id").alias("received_by"))
    deltas = t.purchase_lines.join(accepted, "purchase_id", "left_semi").select(
        "product_id", F.col("quantity_purchased").cast("bigint").alias("delta"))
    out = d.join(units, "purchase_id", "left").select(
        "seq", "purchase_id", "accepted", "reason",
        F.when(F.col("accepted"), F.coalesce("units", F.lit(0))).cast("bigint").alias("units_added"))
    return out, {
        "purchases": overwrite(t.purchases, "purchase_id", accepted, "received_by"),
        "products": restock(t.products, deltas),
    }
