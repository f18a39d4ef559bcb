"""Table-wide validation: the shop's form rules applied to every row, and
schema constraints (keys, unique emails, NOT NULL, lengths, foreign keys).

Each validator returns every input row with ``reason``: NULL when valid, else
the code of the first failed rule. The rule expressions are shared with the
upsert jobs, which apply them to submitted form values.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.exprs import (
    BEYOND_ANY_ID, is_blank, only_digits, only_letters_and_spaces, or_zero, parse_date, parse_int, strip,
)
from shoplens.functions.partitions import TASK_ROWS, dealt
from shoplens.operators.requests import requests_of, string_list, text
from shoplens.sources.tables import Tables


def first_failure(*rules: tuple[Column, str]) -> Column:
    """The code of the first rule whose condition is true, else NULL."""
    expr = None
    for failed, code in rules:
        expr = F.when(failed, F.lit(code)) if expr is None else expr.when(failed, F.lit(code))
    return expr


def name_rules(prefix: str, c: Column) -> list[tuple[Column, str]]:
    """Required, then only ASCII letters and white space after stripping."""
    return [(is_blank(c), f"{prefix}_required"), (~only_letters_and_spaces(c), f"{prefix}_invalid")]


def phone_rule(c: Column) -> tuple[Column, str]:
    """An optional phone: blank passes, otherwise only digits after stripping."""
    return (~is_blank(c) & ~F.coalesce(only_digits(c), F.lit(False)), "phone_invalid")


def customer_reason(first: Column, last: Column, phone: Column) -> Column:
    return first_failure(*name_rules("first_name", first), *name_rules("last_name", last), phone_rule(phone))


def supplier_reason(name: Column, contact: Column, phone: Column) -> Column:
    contact_bad = ~is_blank(contact) & ~F.coalesce(only_letters_and_spaces(contact), F.lit(False))
    return first_failure((is_blank(name), "name_required"), (contact_bad, "contact_invalid"), phone_rule(phone))


def employee_reason(first: Column, last: Column, position: Column, hire_date: Column, salary: Column,
                    phone: Column, as_of: dt.date) -> Column:
    return first_failure(
        *name_rules("first_name", first), *name_rules("last_name", last), *name_rules("position", position),
        (F.coalesce(hire_date > F.lit(as_of), F.lit(False)), "hire_date_future"),
        (F.coalesce(salary < 0, F.lit(False)), "salary_negative"),
        phone_rule(phone),
    )


def validate_customers(t: Tables) -> DataFrame:
    """Every customer row with the first failed customer-form rule (names, phone), NULL if valid."""
    c = t.customers
    return c.select("customer_id", customer_reason(c.first_name, c.last_name, c.phone_number).alias("reason"))


def validate_suppliers(t: Tables) -> DataFrame:
    """Every supplier row with the first failed supplier-form rule (name, contact, phone), NULL if valid."""
    s = t.suppliers
    return s.select("supplier_id", supplier_reason(s.supplier_name, s.contact_person, s.phone_number).alias("reason"))


def validate_employees(t: Tables, as_of: dt.date) -> DataFrame:
    """Every staff row with the first failed staff-form rule as of a date, NULL if valid."""
    e = t.employees
    reason = employee_reason(e.first_name, e.last_name, e.position, e.hire_date, e.salary, e.phone_number, as_of)
    return e.select("employee_id", reason.alias("reason"))


def validate_products(t: Tables) -> DataFrame:
    """Every product row with the first failed rule (name, non-negative price and stock), NULL if valid."""
    p = t.products
    reason = first_failure(
        (is_blank(p.product_name), "name_required"),
        (F.coalesce(p.selling_price < 0, F.lit(False)), "price_negative"),
        (F.coalesce(p.stock_quantity < 0, F.lit(False)), "stock_negative"),
    )
    return p.select("product_id", reason.alias("reason"))


# --- payments ----------------------------------------------------------------

def _no_spaces(c: Column) -> Column:
    return F.regexp_replace(c, " ", "")


def payment_reason(method: Column, card_number: Column, card_expiry: Column, card_cvv: Column, card_name: Column,
                   bank_name: Column, account_number: Column, provider: Column, as_of: dt.date) -> Column:
    """First failed payment rule of a checkout, by method; other methods pass.

    The expiry month 20YY-MM must lie between ``as_of``'s month and 60 months later.
    """
    card = method == "Card"
    bank = method == "Bank Transfer"
    epay = method == "E-payment"
    expiry_ok = card_expiry.rlike(r"^[0-9]{2}/[0-9]{2}\z")
    month = F.substring(card_expiry, 1, 2).try_cast("int")
    expiry_month = F.make_date(F.lit(2000) + F.substring(card_expiry, 4, 2).try_cast("int"), F.lit(1), F.lit(1))
    months_ahead = (F.year(expiry_month) * 12 + month) - F.lit(as_of.year * 12 + as_of.month)
    expiry_valid = F.when(expiry_ok & month.between(1, 12), months_ahead.between(0, 60)).otherwise(F.lit(False))
    name = _no_spaces(card_name)
    account = F.regexp_replace(account_number, "[ -]", "")
    return first_failure(
        (method == "", "method_required"),
        (card & ~_no_spaces(card_number).rlike(r"^\p{Nd}{16}\z"), "card_number"),
        (card & ~expiry_valid, "card_expiry"),
        (card & ~card_cvv.rlike(r"^\p{Nd}{3}\z"), "card_cvv"),
        (card & (is_blank(card_name) | ~name.rlike(r"^\p{L}+\z")), "card_name"),
        (bank & (is_blank(bank_name) | _no_spaces(bank_name).rlike(r"^\p{Nd}+\z")), "bank_name"),
        (bank & ~account.rlike(r"^\p{Nd}+\z"), "account_number"),
        (epay & (provider == ""), "provider"),
    )


def checkout_payment_reason(as_of: dt.date) -> Column:
    """``payment_reason`` over a parsed checkout body (absent fields count as '')."""
    return payment_reason(
        text("payment_method"), text("card_number"), text("card_expiry"), text("card_cvv"), text("card_name"),
        text("bank_name"), text("account_number"), text("epayment_provider"), as_of)


def validate_payments(t: Tables, as_of: dt.date) -> DataFrame:
    """Payment fields of every distinct parsable checkout, as of a date.

    Card and account numbers are not carried into the result.
    """
    return requests_of(t.form_submissions, "checkout").select(
        "seq", "actor_id", text("payment_method").alias("payment_method"),
        checkout_payment_reason(as_of).alias("reason"))


# --- purchases ---------------------------------------------------------------

def purchase_pairs() -> Column:
    """The body's (product, quantity) pairs: padded with '', stripped, both-blank skipped."""
    pids, qtys = string_list("product_ids"), string_list("quantities")
    n = F.greatest(F.size(pids), F.size(qtys))
    idx = F.sequence(F.lit(0), n - 1)
    pairs = F.transform(
        F.when(n > 0, idx).otherwise(F.array().cast("array<int>")),
        lambda i: F.struct(
            F.coalesce(F.get(pids, i), F.lit("")).alias("p"),
            F.coalesce(F.get(qtys, i), F.lit("")).alias("q")))
    return pairs


def purchase_form_checks(df: DataFrame, as_of: dt.date | Column, products: DataFrame | Callable[[DataFrame], DataFrame]
                         ) -> tuple[DataFrame, DataFrame]:
    """Check parsed purchase forms against the restocking rules.

    ``products`` is the catalogue, or a function that adds to each line whether
    its product is ``known``, its ``owner`` (the supplier) and ``selling_price``.

    Returns ``(requests, lines)``: one row per request with ``supplier_id``,
    ``purchase_date``, ``n_pairs`` and ``reason`` (first failed rule), and the
    kept lines ``(seq, pos, product_id, quantity, selling_price)``. Lines are exploded once and
    checked with plain column expressions; a repeat is a line whose product
    occurs at an earlier position of the same request; the first failing line
    (by position) decides, through ``min_by`` per request.
    """
    date_text = text("purchase_date")
    date = F.when(is_blank(date_text), F.lit(as_of)).otherwise(parse_date(date_text))
    supplier = parse_int(text("supplier_id"))
    forms = df.select(
        "*", supplier.alias("supplier_id"), date.alias("purchase_date"),
        first_failure((supplier.isNull(), "supplier_required"),
                      (date.isNull() | (date > F.lit(as_of)), "date_invalid")).alias("_header"),
        purchase_pairs().alias("_pairs"))
    exploded = forms.select("seq", "supplier_id", F.posexplode("_pairs").alias("pos", "pair"))
    p, q = strip(F.col("pair.p")), strip(F.col("pair.q"))
    raw = exploded.select("seq", "supplier_id", "pos", p.alias("p"), q.alias("q")).filter(
        (F.col("p") != "") | (F.col("q") != ""))
    lines = raw.select("*", parse_int("p").alias("product_id"), parse_int("q").alias("quantity"))
    no_id = F.when(F.abs("product_id") >= BEYOND_ANY_ID, F.col("p"))  # such numbers are no ids and stay apart
    first_pos = F.min("pos").over(Window.partitionBy("seq", "product_id", no_id))
    code = (F.when((F.col("p") == "") | (F.col("q") == ""), "line_incomplete")
            .when(F.col("product_id").isNull() | F.col("quantity").isNull(), "line_not_number")
            .when(F.col("pos") > first_pos, "line_repeated")
            .when(F.col("quantity") < 1, "quantity_below_one"))
    if isinstance(products, DataFrame):
        catalogue = products.select("product_id", F.col("supplier_id").alias("owner"), "selling_price",
                                    F.lit(True).alias("known"))
        matched = lines.withColumn("line_code", code).join(catalogue, "product_id", "left")
    else:
        matched = products(lines.withColumn("line_code", code))
    product_code = (F.when(F.col("known").isNull(), "product_unknown")
                    .when(~F.col("owner").eqNullSafe(F.col("supplier_id")), "product_other_supplier"))
    coded = matched.withColumn("product_code", product_code)
    per_request = coded.groupBy("seq").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.min_by("line_code", F.when(F.col("line_code").isNotNull(), F.col("pos"))).alias("_line"),
        F.min_by("product_code", F.when(F.col("product_code").isNotNull(), F.col("pos"))).alias("_product"),
    )
    out = forms.drop("_pairs").join(per_request, "seq", "left").withColumn("n_pairs", or_zero("n_pairs", "int"))
    reason = F.coalesce("_header", "_line", F.when(F.col("n_pairs") == 0, F.lit("no_lines")), "_product")
    requests = out.withColumn("reason", reason).drop("_header", "_line", "_product")
    return requests, coded.select("seq", "pos", "product_id", "quantity", "selling_price")


def validate_purchases(t: Tables, as_of: dt.date) -> DataFrame:
    """Every distinct parsable new or edited purchase form against the restocking rules."""
    forms = requests_of(t.form_submissions, "add_purchase", "update_purchase")
    checked, _ = purchase_form_checks(forms, as_of, t.products)
    return checked.select(
        "seq", "form", "supplier_id",
        F.when(F.col("reason").isNull(), F.col("n_pairs")).cast("int").alias("n_lines"), "reason")


# --- schema constraints ------------------------------------------------------

# NOT NULL columns per table, beyond the primary key.
NOT_NULL = {
    "suppliers": ["supplier_name"],
    "products": ["product_name", "selling_price"],
    "customers": ["first_name", "last_name"],
    "employees": ["first_name", "last_name"],
    "sales_orders": ["order_date"],
    "order_lines": ["quantity", "price_per_unit"],
    "purchases": ["purchase_date", "total_cost"],
    "purchase_lines": ["quantity_purchased", "cost_per_unit"],
    "payments": ["payment_date", "amount_paid", "payment_method"],
}

# Length limits in characters of string columns, per table.
LENGTH_LIMITS = {
    "suppliers": {"supplier_name": 100, "contact_person": 100, "phone_number": 20, "email": 100},
    "products": {"product_name": 200, "dimensions": 100, "color": 50, "material": 100, "category_name": 100},
    "customers": {"first_name": 50, "last_name": 50, "email": 100, "phone_number": 20},
    "employees": {"first_name": 50, "last_name": 50, "position": 50, "phone_number": 20, "email": 100},
    "sales_orders": {"status": 50},
    "payments": {"payment_method": 50},
}

# Foreign keys: (child table, column, parent table).
FOREIGN_KEYS = [
    ("products", "supplier_id", "suppliers"),
    ("purchases", "supplier_id", "suppliers"),
    ("sales_orders", "customer_id", "customers"),
    ("sales_orders", "employee_id", "employees"),
    ("deliveries", "employee_id", "employees"),
    ("purchases", "received_by", "employees"),
    ("order_lines", "order_id", "sales_orders"),
    ("payments", "order_id", "sales_orders"),
    ("deliveries", "order_id", "sales_orders"),
    ("order_lines", "product_id", "products"),
    ("purchase_lines", "product_id", "products"),
    ("purchase_lines", "purchase_id", "purchases"),
]

PRIMARY_KEYS = {
    "suppliers": "supplier_id", "products": "product_id", "employees": "employee_id", "customers": "customer_id",
    "sales_orders": "order_id", "order_lines": "order_line_id", "payments": "payment_id", "deliveries": "order_id",
    "purchases": "purchase_id", "purchase_lines": "purchase_line_id",
}


def _violations(df: DataFrame, table: str, rule: str, column: str, key: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("row_key"),
                     F.lit(rule).alias("rule"), F.lit(column).alias("column_name"))


def constraint_violations(t: Tables) -> DataFrame:
    """Every (table, row key, rule, column) that breaks the shop schema."""
    parts: list[DataFrame] = []
    rows = {table: t[table].count() for table in PRIMARY_KEYS}
    for table, key in PRIMARY_KEYS.items():
        df = t[table]
        repeated = dealt(df.select(key), rows[table], key).groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(
            F.col(key).isNull() | (F.col("n") > 1))
        parts.append(_violations(repeated, table, "primary_key", key, key))
        checks = [(F.col(c).isNull(), "not_null", c) for c in NOT_NULL.get(table, [])]
        checks += [(F.length(c) > n, "length", c) for c, n in LENGTH_LIMITS.get(table, {}).items()]
        if checks:
            tagged = df.select(key, F.explode(F.array(*[
                F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name")))
                for cond, rule, c in checks])).alias("v")).filter(F.col("v").isNotNull())
            parts.append(tagged.select(F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("row_key"),
                                       F.col("v.rule").alias("rule"), F.col("v.column_name").alias("column_name")))
    for table, key in (("customers", "customer_id"), ("employees", "employee_id")):
        df = t[table].filter(F.col("email").isNotNull()).select(key, F.lower("email").alias("e"))
        df = dealt(df, rows[table], "e")
        shared = df.groupBy("e").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select("e")
        parts.append(_violations(df.join(shared, "e", "left_semi"), table, "unique", "email", key))
    for child, column, parent in FOREIGN_KEYS:
        parent_key = PRIMARY_KEYS[parent]
        parents = t[parent].select(F.col(parent_key).alias(column))
        children = t[child].filter(F.col(column).isNotNull()).select(*{column, PRIMARY_KEYS[child]})
        if rows[parent] <= TASK_ROWS:
            parents = F.broadcast(parents)
        else:  # only the parents are held in memory
            most = max(rows[child], rows[parent])
            children, parents = dealt(children, most, column), dealt(parents, most, column).hint("shuffle_hash")
        orphans = children.join(parents, column, "left_anti")
        parts.append(_violations(orphans, child, "foreign_key", column, PRIMARY_KEYS[child]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
