"""Raw form log to typed requests.

Every change form arrives as a row of the ``form_submissions`` log with a JSON
payload whose values are strings as typed (or lists of such strings). Rows
sharing a ``seq`` are copies of one delivery and are kept once; double clicks
carry a new ``seq`` and stay separate requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.exprs import BEYOND_ANY_ID, parse_int

BODY = "body"

# The payload key naming each form's target row.
TARGET_KEY = {
    "cancel_order": "order_id", "claim_delivery": "order_id", "add_payment": "order_id",
    "order_status": "order_id", "order_edit": "order_id", "delivery_update": "order_id",
    "update_payment": "payment_id", "delete_payment": "payment_id",
    "update_purchase": "purchase_id", "delete_purchase": "purchase_id", "receive_purchase": "purchase_id",
    "product_upsert": "product_id", "product_delete": "product_id",
    "customer_upsert": "customer_id", "customer_delete": "customer_id",
    "supplier_upsert": "supplier_id", "supplier_delete": "supplier_id",
    "employee_upsert": "employee_id", "employee_delete": "employee_id",
}

# Forms carrying parallel product and quantity lists.
LIST_FORMS = ("staff_order", "add_purchase", "update_purchase")


def distinct_submissions(form_submissions: DataFrame) -> DataFrame:
    """One row per ``seq`` (rows sharing a seq are identical copies)."""
    return form_submissions.dropDuplicates(["seq"])


def with_body(df: DataFrame) -> DataFrame:
    """Add ``body``: the payload as a string map, NULL when it is not a JSON object."""
    return df.withColumn(BODY, F.from_json("payload", "map<string,string>"))


def requests_of(form_submissions: DataFrame, *forms: str) -> DataFrame:
    """Distinct, parsable submissions of the given forms, with their ``body``."""
    selected = form_submissions.filter(F.col("form").isin(*forms))
    return with_body(distinct_submissions(selected)).filter(F.col(BODY).isNotNull())


def field(name: str) -> Column:
    """A payload value as text; absent keys give NULL."""
    return F.col(BODY)[name]


def text(name: str) -> Column:
    """A payload value as text; absent keys count as ''."""
    return F.coalesce(F.col(BODY)[name], F.lit(""))


def string_list(name: str) -> Column:
    """A payload list of strings; absent or not a list gives an empty list."""
    return F.coalesce(F.from_json(F.col(BODY)[name], "array<string>"), F.array().cast("array<string>"))


def utc_day(ts: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def target_id(form: Column | None = None) -> Column:
    """The integer id of a form's target row, NULL when absent or not an integer."""
    form = F.col("form") if form is None else form
    expr = None
    for name, key in TARGET_KEY.items():
        expr = (F.when(form == name, parse_int(field(key))) if expr is None
                else expr.when(form == name, parse_int(field(key))))
    return expr


def ingest_form_submissions(form_submissions: DataFrame) -> DataFrame:
    """One row per distinct seq: who sent which form, whether its body parsed,
    the id it targets (NULL for numbers that no id can be) and how many lines it carries."""
    body = F.col(BODY)
    items = F.from_json(body["items"], "array<string>")
    n_list = F.greatest(F.size(string_list("product_ids")), F.size(string_list("quantities")))
    n_lines = (F.when(body.isNull(), F.lit(None))
               .when(F.col("form") == "checkout", F.coalesce(F.size(items), F.lit(0)))
               .when(F.col("form").isin(*LIST_FORMS), n_list))
    return with_body(distinct_submissions(form_submissions)).select(
        "seq", "ts", "actor_id", "actor_role", "form", body.isNotNull().alias("parsed"),
        F.when(body.isNotNull() & (F.abs(target_id()) < BEYOND_ANY_ID), target_id()).cast("bigint").alias("target_id"),
        n_lines.cast("int").alias("n_lines"),
    )
