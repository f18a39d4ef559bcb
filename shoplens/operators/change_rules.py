"""Shared pieces of the bulk-change jobs.

A bulk change takes the shop tables and a log of requests and returns
``(outcomes, changed_tables)``: one outcome row per request, with ``reason``
NULL exactly when it was accepted, and new versions of the tables it touches.
A rejected request changes nothing.

Requests on one key are ordered by ``seq``. Most rules only need two set-based
facts per key, both computed with partial aggregates rather than per-key loops:
the first eligible request (``min(seq)``), or the last accepted one
(``max_by(..., seq)``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.exprs import parse_int
from shoplens.operators.requests import field, requests_of
from shoplens.session import work_dir
from shoplens.sources.tables import Tables


def role_in(*roles: str) -> Column:
    return F.coalesce(F.col("actor_role").isin(*roles), F.lit(False))


def requests_with_target(t: Tables, form: str, key: str, alias: str | None = None) -> DataFrame:
    """Distinct parsable requests of one form with the integer id under ``key``."""
    return requests_of(t.form_submissions, form).withColumn(alias or key, parse_int(field(key)))


def lookup(df: DataFrame, key: str, **columns: Column | str) -> DataFrame:
    """``key`` plus renamed columns and a ``found`` flag, for a left join."""
    cols = [F.col(key)] + [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in columns.items()]
    return df.select(*cols, F.lit(True).alias("found"))


def found() -> Column:
    return F.coalesce(F.col("found"), F.lit(False))


def with_first_eligible(df: DataFrame, key: str, eligible: Column) -> DataFrame:
    """Add ``first_seq``: the smallest seq among eligible requests on the same key."""
    firsts = df.filter(eligible).groupBy(key).agg(F.min("seq").alias("first_seq"))
    return df.join(firsts, key, "left")


def settle(df: DataFrame) -> DataFrame:
    """Materialise decided requests once (a reliable checkpoint in the session's
    checkpoint folder), so every table written from them reuses one result."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def decide(reason: Column) -> list[Column]:
    """``accepted`` and ``reason`` columns from a first-failure reason."""
    return [reason.isNull().alias("accepted"), reason.alias("reason")]


def last_accepted(df: DataFrame, key: str, *values: str) -> DataFrame:
    """Per key, the given columns of its accepted request with the largest seq."""
    picked = F.max_by(F.struct(*values), F.col("seq"))
    return df.filter(F.col("accepted")).groupBy(key).agg(picked.alias("_last")).select(
        key, *[F.col(f"_last.{v}").alias(v) for v in values])


def with_running_last(df: DataFrame, key: str, values: dict[str, Column], bucket_seqs: int = 1 << 14) -> DataFrame:
    """Add, per row, the latest non-NULL of each value up to and including this
    row, per key in seq order.

    Two levels, as in ``exclusive_prefix_sums``: a window inside each seq range
    of a key, and a carry of each earlier range's last value, so a key holding
    a large share of all requests is never one window partition.
    """
    tagged = df.withColumn("_bucket", F.floor(F.col("seq") / F.lit(bucket_seqs)))
    inner = Window.partitionBy(key, "_bucket").orderBy("seq").rowsBetween(Window.unboundedPreceding,
                                                                           Window.currentRow)
    for name, value in values.items():
        tagged = tagged.withColumn(f"_v_{name}", value).withColumn(
            f"_in_{name}", F.last(f"_v_{name}", ignorenulls=True).over(inner))
    ends = tagged.groupBy(key, "_bucket").agg(*[
        F.max_by(f"_v_{n}", F.when(F.col(f"_v_{n}").isNotNull(), F.col("seq"))).alias(f"_t_{n}") for n in values])
    outer = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select(key, "_bucket", *[F.last(f"_t_{n}", ignorenulls=True).over(outer).alias(f"_c_{n}")
                                          for n in values])
    joined = tagged.join(carry, [key, "_bucket"], "left")
    for name in values:
        joined = joined.withColumn(name, F.coalesce(F.col(f"_in_{name}"), F.col(f"_c_{name}")))
    return joined.drop("_bucket", *[f"_{p}_{n}" for n in values for p in ("v", "in", "c")])


def max_key(df: DataFrame, key: str) -> int:
    """The largest existing key, 0 when the table is empty (one scalar to the driver)."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def new_key(base: int) -> Column:
    """A fresh key per request: larger than every existing key and unique, since
    ``seq`` is unique among requests; deterministic across reruns."""
    return F.lit(base) + F.col("seq")


def new_line_key(base: int, stride: int) -> Column:
    """A fresh key per line of a request (``pos`` is the 0-based line position)."""
    return F.lit(base) + F.col("seq") * F.lit(stride) + F.col("pos") + F.lit(1)


def stride_for(lines: DataFrame) -> int:
    """One more than the largest line position, so line keys of two requests never collide."""
    value = lines.agg(F.max("pos")).first()[0]
    return int(value) + 2 if value is not None else 1


def overwrite(table: DataFrame, key: str, changes: DataFrame, *columns: str) -> DataFrame:
    """``table`` with the given columns replaced where ``changes`` has the key.

    Changed values may be NULL; a ``_hit`` flag tells a match from a NULL value.
    """
    tagged = changes.select(key, *[F.col(c).alias(f"_new_{c}") for c in columns], F.lit(True).alias("_hit"))
    joined = table.join(tagged, key, "left")
    out = [F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
           for c in table.columns]
    return joined.select(*out)



def exclusive_prefix_sums(df: DataFrame, key: str, values: dict[str, Column], bucket_seqs: int = 1 << 14
                          ) -> DataFrame:
    """Add, per row, the sum of each value over earlier rows (smaller ``seq``) of the same key.

    Two levels, so a key holding a large share of all rows is never one window
    partition: rows are cut into ``seq`` ranges of ``bucket_seqs``; sums inside a
    range use a window over (key, range), and the carry from earlier ranges is
    a running sum over the much smaller per-range totals.
    """
    b = F.floor(F.col("seq") / F.lit(bucket_seqs)).alias("_bucket")
    tagged = df.withColumn("_bucket", b)
    inner = Window.partitionBy(key, "_bucket").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    for name, value in values.items():
        tagged = tagged.withColumn(f"_v_{name}", value).withColumn(
            f"_in_{name}", F.coalesce(F.sum(f"_v_{name}").over(inner), F.lit(0)))
    totals = tagged.groupBy(key, "_bucket").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    outer = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(key, "_bucket", *[F.coalesce(F.sum(f"_t_{n}").over(outer), F.lit(0)).alias(f"_c_{n}")
                                            for n in values])
    joined = tagged.join(carry, [key, "_bucket"], "left")
    for name in values:
        joined = joined.withColumn(name, F.col(f"_in_{name}") + F.coalesce(F.col(f"_c_{name}"), F.lit(0)))
    drop = ["_bucket"] + [f"_{p}_{n}" for n in values for p in ("v", "in", "c")]
    return joined.drop(*drop)
