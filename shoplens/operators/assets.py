"""Picking a picture file for every product from a file listing.

A product's picture is looked up by its lower-cased, space-collapsed name, then
by its category, then a default. A looked-up base name resolves to a listed
file: the name itself, its stem, or the stem with .png, .jpg or .jpeg, trying
exact spellings before case-insensitive ones, in that candidate order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IMAGE_EXTENSIONS = ("png", "jpg", "jpeg")


def resolve_files(bases: DataFrame, listing: DataFrame) -> DataFrame:
    """(base, file): the listed file that each base name resolves to, if any."""
    stem = F.regexp_replace("base", r"\.[^.]*$", "")
    names = F.array("base", stem, *[F.concat(stem, F.lit(f".{x}")) for x in IMAGE_EXTENSIONS])
    cands = bases.select("base").distinct().select("base", F.posexplode(names).alias("rank", "candidate"))
    files = listing.select(F.col("file_name").alias("file")).filter(F.col("file").isNotNull())
    exact = cands.join(files, F.col("candidate") == F.col("file")).select("base", "file", F.col("rank").alias("prio"))
    loose = cands.join(files, F.lower("candidate") == F.lower("file")).select(
        "base", "file", (F.col("rank") + 100).alias("prio"))
    return exact.unionByName(loose).groupBy("base").agg(F.min_by("file", F.struct("prio", "file")).alias("file"))


def _pictures(lookup: DataFrame, key: str, resolved: DataFrame) -> DataFrame:
    """(``key``, ``key``_file) of every looked-up name that resolves; the first by name if a key repeats."""
    return (lookup.select(F.col("name").alias(key), F.col("picture").alias("base")).join(resolved, "base")
            .groupBy(key).agg(F.min("file").alias(f"{key}_file")))


def match_product_assets(products: DataFrame, listing: DataFrame, names: DataFrame, categories: DataFrame,
                         default_file: str) -> DataFrame:
    """Every product with ``image_file`` and how it was matched: 'name', 'category',
    or 'default' (the default file, resolved against the listing when present).

    ``names`` and ``categories`` (name, picture) say which picture belongs to a
    lower-case, single-spaced product name or to a lower-case category.
    """
    default = products.sparkSession.createDataFrame([(default_file,)], "base string")
    resolved = resolve_files(names.select(F.col("picture").alias("base")).unionByName(
        categories.select(F.col("picture").alias("base"))).unionByName(default), listing)
    keyed = products.select(
        "product_id", "product_name", "category_name",
        F.trim(F.regexp_replace(F.lower("product_name"), r"\s+", " ")).alias("by_name"),
        F.lower(F.regexp_replace(F.col("category_name"), r"^\s+|\s+$", "")).alias("by_category"),
        F.lit(default_file).alias("base"))
    joined = (keyed.join(_pictures(names, "by_name", resolved), "by_name", "left")
              .join(_pictures(categories, "by_category", resolved), "by_category", "left")
              .join(resolved, "base", "left"))
    return joined.select(
        "product_id", "product_name", "category_name",
        F.coalesce("by_name_file", "by_category_file", "file", F.lit(default_file)).alias("image_file"),
        F.when(F.col("by_name_file").isNotNull(), "name").when(F.col("by_category_file").isNotNull(), "category")
        .otherwise("default").alias("matched_by"))
