"""Documents in ascending id order over many tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_ID = -2**63


def in_id_order(documents: DataFrame, columns: list[str], with_next: bool = False,
                ids_from: DataFrame | None = None) -> DataFrame:
    """``columns`` of the documents, dealt by ascending doc_id into numbered parts of like
    size and sorted within each; part k comes before part k + 1.

    Adds ``part``. With ``with_next``, each part also ends with the row that
    follows it (after the last part: the first row of all), marked ``guest``.
    Nulls come first; equal ids are ordered by the first of the other columns.
    ``ids_from`` can name a cheaper table with the same doc_ids to find the parts from.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = (documents if ids_from is None else ids_from).select(F.coalesce("doc_id", F.lit(LEAST_ID)).alias("id"))
    cuts = np.unique(np.array(ids.approxQuantile("id", [k / parts for k in range(1, parts)], 0.1 / parts)
                              if parts > 1 else [], np.float64)).astype(np.int64)

    @F.pandas_udf("int")
    def part_of(column: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, column.to_numpy(np.int64), "right").astype(np.int32))

    dealt = documents.select(*columns, F.coalesce("doc_id", F.lit(LEAST_ID)).alias("_id")) \
        .withColumn("part", part_of("_id"))
    if with_next:
        firsts = {r.part: r.id for r in ids.groupBy(part_of("id").alias("part")).agg(F.min("id").alias("id")).collect()}
        present = sorted(firsts)
        before = [F.struct(F.lit(firsts[p]).cast("long").alias("id"), F.lit(present[k - 1]).alias("part"))
                  for k, p in enumerate(present)]
        guests = F.transform(F.filter(F.array(*before), lambda x: x["id"] == F.col("_id")),
                             lambda x: F.struct(x["part"].alias("part"), F.lit(True).alias("guest"))) \
            if before else F.array().cast("array<struct<part:int,guest:boolean>>")
        own = F.array(F.struct(F.col("part").alias("part"), F.lit(False).alias("guest")))
        dealt = dealt.withColumn("at", F.explode(F.concat(own, guests))).select(*columns, "_id", "at.part", "at.guest")
    order = ["guest"] * with_next + ["_id", *[c for c in columns if c != "doc_id"][:1]]
    return dealt.repartitionById(len(cuts) + 1, F.col("part")).sortWithinPartitions("part", *order).drop("_id")
