"""Running a bulk change: apply it, write the changed tables and its outcomes.

A change is a function ``(tables, ...) -> (outcomes, changed_tables)``. The
outcomes and every changed table are written together as one new table set
(see ``shoplens.sources.io``), so a reader sees all of a change or none of it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import new_folder
from shoplens.sources.io import write_table_set


def run_change(spark: SparkSession, name: str, change: Callable[[], tuple[DataFrame, dict[str, DataFrame]]]
               ) -> DataFrame:
    """Apply ``change``, write ``outcomes`` and the changed tables to a new folder,
    and return the outcomes as read back from it."""
    outcomes, tables = change()
    folder = new_folder(spark, name)
    write_table_set({"outcomes": outcomes, **tables}, folder)
    return spark.read.parquet(f"{folder}/outcomes")
