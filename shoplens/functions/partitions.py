"""How rows are dealt to tasks when tables grow."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task sorts or counts, about.
TASK_ROWS = 250_000


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, which has about ``rows`` rows, with equal keys in one task and more tasks for more rows.

    What follows on the same keys needs no other shuffle, and no more memory in a task for a larger table.
    """
    tasks = -(-rows // TASK_ROWS)
    return df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), *keys) if tasks > 1 else df
