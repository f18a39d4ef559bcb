"""Cart clicks streamed into a clean, deduplicated event table.

Each micro-batch is deduplicated on ``seq`` within itself and then against the
rows already in the table. Copies of one event share its ``ts`` and so its
``event_date`` partition, so the check joins on (seq, event_date) and reads
only the partitions the batch touches (dynamic partition pruning through the
semi-join on the batch's days) rather than keeping every seq ever seen in
streaming state. Late events are kept however late. A batch replayed after a
failure finds its own rows already written and adds nothing, so stops and
restarts neither lose nor repeat events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.streaming.sources import read_stream, run_available

EVENT_COLUMNS = ["seq", "ts", "customer_id", "action", "product_id", "quantity", "event_date"]


def _table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as exc:  # a missing folder reads as an analysis error
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc) or "does not exist" in str(exc):
            return False
        raise


def append_new_events(batch: DataFrame, sink: str) -> None:
    """Append the batch's events whose seq is not in the table yet."""
    spark = batch.sparkSession
    events = batch.dropDuplicates(["seq"]).withColumn("event_date", F.to_date("ts"))
    if _table_exists(spark, sink):
        days = events.select("event_date").distinct()
        seen = spark.read.parquet(sink).join(days, "event_date", "left_semi").select("seq", "event_date")
        events = events.join(seen, ["seq", "event_date"], "left_anti")
    events.write.mode("append").partitionBy("event_date").parquet(sink)


def ingest_cart_events(spark: SparkSession, source: str, sink: str, checkpoint: str, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the ingest over all input now available; return the event table."""
    stream = read_stream(spark, source, "cart_events", file_glob, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(lambda df, _: append_new_events(df, sink))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_available(query)
    return spark.read.parquet(sink).select(*EVENT_COLUMNS)
