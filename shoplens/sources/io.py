"""Reading and writing the shop tables as files or from a database.

Written table sets are immutable folders: every run writes a folder that did
not exist before, tables first and a small ``_tables`` manifest last. Readers
open a set only through its manifest, so a set whose writer died half way is
never seen (all tables or none).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.exprs import month_key
from shoplens.sources.schemas import COLUMN_DEFAULTS, SHOP_TABLES

MANIFEST = "_tables"
MANIFEST_SCHEMA = "table_name string, row_count bigint, partitions bigint"


def appended(base: DataFrame, rows: DataFrame) -> DataFrame:
    """``base`` with new rows."""
    return base.unionByName(rows.select(*base.columns))


def replaced(base: DataFrame, key: str, changed: DataFrame | None = None, removed: DataFrame | None = None
             ) -> DataFrame:
    """``base`` without the rows whose key is in ``changed`` or ``removed``, plus ``changed``."""
    parts = [df.select(key) for df in (changed, removed) if df is not None]
    keys = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    kept = base.join(keys.distinct(), key, "left_anti").select(*base.columns)
    return kept if changed is None else appended(kept, changed)


def _header(spark: SparkSession, location: str) -> list[str]:
    """The column names of CSV files, in their order."""
    return spark.read.option("header", "true").csv(location).columns


def read_typed(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One shop table read with its fixed schema, never inferred.

    A column missing from the files takes its default (stock 0, status
    Pending); NULLs present in the files stay NULL. For JSON the default is
    applied per record, where the key is absent.
    """
    schema = SHOP_TABLES[name]
    defaults = COLUMN_DEFAULTS.get(name, {})
    if fmt == "json" and defaults:
        raw = spark.read.text(location)
        keys = F.from_json("value", "map<string,string>")
        parsed = raw.select(F.from_json("value", schema).alias("r"), keys.alias("k")).select("r.*", "k")
        for column, value in defaults.items():
            parsed = parsed.withColumn(column, F.when(F.map_contains_key("k", column), F.col(column))
                                       .otherwise(F.lit(value).cast(schema[column].dataType)))
        return parsed.select(*schema.fieldNames())
    if fmt == "csv":  # values belong to columns by position, so the schema follows the header
        present = _header(spark, location)
        named = T.StructType([schema[c] if c in schema.names else T.StructField(c, T.StringType()) for c in present])
        df = spark.read.schema(named).option("header", "true").csv(location)
    else:
        present = spark.read.format(fmt).load(location).columns if defaults else schema.names
        df = spark.read.schema(schema).format(fmt).load(location)
    for column in schema.names:
        if column not in present:
            df = df.withColumn(column, F.lit(defaults.get(column)).cast(schema[column].dataType))
    return df.select(*schema.names)


def source_location(path: str, name: str, fmt: str) -> str:
    return f"{path.rstrip('/')}/{name}.parquet" if fmt == "parquet" else f"{path.rstrip('/')}/{name}"


def write_table_set(frames: dict[str, DataFrame], folder: str, partition_by: dict[str, str] | None = None
                    ) -> DataFrame:
    """Write tables whole under ``folder/<name>`` then the manifest; returns the manifest
    rows (table_name, row_count, partitions)."""
    if not frames:
        raise ValueError("nothing to write")
    spark = next(iter(frames.values())).sparkSession
    partition_by = partition_by or {}
    entries = []
    for name, df in frames.items():
        writer = df.write.mode("errorifexists")
        if name in partition_by:
            writer = writer.partitionBy(partition_by[name])
        writer.parquet(f"{folder}/{name}")
        written = spark.read.schema(df.schema).parquet(f"{folder}/{name}")
        parts = written.select(F.countDistinct(partition_by[name])).first()[0] if name in partition_by else 1
        entries.append((name, written.count(), int(parts)))
    manifest = spark.createDataFrame(entries, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("errorifexists").json(f"{folder}/{MANIFEST}")
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{folder}/{MANIFEST}")


def read_table_set(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The tables of a committed set; fails without a manifest."""
    names = [r.table_name for r in spark.read.schema(MANIFEST_SCHEMA).json(f"{folder}/{MANIFEST}").collect()]
    return {name: spark.read.parquet(f"{folder}/{name}") for name in names}


def load_shop_tables(spark: SparkSession, path: str, fmt: str, target: str) -> DataFrame:
    """Read the ten shop tables with fixed schemas and defaults, write them as typed
    Parquet under ``target``, and report per table: rows, NULL keys, repeated keys.

    The key statistics come from one aggregate per table over the written copy.
    """
    frames = {name: read_typed(spark, source_location(path, name, fmt), name, fmt) for name in SHOP_TABLES}
    write_table_set(frames, target)
    stats = []
    for name in SHOP_TABLES:
        df = spark.read.parquet(f"{target}/{name}")
        key = df.columns[0]
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        stats.append(per_key.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("key_nulls"),
            F.coalesce(F.sum(F.when(F.col(key).isNotNull() & (F.col("n") > 1), F.col("n"))), F.lit(0))
            .cast("bigint").alias("key_repeats"),
        ))
    out = stats[0]
    for s in stats[1:]:
        out = out.unionByName(s)
    return out


def write_shop_tables(tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Persist the ten tables unchanged to a new folder, orders partitioned by month.

    ``sales_orders`` gains the partition column ``order_month`` (YYYY-MM);
    reading it back without that column gives the input rows.
    """
    frames = dict(tables)
    frames["sales_orders"] = frames["sales_orders"].withColumn("order_month", month_key("order_date"))
    return write_table_set(frames, target, {"sales_orders": "order_month"})


def read_database(spark: SparkSession, url: str, table_names: dict[str, str] | None = None,
                  partitions: int = 8, properties: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Scan the shop tables of an operational database in parallel.

    Each table is read with ``partitions`` range scans on its integer key
    between the key's current bounds, then cast to the shop schema.
    ``table_names`` maps our table names to the database's.
    """
    table_names = table_names or {name: name for name in SHOP_TABLES}
    properties = dict(properties or {})
    frames = {}
    for name, schema in SHOP_TABLES.items():
        source = table_names[name]
        key = schema.fieldNames()[0]
        bounds = (spark.read.format("jdbc").options(url=url, **properties)
                  .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {source}").load().first())
        reader = spark.read.format("jdbc").options(url=url, dbtable=source, **properties)
        if bounds is not None and bounds[0] is not None:
            reader = reader.options(partitionColumn=key, lowerBound=str(bounds[0]), upperBound=str(bounds[1] + 1),
                                    numPartitions=str(partitions))
        df = reader.load()
        frames[name] = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) if f.name in df.columns
                                   else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    return frames
