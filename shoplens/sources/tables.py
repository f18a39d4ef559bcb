"""The bundle of shop tables that every operator takes.

``Tables`` loads a table the first time it is used, always with its fixed
schema, so a job that touches three tables lists and reads only those three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.schemas import ALL_TABLES


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table named ``name`` under ``path`` with its fixed schema."""
    schema = ALL_TABLES[name]
    location = f"{path.rstrip('/')}/{name}.{fmt}" if fmt == "parquet" else f"{path.rstrip('/')}/{name}"
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(location)


class Tables:
    """Lazily loaded shop tables, by name, from one folder or from given DataFrames.

    ``Tables.at(spark, path)`` reads ``<path>/<name>.parquet`` on first access;
    ``Tables.of(spark, suppliers=df, ...)`` wraps DataFrames built elsewhere
    (tests, streams, the output of a bulk change). ``replace`` returns a new
    bundle with some tables swapped, leaving this one unchanged.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.path = path
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._derived: dict[str, DataFrame] = {}

    @classmethod
    def at(cls, spark: SparkSession, path: str, fmt: str = "parquet") -> "Tables":
        return cls(spark, path, fmt)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, "parquet", frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ALL_TABLES:
            raise AttributeError(name)
        frames = self.__dict__["_frames"]
        if name not in frames:
            if self.path is None:
                raise AttributeError(f"table {name!r} was not given")
            frames[name] = read_table(self.spark, self.path, name, self.fmt)
        return frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.path, self.fmt, merged)

    def with_derived(self, **frames: DataFrame) -> "Tables":
        """A bundle that also carries precomputed derived frames (such as
        per-order line totals) for operators to reuse instead of recomputing."""
        out = Tables(self.spark, self.path, self.fmt, self._frames)
        out._derived = {**self._derived, **frames}
        return out

    def derived(self, name: str) -> DataFrame | None:
        return self._derived.get(name)
