"""Declared schemas of the seven raw source tables and their readers.

Every source is read with its declared schema, so a drifted file fails at the
scan instead of silently changing key text (an integer ``rank`` hashed as
``1.0`` would change every trophy key). Only the columns a job needs survive
column pruning down to the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "raw_user_profile": T.StructType(
        [T.StructField("id", S), T.StructField("name", S), T.StructField("avatar_url", S)]
    ),
    "raw_title": T.StructType(
        [T.StructField("id", S), T.StructField("name", S), T.StructField("image_url", S)]
    ),
    "raw_trophy_set": T.StructType(
        [
            T.StructField("id", S),
            T.StructField("name", S),
            T.StructField("platform", S),
            T.StructField("icon_url", S),
        ]
    ),
    "raw_title_trophy_set": T.StructType(
        [T.StructField("title_id", S), T.StructField("trophy_set_id", S)]
    ),
    "raw_trophy": T.StructType(
        [
            T.StructField("id", S),
            T.StructField("trophy_set_id", S),
            T.StructField("rank", T.IntegerType()),
            T.StructField("title", S),
            T.StructField("detail", S),
            T.StructField("is_hidden", T.BooleanType()),
            T.StructField("trophy_type", S),
            T.StructField("icon_url", S),
            T.StructField("game_group_id", S),
        ]
    ),
    "raw_user_played_title": T.StructType(
        [
            T.StructField("user_id", S),
            T.StructField("title_id", S),
            T.StructField("last_played_at", TS),
            T.StructField("fetched_at", TS),
        ]
    ),
    "raw_user_earned_trophy": T.StructType(
        [
            T.StructField("user_id", S),
            T.StructField("trophy_id", S),
            T.StructField("earned_at", TS),
            T.StructField("fetched_at", TS),
        ]
    ),
}

SOURCE_NAMES = tuple(SOURCE_SCHEMAS)


def read_parquet_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the declared schema of ``name``."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_jdbc_source(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    predicates: list[str] | None = None,
) -> DataFrame:
    """Read a source table over JDBC, conformed to its declared schema.

    A plain JDBC read is one partition, which serialises the largest tables
    through a single task. Pass ``predicates`` (one WHERE clause per partition,
    the usual choice for text ids, e.g. ranges of ``hashtext(id)``) or a
    numeric ``partition_column`` with bounds to read in parallel.
    """
    props = dict(properties or {})
    if predicates:
        df = spark.read.jdbc(url, table, predicates=predicates, properties=props)
    elif partition_column:
        df = spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return conform(df, name)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the declared columns of source ``name``, in order."""
    schema = SOURCE_SCHEMAS[name]
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Sources:
    """The seven raw tables of one snapshot, as DataFrames.

    All jobs take a ``Sources``; build it once per run so every job of a run
    sees the same snapshot and reads each table through one plan.
    """

    user_profile: DataFrame
    title: DataFrame
    trophy_set: DataFrame
    title_trophy_set: DataFrame
    trophy: DataFrame
    user_played_title: DataFrame
    user_earned_trophy: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> "Sources":
        def r(n: str) -> DataFrame:
            return read_parquet_source(spark, folder, n)

        return cls(
            user_profile=r("raw_user_profile"),
            title=r("raw_title"),
            trophy_set=r("raw_trophy_set"),
            title_trophy_set=r("raw_title_trophy_set"),
            trophy=r("raw_trophy"),
            user_played_title=r("raw_user_played_title"),
            user_earned_trophy=r("raw_user_earned_trophy"),
        )

    @classmethod
    def from_jdbc(
        cls,
        spark: SparkSession,
        url: str,
        schema: str | None = None,
        properties: dict[str, str] | None = None,
        partitions: dict[str, dict] | None = None,
    ) -> "Sources":
        """Read the seven tables of a database.

        ``partitions`` maps a table name to the options of ``read_jdbc_source``
        that split its read, such as ``predicates``; the two activity tables
        should have them.
        """
        prefix = f"{schema}." if schema else ""
        return cls.from_frames(
            {
                n: read_jdbc_source(spark, url, f"{prefix}{n}", n, properties, **(partitions or {}).get(n, {}))
                for n in SOURCE_NAMES
            }
        )

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame]) -> "Sources":
        """Build from frames keyed by source table name, conforming each."""
        return cls(
            user_profile=conform(frames["raw_user_profile"], "raw_user_profile"),
            title=conform(frames["raw_title"], "raw_title"),
            trophy_set=conform(frames["raw_trophy_set"], "raw_trophy_set"),
            title_trophy_set=conform(frames["raw_title_trophy_set"], "raw_title_trophy_set"),
            trophy=conform(frames["raw_trophy"], "raw_trophy"),
            user_played_title=conform(frames["raw_user_played_title"], "raw_user_played_title"),
            user_earned_trophy=conform(frames["raw_user_earned_trophy"], "raw_user_earned_trophy"),
        )

    def replace(self, **frames: DataFrame) -> "Sources":
        """A copy with some tables swapped, e.g. plays up to a cutoff."""
        values = {k: getattr(self, k) for k in self.__dataclass_fields__}
        values.update(frames)
        return Sources(**values)

    def as_dict(self) -> dict[str, DataFrame]:
        return {f"raw_{k}": getattr(self, k) for k in self.__dataclass_fields__}
