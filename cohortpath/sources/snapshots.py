"""Stored edge tables, partitioned by cohort month, and CSV export of milestones.

Months are written with dynamic partition overwrite, so a write replaces
exactly the months present in the written rows and leaves every other month
as it was. Readers pass the declared schema instead of inferring it, so the
partition column comes back as ``date`` and every type is stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortpath.sources.versions import current_path, path_exists

MONTH_KEY = "cohort_month"

EDGE_SCHEMA = T.StructType([
    T.StructField("source", T.StringType(), True),
    T.StructField("target", T.StringType(), True),
    T.StructField("uniques", T.LongType(), True),
    T.StructField("avg_time", T.DoubleType(), True),
])

MONTH_EDGE_SCHEMA = T.StructType([T.StructField(MONTH_KEY, T.DateType(), True), *EDGE_SCHEMA.fields])

MILESTONE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType(), True),
    T.StructField("play_type", T.StringType(), True),
    T.StructField("ftp", T.TimestampNTZType(), True),
])

MONTH_MILESTONE_SCHEMA = T.StructType([T.StructField(MONTH_KEY, T.DateType(), True),
                                       *MILESTONE_SCHEMA.fields])

# Microsecond text for timestamps in CSV; the default keeps only milliseconds.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_months(df: DataFrame, path: str, one_task_per_month: bool = True,
                 keep_others: bool = True) -> None:
    """Write ``df`` partitioned by ``cohort_month``, replacing only the months it holds.

    Without ``keep_others`` the whole table is replaced.

    Edge tables hold at most one row per label pair and month, so by default
    each month is written by one task into one file; pass
    ``one_task_per_month=False`` for tables whose months grow with the data.
    """
    if one_task_per_month:
        df = df.repartition(MONTH_KEY)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if keep_others else "static")
     .partitionBy(MONTH_KEY).parquet(path))


def read_months(spark: SparkSession, path: str, schema: T.StructType = MONTH_EDGE_SCHEMA) -> DataFrame:
    """Read a month-partitioned table with its declared schema; a missing table reads empty.

    Of a table with versions, this reads the last finished one.
    """
    path = current_path(spark, path)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def stored_months(spark: SparkSession, path: str) -> DataFrame:
    """``(cohort_month)`` of the months present in a stored table (partition values only)."""
    return read_months(spark, path).select(MONTH_KEY).distinct()


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType = EDGE_SCHEMA) -> DataFrame:
    """Read a snapshot back with its declared schema; a missing snapshot reads as no rows."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_milestones_csv(df: DataFrame, path: str) -> None:
    """Write milestones as CSV with one header line and microsecond times."""
    (df.select(*[f.name for f in MILESTONE_SCHEMA.fields]).write.mode("overwrite")
     .option("header", True).option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
     .csv(path))


def read_milestones_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read milestones CSV back with the declared schema."""
    return (spark.read.schema(MILESTONE_SCHEMA).option("header", True)
            .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT).csv(path))

