"""Structured Streaming upkeep of first touches, registration cohorts and month edges.

Raw tables arrive as Parquet files in one folder per table; each source reads
them with the table's declared schema, a bounded number of files per micro-batch.
Progress lives in each query's checkpoint location, so a stopped query resumes
where it left off.

* :func:`start_first_touch_stream` keeps every user's first time per label.
  A streaming ``min`` aggregation (state in the checkpoint, update mode) emits
  only the (user, label) pairs whose time went down, and ``foreachBatch``
  merges them into the first-touch table. The merge keeps the earlier
  time, so replaying a batch after a failure changes nothing.
* :func:`start_registration_streams` counts sign-up rows and distinct users per
  registration month: one streaming count, and one count after a streaming
  de-duplication of (month, user). Both results are small (one row per month)
  and are rewritten whole after each batch.
* :func:`start_cohort_flow_stream` keeps every month's flow edges current.
  Each micro-batch's sign-up rows are kept under the batch id and its touches'
  first times merged; only the months of changed users or new sign-ups are
  recomputed and rewritten.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortpath.functions.periods import cohort_month
from cohortpath.operators.milestones import REGISTRATION, first_touches, product_touches
from cohortpath.plans.incremental import (
    apply_to_month_edges, merge_first_touches, read_first_touches, read_month_edges,
    remember_signups,
)
from cohortpath.session import materialize, stage_scope
from cohortpath.sources.tables import ACTIVITY_TABLES, TABLE_SCHEMAS

MONTH_KEY = "cohort_month"
STREAM_TABLES = ("app_users", *[a.name for a in ACTIVITY_TABLES])


def read_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int = 1) -> DataFrame:
    """A streaming DataFrame over the Parquet files of one raw table, in arrival order."""
    return (spark.readStream.schema(TABLE_SCHEMAS[name])
            .option("maxFilesPerTrigger", files_per_batch).parquet(folder))


def read_streams(spark: SparkSession, folders: Mapping[str, str],
                 files_per_batch: int = 1) -> dict[str, DataFrame]:
    return {name: read_stream(spark, folders[name], name, files_per_batch)
            for name in STREAM_TABLES if name in folders}


def _touch_stream(streams: Mapping[str, DataFrame], markets: DataFrame) -> DataFrame:
    """Product touches and sign-ups of the streams as ``(user_id, label, ts)`` rows.

    Bids are checked against the market table with a stream-static semi join.
    """
    tables = dict(streams)
    tables["markets"] = markets
    touches = product_touches(tables)
    regs = (streams["app_users"].where(F.col("user_id").isNotNull()
                                        & F.col("registered_date").isNotNull())
            .select("user_id", F.lit(REGISTRATION).alias("label"),
                    F.col("registered_date").alias("ts")))
    return touches.unionByName(regs)


def start_first_touch_stream(spark: SparkSession, folders: Mapping[str, str], markets: DataFrame,
                             store_dir: str, checkpoint_dir: str,
                             files_per_batch: int = 1) -> StreamingQuery:
    """Start the first-touch upkeep; it processes what is available, then stops."""
    touches = _touch_stream(read_streams(spark, folders, files_per_batch), markets)
    lowest = touches.groupBy("user_id", "label").agg(F.min("ts").alias("first_time"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        with stage_scope(batch.sparkSession):
            merge_first_touches(batch.sparkSession, batch, store_dir)

    return (lowest.writeStream.outputMode("update").foreachBatch(merge)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def read_first_touch_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """``(user_id, label, first_time)`` as the stream has stored it."""
    return read_first_touches(spark, store_dir)


def start_registration_streams(spark: SparkSession, users_folder: str, out_dir: str,
                               checkpoint_dir: str,
                               files_per_batch: int = 1) -> list[StreamingQuery]:
    """Start the two registration counts; each processes what is available, then stops."""
    users = read_stream(spark, users_folder, "app_users", files_per_batch)
    rows = users.where(F.col("registered_date").isNotNull()).select(
        cohort_month(F.col("registered_date")).alias(MONTH_KEY), "user_id")
    sign_ups = rows.groupBy(MONTH_KEY).agg(F.count(F.lit(1)).alias("sign_up_rows"))
    distinct_users = (rows.where(F.col("user_id").isNotNull()).dropDuplicates([MONTH_KEY, "user_id"])
                      .groupBy(MONTH_KEY).agg(F.count(F.lit(1)).alias("users")))

    def rewrite(path: str):
        def write(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(path)
        return write

    return [
        sign_ups.writeStream.outputMode("complete").foreachBatch(rewrite(f"{out_dir}/sign_ups"))
        .option("checkpointLocation", f"{checkpoint_dir}/sign_ups")
        .trigger(availableNow=True).start(),
        distinct_users.writeStream.outputMode("complete")
        .foreachBatch(rewrite(f"{out_dir}/users"))
        .option("checkpointLocation", f"{checkpoint_dir}/users")
        .trigger(availableNow=True).start(),
    ]


def read_registration_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(cohort_month, sign_up_rows, users)`` as the registration streams left them."""
    sign_ups = spark.read.parquet(f"{out_dir}/sign_ups")
    users = spark.read.parquet(f"{out_dir}/users")
    return (sign_ups.join(users, MONTH_KEY, "left")
            .select(MONTH_KEY, F.col("sign_up_rows").cast("long"),
                    F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users")))


def start_cohort_flow_stream(spark: SparkSession, folders: Mapping[str, str], markets: DataFrame,
                             state_dir: str, checkpoint_dir: str, rule: str = "last_midnight",
                             files_per_batch: int = 1) -> StreamingQuery:
    """Start the month-edge upkeep; it processes what is available, then stops."""
    streams = read_streams(spark, folders, files_per_batch)
    touches = _touch_stream(streams, markets)

    def apply(batch: DataFrame, batch_id: int) -> None:
        session, delivery_id = batch.sparkSession, f"batch-{batch_id}"
        with stage_scope(session):
            batch = materialize(batch, "micro-batch")  # read from its files once
            signup_rows = batch.where(F.col("label") == REGISTRATION).select(
                "user_id", F.col("ts").alias("registered_date"))
            all_signups = remember_signups(session, delivery_id, signup_rows, state_dir)
            products = batch.where(F.col("label") != REGISTRATION)
            apply_to_month_edges(session, signup_rows, all_signups, first_touches(products),
                                 state_dir, delivery_id, rule)

    return (touches.writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def read_cohort_flow_store(spark: SparkSession, state_dir: str) -> DataFrame:
    """``(cohort_month, source, target, uniques, avg_time)`` as the stream has stored it."""
    return read_month_edges(spark, f"{state_dir}/edges")

