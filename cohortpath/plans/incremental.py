"""Incremental upkeep: first touches merged per delivery, and month edges refreshed.

Deliveries of raw rows arrive over time, late and earlier-dated rows included.
Two stored tables follow them:

* **First touches** ``(user_id, label, first_time)``. A delivery appends the rows
  that are new or earlier than what is stored, and nothing else; readers take each
  row's earliest time. Now and then the table is compacted into a new version. No
  stored row is ever overwritten, so a stop loses nothing, and merging the same
  delivery twice changes nothing.
* **Month edges**, partitioned by ``cohort_month``. After a delivery, only the
  cohort months of users whose first touches changed (or who signed up in the
  delivery) are recomputed; a month is rewritten only when its edges differ
  from the stored ones. A month whose edges vanish is replaced by a single
  marker row that readers skip, so clearing never deletes files by path.

Sign-up rows and market rows are kept per delivery id: re-running a delivery
replaces its own rows instead of appending them again. So are bids whose market
doesn't qualify yet; the delivery that brings the market's status counts them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortpath.operators.milestones import (
    REGISTRATION, collapse_repeats, first_touches, monthly_signups, product_touches,
    qualifying_markets, signups, union_all,
)
from cohortpath.plans.flows import MONTH_KEY, flow_by_month
from cohortpath.session import materialize, stage_scope
from cohortpath.sources.snapshots import MONTH_EDGE_SCHEMA, write_months
from cohortpath.sources.tables import ACTIVITY_TABLES, TABLE_SCHEMAS
from cohortpath.sources.versions import (
    current_path, last_version, names_in, next_version, path_exists,
)

# Deliveries appended before the first-touch table is compacted.
APPENDED_DELIVERIES = 50

FIRST_TOUCH_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType(), True),
    T.StructField("label", T.StringType(), True),
    T.StructField("first_time", T.TimestampNTZType(), True),
])


def _empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], TABLE_SCHEMAS[name])


def delivery_first_touches(tables: Mapping[str, DataFrame], with_registration: bool = True) -> DataFrame:
    """``(user_id, label, first_time)`` of one delivery, orphan user ids included.

    With ``with_registration`` a user's earliest sign-up time is its
    ``registered_date`` first touch.
    """
    touches = product_touches(tables)
    if with_registration:
        regs = signups(tables["app_users"]).select(
            "user_id", F.lit(REGISTRATION).alias("label"), F.col("registered_date").alias("ts"))
        touches = touches.unionByName(regs)
    return first_touches(touches)


def _stored_touches(spark: SparkSession, store_dir: str) -> DataFrame:
    """All appended rows, in which a user and label may come several times."""
    if not last_version(spark, store_dir).number:
        return spark.createDataFrame([], FIRST_TOUCH_SCHEMA)
    stored = spark.read.schema(FIRST_TOUCH_SCHEMA).parquet(current_path(spark, store_dir))
    return stored.select(*FIRST_TOUCH_SCHEMA.names)


def _earliest(touches: DataFrame) -> DataFrame:
    return touches.groupBy("user_id", "label").agg(F.min("first_time").alias("first_time"))


def read_first_touches(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored first touches, one row per user and label (none if nothing is stored yet)."""
    return _earliest(_stored_touches(spark, store_dir))


def merge_first_touches(spark: SparkSession, batch_first: DataFrame, store_dir: str,
                        changed_users_dir: str | None = None) -> DataFrame:
    """Merge a batch's first touches into the stored table; return the rows that changed.

    Changed rows are new (user, label) pairs and pairs whose time went down. Only they are
    written. Of the stored rows, those of the batch's own pairs are compared; a batch small
    enough is sent to the scan, so that no other stored row is shuffled.

    With ``changed_users_dir``, the users of the changed rows are stored there before the
    table is touched. A folder that an earlier, broken-off run completed is kept:
    after such a run the table may hold the batch already and show no change.
    """
    keys = ["user_id", "label"]
    batch = materialize(batch_first.select(*FIRST_TOUCH_SCHEMA.names), "batch")
    known = _earliest(_stored_touches(spark, store_dir).join(batch.select(*keys), keys, "left_semi"))
    changed = (batch.join(known.withColumnRenamed("first_time", "known"), keys, "left")
               .where(F.col("known").isNull() | (F.col("first_time") < F.col("known")))
               .select(*FIRST_TOUCH_SCHEMA.names))
    changed = materialize(changed, "changed")
    if changed_users_dir and not path_exists(spark, f"{changed_users_dir}/_SUCCESS"):
        changed.select("user_id").distinct().write.mode("overwrite").parquet(changed_users_dir)
    _append_touches(spark, changed, store_dir)
    return changed


def _append_touches(spark: SparkSession, changed: DataFrame, store_dir: str) -> None:
    last = last_version(spark, store_dir)
    version = last if last.number else next_version(spark, store_dir)
    parts = [name for name in names_in(spark, version.folder) if name.startswith("part=")]
    changed.hint("rebalance").write.mode("append").parquet(f"{version.folder}/part={len(parts)}")
    if not last.number:
        version.finish(spark)
    elif len(parts) > APPENDED_DELIVERIES:
        compact_first_touches(spark, store_dir)


def compact_first_touches(spark: SparkSession, store_dir: str) -> None:
    """Write the stored table anew with one row per user and label, then switch readers to it."""
    version = next_version(spark, store_dir)
    table = read_first_touches(spark, store_dir).withColumn("part", F.lit(0))
    table.write.mode("overwrite").partitionBy("part").parquet(version.folder)
    version.finish(spark)


def upsert_first_touches(spark: SparkSession, delivery_id: str,
                         delivery: Mapping[str, DataFrame], state_dir: str) -> int:
    """Merge one delivery into ``state_dir``'s first-touch table; return how many rows changed.

    Market rows are remembered across deliveries, so a later bid still finds the
    status of a market delivered earlier.
    """
    with stage_scope(spark):
        new_users, _, markets = _remember_dimensions(spark, delivery_id, delivery, state_dir)
        batch = {a.name: _delivery_table(spark, delivery, a.name) for a in ACTIVITY_TABLES}
        batch["markets"] = markets
        batch["bids"] = _bids_to_count(spark, delivery_id, delivery, markets, state_dir)
        batch["app_users"] = new_users
        return merge_first_touches(spark, delivery_first_touches(batch),
                                   f"{state_dir}/first_touches").count()


# ---- month edges kept current -----------------------------------------------------------

def _delivery_table(spark: SparkSession, delivery: Mapping[str, DataFrame], name: str) -> DataFrame:
    return delivery[name] if name in delivery else _empty(spark, name)


SIGNUP_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType(), True),
    T.StructField("registered_date", T.TimestampNTZType(), True),
])

MARKET_SCHEMA = T.StructType([
    T.StructField("marketid", T.LongType(), True),
    T.StructField("marketstatus", T.IntegerType(), True),
])


WAITING_BID_SCHEMA = T.StructType([
    T.StructField("userid", T.LongType(), True),
    T.StructField("marketid", T.LongType(), True),
    T.StructField("createdat", T.TimestampNTZType(), True),
])


def _store_by_delivery(df: DataFrame, path: str, delivery_id: str) -> None:
    (df.withColumn("delivery", F.lit(delivery_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("delivery").parquet(path))


def _read_by_delivery(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    full = T.StructType([*schema.fields, T.StructField("delivery", T.StringType())])
    return spark.read.schema(full).parquet(path).select(*schema.names)


def remember_signups(spark: SparkSession, delivery_id: str, new_signups: DataFrame,
                     state_dir: str) -> DataFrame:
    """Keep a delivery's sign-up rows ``(user_id, registered_date)`` under its id; return all kept."""
    path = f"{state_dir}/signups"
    _store_by_delivery(new_signups.select(*SIGNUP_SCHEMA.names), path, delivery_id)
    return _read_by_delivery(spark, path, SIGNUP_SCHEMA)


def _remember_dimensions(spark: SparkSession, delivery_id: str, delivery: Mapping[str, DataFrame],
                         state_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Keep a delivery's sign-up and market rows under its id; return (new users, all users, all markets)."""
    new_users = _delivery_table(spark, delivery, "app_users").select(*SIGNUP_SCHEMA.names)
    users = remember_signups(spark, delivery_id, new_users, state_dir)
    markets_dir = f"{state_dir}/markets"
    _store_by_delivery(_delivery_table(spark, delivery, "markets").select(*MARKET_SCHEMA.names),
                       markets_dir, delivery_id)
    return new_users, users, _read_by_delivery(spark, markets_dir, MARKET_SCHEMA)


def _bids_to_count(spark: SparkSession, delivery_id: str, delivery: Mapping[str, DataFrame],
                   markets: DataFrame, state_dir: str) -> DataFrame:
    """A delivery's bids, and earlier ones whose market gets its qualifying status with it.

    Of the bids on other markets, each user's earliest per market waits in
    ``state_dir`` for a delivery with that status.
    """
    path, columns = f"{state_dir}/waiting_bids", WAITING_BID_SCHEMA.names
    bids = _delivery_table(spark, delivery, "bids").select(*columns)
    waiting = (bids.where("userid is not null and createdat is not null")
               .join(qualifying_markets(markets), "marketid", "left_anti")
               .groupBy("userid", "marketid").agg(F.min("createdat").alias("createdat")))
    _store_by_delivery(waiting, path, delivery_id)
    new_status = qualifying_markets(_delivery_table(spark, delivery, "markets"))
    released = _read_by_delivery(spark, path, WAITING_BID_SCHEMA).join(
        new_status, "marketid", "left_semi")
    return bids.unionByName(released)


def read_month_edges(spark: SparkSession, edges_dir: str) -> DataFrame:
    """Stored month edges without the markers of cleared months."""
    if not path_exists(spark, edges_dir):
        return spark.createDataFrame([], MONTH_EDGE_SCHEMA)
    return (spark.read.schema(MONTH_EDGE_SCHEMA).parquet(edges_dir)
            .where(F.col("source").isNotNull()).select(*MONTH_EDGE_SCHEMA.names))


def refresh_month_edges(spark: SparkSession, delivery_id: str, delivery: Mapping[str, DataFrame],
                        state_dir: str, rule: str = "last_midnight") -> list:
    """Apply one delivery of raw tables and rewrite the edges of the months it changes.

    ``delivery`` maps table names to the delivery's rows (absent tables count
    as empty). Returns the first days of the months rewritten.
    """
    with stage_scope(spark):
        new_users, users, markets = _remember_dimensions(spark, delivery_id, delivery, state_dir)
        batch = {a.name: _delivery_table(spark, delivery, a.name) for a in ACTIVITY_TABLES}
        batch["markets"] = markets
        batch["bids"] = _bids_to_count(spark, delivery_id, delivery, markets, state_dir)
        return apply_to_month_edges(spark, new_users, users,
                                    first_touches(product_touches(batch)), state_dir, delivery_id,
                                    rule)


def apply_to_month_edges(spark: SparkSession, new_signups: DataFrame, all_signups: DataFrame,
                         batch_first: DataFrame, state_dir: str, delivery_id: str,
                         rule: str = "last_midnight") -> list:
    """Merge a batch's product first touches and rewrite the month edges that change.

    ``new_signups`` are the batch's own sign-up rows, already included in
    ``all_signups``. Returns the first days of the months rewritten (at most
    one per registration month). After a stop at any point, applying the batch
    again under the same ``delivery_id`` completes it.
    """
    with stage_scope(spark):
        return _apply_to_month_edges(spark, new_signups, all_signups, batch_first, state_dir,
                                     delivery_id, rule)


def _apply_to_month_edges(spark: SparkSession, new_signups: DataFrame, all_signups: DataFrame,
                          batch_first: DataFrame, state_dir: str, delivery_id: str,
                          rule: str) -> list:
    touches_dir, edges_dir = f"{state_dir}/first_touches", f"{state_dir}/edges"
    users_dir = f"{state_dir}/changed_users/{delivery_id}"
    changed = merge_first_touches(spark, batch_first, touches_dir, users_dir)
    changed_users = (spark.read.schema("user_id long").parquet(users_dir)
                     .union(changed.select("user_id")).distinct())

    # Months whose cohorts hold a changed user or a new sign-up row.
    month_rows = monthly_signups(signups(all_signups), rule)
    affected = union_all([
        month_rows.join(changed_users, "user_id", "left_semi")
        .select(MONTH_KEY),
        monthly_signups(signups(new_signups), rule).select(MONTH_KEY),
    ]).distinct()
    affected = materialize(affected, "affected")

    stored_first = read_first_touches(spark, touches_dir)
    members = month_rows.join(affected, MONTH_KEY, "left_semi")
    fresh = materialize(flow_by_month({}, rule, milestones=_month_milestones(members, stored_first)),
                        "fresh")

    old = read_month_edges(spark, edges_dir).join(affected, MONTH_KEY, "left_semi")
    keys = [MONTH_KEY, "source", "target"]
    same = ((F.col("n.uniques") == F.col("o.uniques"))
            & (F.col("n.avg_time") == F.col("o.avg_time")))
    diff_months = (fresh.alias("n").join(old.alias("o"), keys, "full_outer")
                   .where(F.col("n.uniques").isNull() | F.col("o.uniques").isNull() | ~same)
                   .select(MONTH_KEY).distinct())
    diff_months = materialize(diff_months, "diff")
    rewrite = fresh.join(diff_months, MONTH_KEY, "left_semi")
    cleared = (diff_months.join(fresh.select(MONTH_KEY).distinct(), MONTH_KEY, "left_anti")
               .select(MONTH_KEY, *[F.lit(None).cast(f.dataType).alias(f.name)
                                    for f in MONTH_EDGE_SCHEMA.fields[1:]]))
    write_months(rewrite.unionByName(cleared), edges_dir)
    return sorted(r[0] for r in diff_months.collect())


def _month_milestones(month_rows: DataFrame, first: DataFrame) -> DataFrame:
    members = month_rows.select(MONTH_KEY, "user_id").distinct()
    products = (members.join(first.where(F.col("label") != REGISTRATION), "user_id", "inner")
                .select(MONTH_KEY, "user_id", F.col("label").alias("play_type"),
                        F.col("first_time").alias("ftp")))
    regs = month_rows.select(MONTH_KEY, "user_id", F.lit(REGISTRATION).alias("play_type"),
                             F.col("registered_date").alias("ftp"))
    return (products.withColumn("copies", F.lit(1).cast("long"))
            .unionByName(collapse_repeats(regs, [MONTH_KEY, "user_id", "play_type", "ftp"])))
