"""Data-quality jobs over the raw tables: profiles, orphans, repeats and validation.

The activity sources are replayed (exact copies), carry null users and times,
and name users the user table does not hold. These jobs measure that and write
clean tables. Every count is a distributed aggregate; per-table results are
stacked with ``unionByName``, one small row per table.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortpath.operators.milestones import union_all
from cohortpath.session import job_store
from cohortpath.sources.tables import (
    ACTIVITY_TABLES, ALL_TABLES, TABLE_SCHEMAS, USER_TABLE, read_tables,
)


def _user_ids(users: DataFrame) -> DataFrame:
    return users.where(F.col("user_id").isNotNull()).select("user_id").distinct()


def orphans(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per activity table: rows and distinct users whose user id is not in the user table.

    Rows are first counted per user id (a partial aggregate on the map side),
    so the anti join against the user table sees one row per id however many
    rows a heavy account holds.
    """
    known = _user_ids(tables["app_users"])
    parts = []
    for a in ACTIVITY_TABLES:
        per_user = (tables[a.name].where(F.col(a.user_col).isNotNull())
                    .groupBy(F.col(a.user_col).alias("user_id"))
                    .agg(F.count(F.lit(1)).alias("n")))
        missing = per_user.join(known, "user_id", "left_anti")
        parts.append(missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orphan_rows"),
                                 F.count(F.lit(1)).alias("orphan_users"))
                     .select(F.lit(a.name).alias("table_name"), "orphan_rows", "orphan_users"))
    return union_all(parts)


def missing_market_bids(bids: DataFrame, markets: DataFrame) -> DataFrame:
    """Bids naming a market id the market table does not hold, repeats kept."""
    return (bids.join(markets.select("marketid").distinct(), "marketid", "left_anti")
            .select("bid_id", "userid", "marketid", "createdat"))


def repeated_signups(users: DataFrame) -> DataFrame:
    """Users with two or more sign-up rows, and how their rows differ."""
    cols = [f.name for f in TABLE_SCHEMAS["app_users"].fields]
    per_row = users.where(F.col("user_id").isNotNull()).groupBy(*cols).agg(
        F.count(F.lit(1)).alias("copies"))
    return (per_row.groupBy("user_id").agg(
        F.sum("copies").alias("sign_up_rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("exact_repeats"),
        F.count_distinct("registered_date").alias("distinct_times"),
        F.min("registered_date").alias("first_registered"),
        F.max("registered_date").alias("last_registered"))
        .where(F.col("sign_up_rows") >= 2)
        .select("user_id", F.col("sign_up_rows").cast("long"),
                F.col("exact_repeats").cast("long"), "distinct_times",
                "first_registered", "last_registered"))


def quality_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows, null users and times and the time range of each table.

    Each table is grouped once by all its columns (nulls equal); every figure
    is then an aggregate over those groups and their copy counts.
    """
    parts = []
    for a in (USER_TABLE, *ACTIVITY_TABLES):
        df = tables[a.name]
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(groups.agg(
            F.sum("_copies").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.sum(F.when(F.col(a.user_col).isNull(), F.col("_copies"))).alias("null_user"),
            F.sum(F.when(F.col(a.time_col).isNull(), F.col("_copies"))).alias("null_time"),
            F.min(a.time_col).alias("min_time"), F.max(a.time_col).alias("max_time"))
            .select(F.lit(a.name).alias("table_name"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("rows", "distinct_rows", "null_user", "null_time")],
                    "min_time", "max_time"))
    return union_all(parts)


def classify_rows(df: DataFrame, user_col: str, time_col: str, known_users: DataFrame) -> DataFrame:
    """Tag each row with the first reason that rejects it, or null when it is valid.

    A replay is an exact copy of an earlier row: among identical rows one copy
    stays. Identical rows are grouped by all columns with a count, so a group of
    copies is one row plus a number, never a list.
    """
    cols = df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    known = known_users.select(F.col("user_id").alias("_uid"), F.lit(True).alias("_known"))
    tagged = grouped.join(known, grouped[user_col] == known["_uid"], "left")
    reason = (F.when(F.col(user_col).isNull(), "null_user")
              .when(F.col(time_col).isNull(), "null_time")
              .when(F.col("_known").isNull(), "unknown_user"))
    return tagged.select(*cols, "_copies", reason.alias("_reason"))


def validate_activity(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Per activity table, its distinct rows tagged with ``_copies`` and ``_reason``."""
    known = _user_ids(tables["app_users"])
    return {a.name: classify_rows(tables[a.name], a.user_col, a.time_col, known)
            for a in ACTIVITY_TABLES}


def validated_rows(classified: DataFrame) -> DataFrame:
    """The rows to store for one source: its columns plus ``outcome`` and ``outcome_rows``.

    Of ``k`` identical source rows, the first copy is judged on its own and
    stored once with outcome ``valid``, ``null_user``, ``null_time`` or
    ``unknown_user``; when ``k > 1`` the other ``k - 1`` are stored as one
    ``replay`` row whose ``outcome_rows`` says how many copies it stands for.
    """
    cols = [c for c in classified.columns if c not in ("_copies", "_reason")]
    outcomes = F.filter(
        F.array(
            F.struct(F.coalesce(F.col("_reason"), F.lit("valid")).alias("outcome"),
                     F.lit(1).cast("long").alias("outcome_rows")),
            F.struct(F.lit("replay").alias("outcome"),
                     (F.col("_copies") - 1).cast("long").alias("outcome_rows"))),
        lambda o: o["outcome_rows"] > 0)
    return (classified.select(*cols, F.explode(outcomes).alias("_o"))
            .select(*cols, F.col("_o.outcome").alias("outcome"), F.col("_o.outcome_rows").alias("outcome_rows")))


def write_validated(classified: Mapping[str, DataFrame], out_dir: str) -> None:
    """Write each source once, partitioned by ``outcome``; each run replaces the last.

    ``outcome=valid`` is the clean table (one copy of every usable row); every
    other outcome holds quarantined rows with their reason. The sources are
    independent, so their writes are submitted together and run side by side.
    """
    def write(item):
        name, df = item
        (validated_rows(df).write.mode("overwrite").partitionBy("outcome")
         .parquet(f"{out_dir}/{name}"))

    with ThreadPoolExecutor(max_workers=max(1, len(classified))) as pool:
        list(pool.map(write, classified.items()))


def read_validated(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The clean rows of one validated source."""
    return (spark.read.parquet(f"{out_dir}/{name}").where(F.col("outcome") == "valid")
            .drop("outcome", "outcome_rows"))


COUNT_COLUMNS = ("rows_read", "replays", "null_user", "null_time", "unknown_user", "rows_valid")
_OUTCOME_COLUMN = {"replay": "replays", "null_user": "null_user", "null_time": "null_time",
                  "unknown_user": "unknown_user", "valid": "rows_valid"}


def validation_counts(spark: SparkSession, out_dir: str, names) -> DataFrame:
    """Per table, read from the written output: rows read, replays, rejects by reason, valid rows."""
    parts = [spark.read.parquet(f"{out_dir}/{n}").select(
        F.lit(n).alias("table_name"), "outcome", "outcome_rows") for n in names]
    per_outcome = (union_all(parts).groupBy("table_name")
                  .pivot("outcome", list(_OUTCOME_COLUMN)).agg(F.sum("outcome_rows")))
    z = {c: F.coalesce(F.col(outcome), F.lit(0)).cast("long")
         for outcome, c in _OUTCOME_COLUMN.items()}
    total = z["replays"] + z["null_user"] + z["null_time"] + z["unknown_user"] + z["rows_valid"]
    return per_outcome.select("table_name", total.alias("rows_read"),
                             *[z[c].alias(c) for c in COUNT_COLUMNS[1:]])


# ---- jobs -------------------------------------------------------------------------------

def orphan_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per activity table: rows and users whose user id is missing from the user table."""
    return orphans(read_tables(spark, tables_dir))


def bids_missing_market_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bids that name a market the market table does not hold."""
    t = read_tables(spark, tables_dir)
    return missing_market_bids(t["bids"], t["markets"])


def repeated_registrations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with more than one sign-up row, with how their rows differ."""
    return repeated_signups(read_tables(spark, tables_dir)["app_users"])


def source_quality_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row, repeat, null and time-range profile of the user table and every activity source."""
    return quality_profile(read_tables(spark, tables_dir))


def activity_validation_job(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Validate every activity source: drop replays, quarantine unusable rows, write clean tables.

    Reading checks each table's documented columns and types first and fails on
    a mismatch. The counts are read from the written tables, so the sources are
    classified once.
    """
    out_dir = out_dir or job_store(spark, tables_dir, "validated")
    tables = read_tables(spark, tables_dir, validate=True)
    for name in ALL_TABLES:
        tables[name]  # opening a table checks it
    classified = validate_activity(tables)
    write_validated(classified, out_dir)
    return validation_counts(spark, out_dir, classified)


def user_table_preview_job(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Ten rows of the user table, all columns."""
    return read_tables(spark, tables_dir)["app_users"].limit(n)


# ---- result SQL ----------------------------------------------------------------------

def _orphan_sql(table: str, user_col: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, count(*) AS orphan_rows,
           count(DISTINCT {user_col}) AS orphan_users
    FROM {table}
    WHERE {user_col} IS NOT NULL
      AND {user_col} NOT IN (SELECT user_id FROM app_users WHERE user_id IS NOT NULL)"""


ORPHAN_ACTIVITY_SQL = " UNION ALL ".join(_orphan_sql(a.name, a.user_col) for a in ACTIVITY_TABLES)

BIDS_MISSING_MARKET_SQL = """
SELECT bid_id, userid, marketid, createdat FROM bids b
WHERE NOT EXISTS (SELECT 1 FROM markets m WHERE m.marketid = b.marketid)
"""

REPEATED_REGISTRATIONS_SQL = """
WITH r AS (SELECT user_id, count(*) AS n,
                  count(DISTINCT registered_date) AS distinct_times,
                  min(registered_date) AS first_registered, max(registered_date) AS last_registered
           FROM app_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) >= 2),
d AS (SELECT user_id, count(*) AS distinct_rows
      FROM (SELECT DISTINCT * FROM app_users WHERE user_id IS NOT NULL) GROUP BY user_id)
SELECT r.user_id, r.n AS sign_up_rows, r.n - d.distinct_rows AS exact_repeats, r.distinct_times,
       r.first_registered, r.last_registered
FROM r JOIN d ON r.user_id = d.user_id
"""


def _profile_sql(table: str, user_col: str, time_col: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, count(*) AS rows,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
           count(*) FILTER (WHERE {user_col} IS NULL) AS null_user,
           count(*) FILTER (WHERE {time_col} IS NULL) AS null_time,
           min({time_col}) AS min_time, max({time_col}) AS max_time
    FROM {table}"""


SOURCE_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    _profile_sql(a.name, a.user_col, a.time_col) for a in (USER_TABLE, *ACTIVITY_TABLES))


def _validation_sql(table: str, user_col: str, time_col: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, sum(n) AS rows_read, sum(n - 1) AS replays,
           count(*) FILTER (WHERE {user_col} IS NULL) AS null_user,
           count(*) FILTER (WHERE {user_col} IS NOT NULL AND {time_col} IS NULL) AS null_time,
           count(*) FILTER (WHERE {user_col} IS NOT NULL AND {time_col} IS NOT NULL
                            AND {user_col} NOT IN (SELECT user_id FROM app_users
                                                   WHERE user_id IS NOT NULL)) AS unknown_user,
           count(*) FILTER (WHERE {user_col} IS NOT NULL AND {time_col} IS NOT NULL
                            AND {user_col} IN (SELECT user_id FROM app_users)) AS rows_valid
    FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL)"""


ACTIVITY_VALIDATION_SQL = " UNION ALL ".join(
    _validation_sql(a.name, a.user_col, a.time_col) for a in ACTIVITY_TABLES)
