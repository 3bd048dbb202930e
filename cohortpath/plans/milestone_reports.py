"""Jobs over one cohort's milestones, each reading the raw tables from a folder.

The SQL constants state the same results in portable SQL over the raw tables
(registered under their own names); the test suite runs them in DuckDB and
compares.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortpath.functions.periods import Period, month_period
from cohortpath.operators import milestones as ms
from cohortpath.session import job_store
from cohortpath.sources.snapshots import read_milestones_csv, write_milestones_csv
from cohortpath.sources.tables import read_tables

# The report's June 2024 period: first instant to 00:00:00 of the 30th, inclusive.
JUNE_2024 = month_period(2024, "June")

# ---- result SQL ----------------------------------------------------------------------

# Every qualifying product touch of the seven activity sources.
PRODUCT_TOUCHES_SQL = """
    SELECT user_id, CASE arcade_type WHEN 2 THEN 'Poker' WHEN 3 THEN 'Rummy'
                                     WHEN 9 THEN 'Ludo' END AS label, date_added AS ts
    FROM arcade_txns WHERE arcade_type IN (2, 3, 9)
    UNION ALL
    SELECT user_id, 'DFS', date_added FROM fantasy_txns WHERE admin_status = 2 AND league_status = 1
    UNION ALL
    SELECT userid, 'Stats_Pro', createdat FROM bids
    WHERE marketid IN (SELECT marketid FROM markets WHERE marketstatus = 3)
    UNION ALL
    SELECT user_id, 'Stats_Pro', transaction_date FROM stats_txns
    UNION ALL
    SELECT user_id, 'Predictor_Leagues', date_added FROM league_entries
    UNION ALL
    SELECT user_id, 'Player_Stocks', transaction_date FROM stock_txns
    UNION ALL
    SELECT user_id, 'deposit', date_added FROM payments WHERE status = 1
"""

JUNE_2024_SQL_PERIOD = ("registered_date BETWEEN TIMESTAMP '2024-06-01 00:00:00' "
                        "AND TIMESTAMP '2024-06-30 00:00:00'")

# The June 2024 cohort.
JUNE_COHORT_SQL = f"""
    SELECT DISTINCT user_id FROM app_users
    WHERE user_id IS NOT NULL AND {JUNE_2024_SQL_PERIOD}
"""

# Registration rows of June 2024, one per sign-up row.
REGISTRATION_MILESTONES_SQL = f"""
SELECT user_id, 'registered_date' AS play_type, registered_date AS ftp
FROM app_users WHERE user_id IS NOT NULL AND {JUNE_2024_SQL_PERIOD}
"""

REGISTRATION_COHORT_SQL = JUNE_COHORT_SQL


def _first_label_sql(labels: tuple[str, ...]) -> str:
    names = ", ".join(f"'{x}'" for x in labels)
    return f"""
WITH touches AS ({PRODUCT_TOUCHES_SQL})
SELECT user_id, label AS play_type, min(ts) AS ftp FROM touches
WHERE label IN ({names}) AND ts IS NOT NULL AND user_id IN ({JUNE_COHORT_SQL})
GROUP BY user_id, label
"""


FIRST_ARCADE_PLAY_SQL = _first_label_sql(("Poker", "Rummy", "Ludo"))
FIRST_FANTASY_PLAY_SQL = _first_label_sql(("DFS",))
FIRST_STATS_PLAY_SQL = _first_label_sql(("Stats_Pro",))
FIRST_LEAGUE_ENTRY_SQL = _first_label_sql(("Predictor_Leagues",))
FIRST_STOCK_TRADE_SQL = _first_label_sql(("Player_Stocks",))
FIRST_DEPOSIT_SQL = _first_label_sql(("deposit",))

# All milestones of the June 2024 cohort.
COHORT_MILESTONES_SQL = f"""
WITH touches AS ({PRODUCT_TOUCHES_SQL})
SELECT user_id, label AS play_type, min(ts) AS ftp FROM touches
WHERE ts IS NOT NULL AND user_id IN ({JUNE_COHORT_SQL})
GROUP BY user_id, label
UNION ALL
{REGISTRATION_MILESTONES_SQL}
"""

# Bids joined to every status-3 row of their market.
QUALIFYING_BIDS_SQL = """
SELECT b.bid_id, b.userid, b.marketid, b.createdat
FROM bids b JOIN markets m ON b.marketid = m.marketid
WHERE m.marketstatus = 3
"""

# ---- library functions over DataFrames -------------------------------------------------

def first_label_touches(tables, period: Period, labels: tuple[str, ...]) -> DataFrame:
    """First touches ``(user_id, play_type, ftp)`` of the ``period`` cohort, for some labels."""
    cohort = ms.registration_cohort(tables["app_users"], period)
    return ms.cohort_first_touches(tables, cohort).where(F.col("play_type").isin(list(labels)))


# ---- jobs -------------------------------------------------------------------------------

def registration_cohort_job(spark: SparkSession, tables_dir: str,
                            period: Period = JUNE_2024) -> DataFrame:
    """Distinct users with a sign-up row in the period: the start of every report."""
    return ms.registration_cohort(read_tables(spark, tables_dir)["app_users"], period)


def registration_milestones_job(spark: SparkSession, tables_dir: str,
                                period: Period = JUNE_2024) -> DataFrame:
    """One registration milestone per sign-up row in the period, repeats kept."""
    return ms.registration_milestones(read_tables(spark, tables_dir)["app_users"], period)


def first_arcade_play_job(spark: SparkSession, tables_dir: str,
                          period: Period = JUNE_2024) -> DataFrame:
    """First Poker, Rummy and Ludo play of each cohort user."""
    return first_label_touches(read_tables(spark, tables_dir), period, ("Poker", "Rummy", "Ludo"))


def first_fantasy_play_job(spark: SparkSession, tables_dir: str,
                           period: Period = JUNE_2024) -> DataFrame:
    """First qualifying fantasy-league play of each cohort user."""
    return first_label_touches(read_tables(spark, tables_dir), period, ("DFS",))


def first_stats_play_job(spark: SparkSession, tables_dir: str,
                         period: Period = JUNE_2024) -> DataFrame:
    """First stats-product use: the earlier of a qualifying bid and a stats purchase."""
    return first_label_touches(read_tables(spark, tables_dir), period, ("Stats_Pro",))


def first_league_entry_job(spark: SparkSession, tables_dir: str,
                           period: Period = JUNE_2024) -> DataFrame:
    """First predictor-league entry of each cohort user."""
    return first_label_touches(read_tables(spark, tables_dir), period, ("Predictor_Leagues",))


def first_stock_trade_job(spark: SparkSession, tables_dir: str,
                          period: Period = JUNE_2024) -> DataFrame:
    """First player-stock trade of each cohort user."""
    return first_label_touches(read_tables(spark, tables_dir), period, ("Player_Stocks",))


def first_deposit_job(spark: SparkSession, tables_dir: str,
                      period: Period = JUNE_2024) -> DataFrame:
    """First successful deposit of each cohort user."""
    return first_label_touches(read_tables(spark, tables_dir), period, ("deposit",))


def cohort_milestones_job(spark: SparkSession, tables_dir: str,
                          period: Period = JUNE_2024) -> DataFrame:
    """All milestones of the cohort, as the report fetches them."""
    return ms.cohort_milestones(read_tables(spark, tables_dir), period)


def qualifying_bids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bids placed on markets with the qualifying status, one row per matching market row."""
    t = read_tables(spark, tables_dir)
    return ms.qualifying_bids(t["bids"], t["markets"])


# ---- the report's statement with bound parameters ---------------------------------------

_STATEMENT_FILE = Path(__file__).with_name("cohort_milestones.sql")

REPORT_TABLES = ("app_users", "arcade_txns", "fantasy_txns", "bids", "markets",
                 "stats_txns", "league_entries", "stock_txns", "payments")


def milestones_statement(spark: SparkSession, tables, start: str, end: str) -> DataFrame:
    """Run the milestone query as one SQL statement with the period as bound parameters.

    ``start`` and ``end`` travel as parameter values, never as statement text;
    text that is not a timestamp raises before any table is read.
    """
    given = spark.sql("SELECT try_cast(:start AS timestamp_ntz), try_cast(:end AS timestamp_ntz)",
                      args={"start": start, "end": end}).first()
    for value, parsed in zip((start, end), given):
        if parsed is None:
            raise ValueError(f"not a timestamp: {value!r}")
    text = _STATEMENT_FILE.read_text()
    frames = {name: tables[name] for name in REPORT_TABLES}
    return spark.sql(text, args={"start": start, "end": end}, **frames)


def parameterized_milestone_sql_job(spark: SparkSession, tables_dir: str,
                                    start: str = "2024-06-01 00:00:00",
                                    end: str = "2024-06-30 00:00:00") -> DataFrame:
    """The milestone query as the report issues it: one statement, period bound as parameters."""
    return milestones_statement(spark, read_tables(spark, tables_dir), start, end)


PARAMETERIZED_MILESTONE_SQL_SQL = COHORT_MILESTONES_SQL


def milestone_csv_export_job(spark: SparkSession, tables_dir: str,
                             period: Period = JUNE_2024, out_dir: str | None = None) -> DataFrame:
    """Export the cohort's milestones as CSV with a header and microsecond times; read back."""
    out_dir = out_dir or job_store(spark, tables_dir, "milestones_csv")
    write_milestones_csv(ms.cohort_milestones(read_tables(spark, tables_dir), period), out_dir)
    return read_milestones_csv(spark, out_dir)


MILESTONE_CSV_EXPORT_SQL = COHORT_MILESTONES_SQL
