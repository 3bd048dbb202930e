"""Milestones: the first time each user reached each product, plus registration.

A *touch* is one qualifying activity row reduced to ``(user_id, label, ts)``.
The first touch of a label is the minimum ``ts`` over a user's touches. Because
``min`` is associative, Spark aggregates partially on the map side before the
shuffle, so a heavy user (one account holds a tenth of all arcade rows) sends
one row per label per input split, not its raw rows.

Registration is a milestone too: one ``registered_date`` row per sign-up row
inside the period, repeats kept, exactly as the report fetches it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortpath.functions.periods import Period, cohort_month, in_period

REGISTRATION = "registered_date"

# The reported arcade game codes and their labels.
ARCADE_LABELS: Mapping[int, str] = {2: "Poker", 3: "Rummy", 9: "Ludo"}

# The eight product labels, in report order.
PRODUCT_LABELS: tuple[str, ...] = (
    "Poker", "Rummy", "Ludo", "DFS", "Stats_Pro", "Predictor_Leagues", "Player_Stocks", "deposit",
)

# Fantasy entries count when the admin status is 2 and the league status 1.
FANTASY_ADMIN_STATUS = 2
FANTASY_LEAGUE_STATUS = 1
# Bids count for the stats product when their market has a row with this status.
QUALIFYING_MARKET_STATUS = 3
# Only this payment status is a successful deposit.
DEPOSIT_STATUS = 1

def touch_rows(df: DataFrame, user_col: str, time_col: str, label: Column | str,
               where: Column | None = None, kept: Sequence[str] = ()) -> DataFrame:
    """Project qualifying rows of one source to ``(user_id, label, ts)`` and the columns ``kept``.

    Rows with a null user, time or label can never make a milestone and are
    dropped here, so the filter is pushed into the scan.
    """
    label_col = F.lit(label) if isinstance(label, str) else label
    keep = F.col(user_col).isNotNull() & F.col(time_col).isNotNull() & label_col.isNotNull()
    if where is not None:
        keep = where & keep
    return df.where(keep).select(
        F.col(user_col).alias("user_id"), label_col.alias("label"), F.col(time_col).alias("ts"),
        *kept)


def arcade_label(code: Column) -> Column:
    """Label of a reported game code; any other code gives null."""
    expr = None
    for k, name in ARCADE_LABELS.items():
        expr = F.when(code == k, name) if expr is None else expr.when(code == k, name)
    return expr


def qualifying_markets(markets: DataFrame) -> DataFrame:
    """Market ids having at least one row with the qualifying status."""
    return markets.where(F.col("marketstatus") == QUALIFYING_MARKET_STATUS).select("marketid")


def qualifying_bids(bids: DataFrame, markets: DataFrame) -> DataFrame:
    """Bids joined to every qualifying market row of their market (inner join, repeats kept)."""
    return bids.join(qualifying_markets(markets), "marketid", "inner").select(
        "bid_id", "userid", "marketid", "createdat")


def product_touches(tables: Mapping[str, DataFrame], cohort: DataFrame | None = None,
                    kept: Sequence[str] = ()) -> DataFrame:
    """All qualifying product touches of the platform's seven activity sources.

    For the stats product a bid counts when its market has a qualifying row;
    a left-semi join keeps each bid once however many such rows exist. With
    ``cohort``, user ids few enough to broadcast, only their touches are returned,
    and only their bids meet the markets. ``kept`` names further columns to return,
    which every source must have.
    """
    def of_cohort(touches: DataFrame) -> DataFrame:
        if cohort is None:
            return touches
        return touches.join(F.broadcast(cohort), "user_id", "left_semi")

    arcade = touch_rows(tables["arcade_txns"], "user_id", "date_added",
                        arcade_label(F.col("arcade_type")),
                        F.col("arcade_type").isin(list(ARCADE_LABELS)), kept)
    fantasy = touch_rows(tables["fantasy_txns"], "user_id", "date_added", "DFS",
                         (F.col("admin_status") == FANTASY_ADMIN_STATUS)
                         & (F.col("league_status") == FANTASY_LEAGUE_STATUS), kept)
    bids = of_cohort(touch_rows(tables["bids"], "userid", "createdat", "Stats_Pro",
                                kept=["marketid", *kept]))
    stats_bids = bids.join(qualifying_markets(tables["markets"]), "marketid", "left_semi") \
        .select("user_id", "label", "ts", *kept)
    stats = touch_rows(tables["stats_txns"], "user_id", "transaction_date", "Stats_Pro", kept=kept)
    leagues = touch_rows(tables["league_entries"], "user_id", "date_added", "Predictor_Leagues",
                         kept=kept)
    stocks = touch_rows(tables["stock_txns"], "user_id", "transaction_date", "Player_Stocks", kept=kept)
    deposits = touch_rows(tables["payments"], "user_id", "date_added", "deposit",
                          F.col("status") == DEPOSIT_STATUS, kept)
    others = union_all([arcade, fantasy, stats, leagues, stocks, deposits])
    return of_cohort(others).unionByName(stats_bids)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def first_touches(touches: DataFrame) -> DataFrame:
    """``(user_id, label, first_time)``: the earliest touch per user and label."""
    return touches.groupBy("user_id", "label").agg(F.min("ts").alias("first_time"))


def signups(users: DataFrame) -> DataFrame:
    """Sign-up rows that can place a user in a cohort: user and time both present."""
    return users.where(F.col("user_id").isNotNull() & F.col("registered_date").isNotNull())


def registration_cohort(users: DataFrame, period: Period) -> DataFrame:
    """``(user_id)``: distinct users with a sign-up row inside ``period``."""
    return (signups(users).where(period.contains(F.col("registered_date")))
            .select("user_id").distinct())


def registration_milestones(users: DataFrame, period: Period) -> DataFrame:
    """One ``registered_date`` milestone per sign-up row inside ``period``, repeats kept."""
    return (signups(users).where(period.contains(F.col("registered_date")))
            .select("user_id", F.lit(REGISTRATION).alias("play_type"),
                    F.col("registered_date").alias("ftp")))


def collapse_repeats(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys + (copies)``: identical rows counted, partially aggregated before the shuffle."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))


# Largest cohort, in users, sent to every task as a broadcast semi join; about
# 16 bytes per id in the hashed relation. Override with the session setting
# ``cohortpath.cohort.broadcastRows``.
COHORT_BROADCAST_ROWS = 2_000_000


def cohort_first_touches(tables: Mapping[str, DataFrame], cohort: DataFrame) -> DataFrame:
    """Product milestones ``(user_id, play_type, ftp)`` of the users in ``cohort``.

    The cohort's size is checked first (one small job over the user table).
    A cohort within the broadcast limit is broadcast into every activity scan as
    a semi join, so only its users' rows reach the aggregation. A larger cohort
    is never broadcast: first touches are aggregated for everyone first, with
    the partial ``min`` collapsing rows before the shuffle, and the aggregates
    are then joined to the cohort.
    """
    spark = cohort.sparkSession
    limit = int(spark.conf.get("cohortpath.cohort.broadcastRows", str(COHORT_BROADCAST_ROWS)))
    if cohort.count() <= limit:
        first = first_touches(product_touches(tables, cohort))
    else:
        first = first_touches(product_touches(tables)).join(cohort, "user_id", "inner")
    return first.select("user_id", F.col("label").alias("play_type"),
                        F.col("first_time").alias("ftp"))


def cohort_milestones(tables: Mapping[str, DataFrame], period: Period,
                      collapsed: bool = False) -> DataFrame:
    """All milestones of the cohort registered in ``period``: ``(user_id, play_type, ftp)``.

    Product times come from all time; only registration is limited to the period.
    With ``collapsed``, identical registration rows come as one row with a
    ``copies`` count (product milestones have ``copies`` 1), the form the journey
    window takes.
    """
    users = tables["app_users"]
    cohort = registration_cohort(users, period)
    products = cohort_first_touches(tables, cohort)
    regs = registration_milestones(users, period)
    if not collapsed:
        return products.unionByName(regs)
    return (products.withColumn("copies", F.lit(1).cast("long"))
            .unionByName(collapse_repeats(regs, ["user_id", "play_type", "ftp"])))


# ---- every monthly cohort at once -------------------------------------------------------

def monthly_signups(users: DataFrame, rule: str) -> DataFrame:
    """``(cohort_month, user_id, registered_date)``: sign-up rows inside their month's period."""
    s = signups(users)
    return s.where(in_period(F.col("registered_date"), rule)).select(
        cohort_month(F.col("registered_date")).alias("cohort_month"),
        "user_id", "registered_date")


def milestones_by_month(tables: Mapping[str, DataFrame], rule: str,
                        first: DataFrame | None = None, collapsed: bool = False) -> DataFrame:
    """Milestones of every monthly cohort: ``(cohort_month, user_id, play_type, ftp)``.

    A user with sign-up rows in two months belongs to both cohorts and gets its
    product milestones under both. First touches are computed once for all users
    and joined to the (month, user) memberships on ``user_id``. With
    ``collapsed``, identical registration rows come as one row with ``copies``.
    """
    rows = monthly_signups(tables["app_users"], rule)
    members = rows.select("cohort_month", "user_id").distinct()
    if first is None:
        first = first_touches(product_touches(tables))
    products = members.join(first, "user_id", "inner").select(
        "cohort_month", "user_id", F.col("label").alias("play_type"),
        F.col("first_time").alias("ftp"))
    registrations = rows.select("cohort_month", "user_id", F.lit(REGISTRATION).alias("play_type"),
                                F.col("registered_date").alias("ftp"))
    if not collapsed:
        return products.unionByName(registrations)
    return (products.withColumn("copies", F.lit(1).cast("long"))
            .unionByName(collapse_repeats(registrations,
                                          ["cohort_month", "user_id", "play_type", "ftp"])))


def user_cohorts(users: DataFrame) -> DataFrame:
    """``(user_id, reg, cohort_month)``: each user's earliest sign-up time and its month."""
    return (signups(users).groupBy("user_id").agg(F.min("registered_date").alias("reg"))
            .withColumn("cohort_month", cohort_month(F.col("reg"))))


def keyed_milestones(signup_rows: DataFrame, first: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Milestones of cohorts of any kind, in the collapsed form that journeys take.

    ``signup_rows`` are ``keys + (user_id, registered_date)``: a user is in each cohort, named
    by ``keys``, that has a row of it. ``first`` are the first touches of all users.
    """
    members = signup_rows.select(*keys, "user_id").distinct()
    products = members.join(first, "user_id").select(
        *keys, "user_id", F.col("label").alias("play_type"), F.col("first_time").alias("ftp"),
        F.lit(1).cast("long").alias("copies"))
    return products.unionByName(keyed_registrations(signup_rows, keys))


def keyed_registrations(signup_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The registration milestones among :func:`keyed_milestones`."""
    rows = signup_rows.select(*keys, "user_id", F.lit(REGISTRATION).alias("play_type"),
                              F.col("registered_date").alias("ftp"))
    return collapse_repeats(rows, [*keys, "user_id", "play_type", "ftp"])
