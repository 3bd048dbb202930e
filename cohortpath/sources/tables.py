"""The platform's raw lake tables: documented schemas, reading and validation.

Every job reads the nine tables through :func:`read_table`, which selects the
documented columns only (so the Parquet scan prunes everything else) and fails
fast when a column is missing or has another type.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_S = T.StringType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Documented columns and types of every table the jobs read.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "app_users": _schema(
        ("user_id", _L), ("username", _S), ("registered_date", _TS),
        ("signup_platform", _S), ("referral_code", _S), ("is_verified", _B)),
    "arcade_txns": _schema(
        ("txn_id", _L), ("user_id", _L), ("arcade_type", _I), ("amount", _D),
        ("date_added", _TS), ("ingested_at", _TS)),
    "fantasy_txns": _schema(
        ("txn_id", _L), ("user_id", _L), ("league_id", _L), ("admin_status", _I),
        ("league_status", _I), ("amount", _D), ("date_added", _TS), ("ingested_at", _TS)),
    "bids": _schema(
        ("bid_id", _L), ("userid", _L), ("marketid", _L), ("side", _S), ("price", _D),
        ("quantity", _I), ("createdat", _TS), ("ingested_at", _TS)),
    "markets": _schema(
        ("marketid", _L), ("title", _S), ("marketstatus", _I), ("createdat", _TS),
        ("updatedat", _TS)),
    "stats_txns": _schema(
        ("txn_id", _L), ("user_id", _L), ("amount", _D), ("transaction_date", _TS),
        ("ingested_at", _TS)),
    "league_entries": _schema(
        ("entry_id", _L), ("user_id", _L), ("league_id", _L), ("date_added", _TS),
        ("ingested_at", _TS)),
    "stock_txns": _schema(
        ("txn_id", _L), ("user_id", _L), ("player_id", _L), ("side", _S), ("units", _I),
        ("price", _D), ("transaction_date", _TS), ("ingested_at", _TS)),
    "payments": _schema(
        ("txn_id", _L), ("user_id", _L), ("status", _I), ("amount", _D), ("gateway", _S),
        ("failure_reason", _S), ("date_added", _TS), ("ingested_at", _TS)),
    "report_requests": _schema(
        ("request_id", _L), ("year", _S), ("month", _S), ("run_time", _S), ("ingested_at", _TS)),
    "user_regions": _schema(
        ("record_id", _L), ("user_id", _L), ("region", _S), ("since", _TS), ("ingested_at", _TS)),
}


@dataclass(frozen=True)
class ActivityTable:
    """Where an activity table keeps its user and its event time."""

    name: str
    user_col: str
    time_col: str


# The seven activity sources, in report order, with their user and time columns.
ACTIVITY_TABLES: tuple[ActivityTable, ...] = (
    ActivityTable("arcade_txns", "user_id", "date_added"),
    ActivityTable("fantasy_txns", "user_id", "date_added"),
    ActivityTable("bids", "userid", "createdat"),
    ActivityTable("stats_txns", "user_id", "transaction_date"),
    ActivityTable("league_entries", "user_id", "date_added"),
    ActivityTable("stock_txns", "user_id", "transaction_date"),
    ActivityTable("payments", "user_id", "date_added"),
)

USER_TABLE = ActivityTable("app_users", "user_id", "registered_date")

ALL_TABLES: tuple[str, ...] = (
    "app_users", "arcade_txns", "fantasy_txns", "bids", "markets",
    "stats_txns", "league_entries", "stock_txns", "payments",
)


class SchemaMismatch(ValueError):
    """A table lacks a documented column or holds it with another type."""


def check_schema(df: DataFrame, name: str) -> None:
    """Raise :class:`SchemaMismatch` unless ``df`` has every documented column of ``name``."""
    expected = TABLE_SCHEMAS[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, validate: bool = True) -> DataFrame:
    """Read one raw table as its documented columns.

    The stored schema is read first, so a missing column or a wrong type raises
    :class:`SchemaMismatch` before any job runs. Without ``validate`` the declared
    schema is handed to the reader unchecked: no footer is read on the driver, but
    a missing column then reads as null. ``tables_dir`` may also be a
    :func:`catalog_source`.
    The scan stays lazy either way: only the columns a later projection uses
    are read, and filters on them are pushed into the Parquet reader.
    """
    if tables_dir.startswith(CATALOG):
        df = spark.table(_catalog_names(tables_dir)[name])
    elif validate or name not in TABLE_SCHEMAS:
        df = spark.read.parquet(table_path(tables_dir, name))
    else:
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))
    if name not in TABLE_SCHEMAS:
        return df
    check_schema(df, name)
    return df.select(*TABLE_SCHEMAS[name].names)


# Leads a source that names catalog tables instead of a folder.
CATALOG = "catalog:"


def catalog_source(names: Mapping[str, str]) -> str:
    """The source string of catalog tables, for use wherever a folder of tables is taken.

    ``names`` maps each raw table to its name in the catalog, such as ``database.table``.
    """
    return CATALOG + ",".join(f"{name}={table}" for name, table in sorted(names.items()))


def _catalog_names(source: str) -> dict[str, str]:
    return dict(part.split("=", 1) for part in source.removeprefix(CATALOG).split(","))


class Tables(dict):
    """Lazily read raw tables, keyed by name; a table is opened on first use."""

    def __init__(self, spark: SparkSession, tables_dir: str, validate: bool = True):
        super().__init__()
        self.spark = spark
        self.tables_dir = tables_dir
        self.validate = validate

    def __missing__(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.tables_dir, name, self.validate)
        self[name] = df
        return df


def read_tables(spark: SparkSession, tables_dir: str, validate: bool = True) -> Tables:
    """A name → DataFrame mapping over the raw tables in ``tables_dir``."""
    return Tables(spark, tables_dir, validate)
