"""Typed reads of the seven audit tables.

Every report works on one of seven raw extracts of an account's usage views.
They arrive uncleaned: repeated rows, NULLs, dropped objects and odd text are
all kept, because several reports count exactly those.  This module declares
the columns each table must carry, checks them before anything runs and casts
them once, so that every report downstream sees the same types:

* names and flags of the ``YES``/``NO`` kind stay text, compared exactly;
* boolean flags become ``boolean``;
* times become ``timestamp_ntz`` holding the UTC wall clock, with no shift by
  the session's zone.

The scans only ``select`` and ``cast``; Catalyst prunes the columns a report
does not use and pushes its filters into the Parquet (or ORC, Delta, ...) scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

S, L, B, T = StringType(), LongType(), BooleanType(), TimestampNTZType()


def _schema(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


# Declared schema of each audit table: every column a report or job reads.
SCHEMAS: dict[str, StructType] = {
    "login_history": _schema(
        ("event_id", L), ("event_timestamp", T), ("event_type", S), ("user_name", S),
        ("client_ip", S), ("reported_client_type", S), ("first_authentication_factor", S),
        ("second_authentication_factor", S), ("is_success", S), ("error_code", S),
        ("error_message", S),
    ),
    "query_history": _schema(
        ("query_id", S), ("query_text", S), ("database_name", S), ("schema_name", S),
        ("query_type", S), ("session_id", L), ("user_name", S), ("role_name", S),
        ("warehouse_name", S), ("execution_status", S), ("error_code", S),
        ("error_message", S), ("start_time", T), ("end_time", T),
        ("total_elapsed_time", L), ("rows_produced", L),
    ),
    "account_users": _schema(
        ("user_id", L), ("name", S), ("default_role", S),
        ("created_on", T), ("deleted_on", T), ("last_success_login", T),
        ("password_last_set_time", T), ("has_password", B), ("has_rsa_public_key", B),
        ("ext_authn_duo", B),
    ),
    "account_roles": _schema(
        ("role_id", L), ("name", S), ("created_on", T), ("deleted_on", T),
    ),
    "grants_to_users": _schema(
        ("created_on", T), ("deleted_on", T), ("role", S), ("granted_to", S),
        ("grantee_name", S), ("granted_by", S),
    ),
    "grants_to_roles": _schema(
        ("created_on", T), ("modified_on", T), ("privilege", S), ("granted_on", S),
        ("name", S), ("table_catalog", S), ("table_schema", S), ("granted_to", S),
        ("grantee_name", S), ("grant_option", B), ("granted_by", S), ("deleted_on", T),
    ),
    "schemata": _schema(
        ("schema_id", L), ("schema_name", S), ("catalog_name", S), ("schema_owner", S),
        ("is_managed_access", S), ("deleted", T),
    ),
}

# Columns that only some jobs read, and that other exports may lack.
FURTHER_COLUMNS: dict[str, StructType] = {"schemata": _schema(("created", T))}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Columns returned by each typed scan report, in output order.
SCAN_COLUMNS: dict[str, tuple[str, ...]] = {
    "login_history": (
        "event_id", "event_timestamp", "user_name", "client_ip", "reported_client_type",
        "first_authentication_factor", "second_authentication_factor", "is_success",
        "error_message",
    ),
    "query_history": (
        "query_id", "user_name", "role_name", "query_type", "execution_status",
        "query_text", "start_time", "end_time", "warehouse_name", "total_elapsed_time",
    ),
    "account_users": (
        "user_id", "name", "default_role", "created_on", "deleted_on",
        "last_success_login", "password_last_set_time", "has_password",
        "has_rsa_public_key", "ext_authn_duo",
    ),
    "account_roles": ("role_id", "name", "created_on", "deleted_on"),
    "grants_to_users": ("grantee_name", "role", "created_on", "deleted_on", "granted_by"),
    "grants_to_roles": (
        "grantee_name", "privilege", "granted_on", "name", "table_catalog", "table_schema",
        "granted_by", "granted_to", "grant_option", "created_on", "deleted_on",
    ),
    "schemata": (
        "schema_id", "catalog_name", "schema_name", "schema_owner", "is_managed_access",
        "deleted",
    ),
}


class MissingColumnError(ValueError):
    """An audit table lacks a column its declared schema requires."""

    def __init__(self, table: str, column: str):
        super().__init__(f"audit table '{table}' has no column '{column}'")
        self.table = table
        self.column = column


def _typed(field_in: StructField, target: StructField) -> Column:
    if isinstance(target.dataType, TimestampNTZType) and isinstance(field_in.dataType, TimestampType):
        # An instant: keep its UTC wall clock, whatever the session's zone.
        since = f"make_dt_interval(0, 0, 0, cast(unix_micros(`{field_in.name}`) AS decimal(20, 0)) / 1000000)"
        return F.expr(f"timestamp_ntz'1970-01-01 00:00:00' + {since}").alias(target.name)
    return F.col(f"`{field_in.name}`").cast(target.dataType).alias(target.name)


def conform(df: DataFrame, table: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Check ``df`` against the declared schema of ``table`` and cast it.

    ``columns`` are those wanted, by default all declared ones.  Their names
    match in any case, since account exports write them in upper case.  Raises
    :class:`MissingColumnError` naming the first missing one.  Extra columns
    are dropped; values are not changed beyond the type cast.
    """
    schema = SCHEMAS[table]
    present = {f.name.lower(): f for f in df.schema.fields}
    wanted = columns or schema.fieldNames()
    schema = StructType([*schema.fields, *FURTHER_COLUMNS.get(table, StructType()).fields])
    for name in wanted:
        if name not in present:
            raise MissingColumnError(table, name)
    return df.select([_typed(present[name], schema[name]) for name in wanted])


Source = str | Mapping[str, str]


def _any_case(name: str) -> str:
    """A path pattern for ``name`` in upper and lower case."""
    return "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in name)


def read_raw(spark: SparkSession, source: Source, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw audit table.

    ``source`` is a folder holding ``<table>.<fmt>`` files or folders (``fmt`` a
    file format), or, with ``fmt="table"``, a catalog database whose table
    ``<table>`` is read.  A file under the table's exact name comes first, else
    one whose name differs in case only.  Where tables have other names, pass a
    mapping from table name to file path or catalog table, for example
    ``{"account_users": "usage.users", "account_roles": "usage.roles"}``, or see
    :func:`export_tables`.
    """
    if fmt == "table":
        place = source[table] if isinstance(source, Mapping) else f"{source}.{table}" if source else table
        return spark.table(place)
    place = source[table] if isinstance(source, Mapping) else f"{source.rstrip('/')}/{table}.{fmt}"
    reader = spark.read.format(fmt)
    try:
        return reader.load(place)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        folder, _, name = place.rpartition("/")
        return reader.load(f"{folder}/{_any_case(name)}")


def export_tables(folder: str, names: Mapping[str, str] | None = None, fmt: str = "parquet") -> dict[str, str]:
    """Where an account export keeps each audit table.

    ``folder`` is a folder of files, or a catalog database with ``fmt="table"``;
    ``names`` gives the export's own names where they differ by more than case,
    for example ``{"account_users": "users"}``.
    """
    unknown = set(names or {}) - set(TABLE_NAMES)
    if unknown:
        raise ValueError(f"not audit tables: {sorted(unknown)}")
    own = {t: t for t in TABLE_NAMES} | dict(names or {})
    if fmt == "table":
        return {t: f"{folder}.{name}" if folder else name for t, name in own.items()}
    return {t: f"{folder.rstrip('/')}/{name}.{fmt}" for t, name in own.items()}


def scan(
    spark: SparkSession, source: Source, table: str, fmt: str = "parquet", columns: tuple[str, ...] | None = None
) -> DataFrame:
    """Read ``table`` from ``source`` with its declared types (all columns unless ``columns`` names some)."""
    return conform(read_raw(spark, source, table, fmt), table, columns)


@dataclass
class AuditTables:
    """The seven audit tables of one account, as lazy typed DataFrames.

    Build it with :meth:`load` (files or a catalog database) or from raw
    DataFrames with :meth:`from_frames`.  Every table is checked against its
    declared schema when the bundle is built, so a missing column fails before
    any report runs.  A bundle for some reports may hold only their tables.
    """

    login_history: DataFrame | None = None
    query_history: DataFrame | None = None
    account_users: DataFrame | None = None
    account_roles: DataFrame | None = None
    grants_to_users: DataFrame | None = None
    grants_to_roles: DataFrame | None = None
    schemata: DataFrame | None = None

    @classmethod
    def load(
        cls, spark: SparkSession, source: Source, fmt: str = "parquet", only: Iterable[str] = TABLE_NAMES
    ) -> "AuditTables":
        """Read and type the tables (all seven, or ``only`` some) from ``source`` (see :func:`read_raw`)."""
        return cls(**{t: scan(spark, source, t, fmt) for t in only})

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame]) -> "AuditTables":
        """Type seven raw DataFrames, keyed by table name."""
        return cls(**{t: conform(frames[t], t) for t in TABLE_NAMES})

    def as_dict(self) -> dict[str, DataFrame]:
        return {t: df for t in TABLE_NAMES if (df := getattr(self, t)) is not None}

    @property
    def spark(self) -> SparkSession:
        return next(iter(self.as_dict().values())).sparkSession


def load_audit_tables(t: AuditTables) -> DataFrame:
    """Row count of each of the seven typed tables, repeats included.

    The schema check happens when ``t`` is built, so a missing column fails
    before any row is counted.  Each count is one partial/final aggregate; the
    seven one-row results are unioned, so nothing passes through the driver.
    """
    counts = [
        getattr(t, name).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in TABLE_NAMES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Reference SQL (DuckDB dialect): the typed scans and the per-table row counts.
SCAN_SQL: dict[str, str] = {
    table: f"SELECT {', '.join(cols)} FROM {table}" for table, cols in SCAN_COLUMNS.items()
}

LOAD_AUDIT_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in TABLE_NAMES
)
