"""Load tables by name and validate them against their declared schemas.

A table is stored at ``<folder>/<name>.parquet``, either as a single file or as a folder that may be partitioned by any
column. Every file is validated, because Spark would silently read a column missing from one file as null.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tillworks.runtime import in_parallel
from tillworks.sources import files
from tillworks.sources.footers import select_one_file_per_schema
from tillworks.sources.schemas import SCHEMAS

# Fallback file names, used when <name>.parquet does not exist.
_FILE_NAME_OVERRIDES = {"transaction_lines": "transactions.parquet"}

_NANOS_SETTING = "spark.sql.legacy.parquet.nanosAsLong"
_NANOS_TIMESTAMP_TYPE = "nanosecond timestamp"
_TIMESTAMP_TYPES = {"timestamp_ntz", "timestamp", _NANOS_TIMESTAMP_TYPE}

# Maps a declared type to the other stored types that can be read as it.
_COMPATIBLE_TYPES = {
    "bigint": {"tinyint", "smallint", "int"},
    "timestamp_ntz": _TIMESTAMP_TYPES,
    "date": _TIMESTAMP_TYPES,
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a stored table or has an incompatible type."""


@dataclass(frozen=True)
class TableStream:
    """A table's streaming ``rows``, plus ``checked``, which validates a batch's files and returns its declared columns."""

    rows: DataFrame
    checked: Callable[[DataFrame], DataFrame]


def load_tables(
    spark: SparkSession, folder: str, tables: str | Sequence[str] | None = None
) -> dict[str, DataFrame]:
    """Load one or more tables by name, defaulting to all eight.

    Raises ``KeyError`` for an unknown name and ``TypeError`` for an invalid argument type, before anything is read.
    """
    names = (
        list(SCHEMAS)
        if tables is None
        else [tables] if isinstance(tables, str) else tables
    )
    if not isinstance(names, Sequence) or not all(
        isinstance(name, str) for name in names
    ):
        raise TypeError(f"Expected a table name or a sequence of names, got {tables!r}")
    return dict(zip(names, read_tables(spark, folder, *names)))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Return the named tables in the order given, listing and validating their files concurrently."""
    _validate_table_names(*names)
    return in_parallel(
        spark, *(partial(read_table, spark, folder, name) for name in names)
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with exactly its declared columns. Raises ``FileNotFoundError`` or ``SchemaError``."""
    path = f"{folder}/{_resolve_file_name(spark, folder, name)}"
    scan_schema, select_exprs = scan_plan = _plan_scan(spark, path, name)
    df = spark.read.schema(scan_schema).parquet(path)
    if files.is_folder(spark, path) and len(uris := df.inputFiles()) > 1:
        _validate_file_schemas(
            spark.createDataFrame(pa.table({"uri": uris})), path, name, scan_plan
        )
    return df.selectExpr(*select_exprs)


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> TableStream:
    """Open a table as a streaming file source."""
    file_name = _resolve_file_name(spark, folder, name)
    path = f"{folder}/{file_name}"
    scan_schema, select_exprs = scan_plan = _plan_scan(spark, path, name)
    reader = spark.readStream.schema(scan_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A late-arriving file may keep an old modification time and must still be processed.
    reader = reader.option("maxFileAge", "36500d")
    if not files.is_folder(spark, path):
        # The file source rejects a path to a single file, but accepts a glob that matches it.
        return TableStream(
            reader.parquet(f"{folder}/{{{file_name}}}").selectExpr(*select_exprs),
            lambda batch: batch,
        )

    def validate_batch(batch: DataFrame) -> DataFrame:
        _validate_file_schemas(batch.select("file").distinct(), path, name, scan_plan)
        return batch.drop("file")

    return TableStream(
        reader.parquet(path).selectExpr(*select_exprs, "_metadata.file_path AS file"),
        validate_batch,
    )


def list_files(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """List the full ``path``, ``length`` and ``modified`` time of a table's files without reading their contents."""
    path = files.qualified_path(
        spark, f"{folder}/{_resolve_file_name(spark, folder, name)}"
    )
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return listing.selectExpr(
        "path", "length", "unix_millis(modificationTime) AS modified"
    )


def _validate_file_schemas(
    uris: DataFrame, table_path: str, name: str, scan_plan: tuple[str, list[str]]
) -> None:
    """Validate that every file is compatible with the table's scan plan from ``_plan_scan``."""
    for path in select_one_file_per_schema(uris):
        try:
            _, select_exprs = _plan_scan(uris.sparkSession, path, name, table_path)
        except SchemaError as error:
            raise SchemaError(f"{error}, in {path}") from None
        for column, file_expr, table_expr in zip(
            SCHEMAS[name].names, select_exprs, scan_plan[1]
        ):
            if file_expr != table_expr:
                raise SchemaError(
                    f"Column {column} of table {name} has another type in {path} than in its other files"
                )


def _validate_table_names(*names: str) -> None:
    unknown = [name for name in names if name not in SCHEMAS]
    if unknown:
        raise KeyError(
            f"Unknown table {', '.join(unknown)}; the tables are {', '.join(SCHEMAS)}"
        )


def _resolve_file_name(spark: SparkSession, folder: str, name: str) -> str:
    _validate_table_names(name)
    default = f"{name}.parquet"
    fallback = _FILE_NAME_OVERRIDES.get(name)
    if (
        fallback
        and not files.find_last_glob_match(spark, f"{folder}/{default}")
        and files.find_last_glob_match(spark, f"{folder}/{fallback}")
    ):
        return fallback
    return default


def _plan_scan(
    spark: SparkSession, path: str, name: str, base_path: str | None = None
) -> tuple[str, list[str]]:
    """Validate the schema of a stored table, or of a single file in the table at ``base_path``.

    Return the read schema and the select expressions that produce the declared columns.
    """
    declared_types = {
        field.name: field.dataType.simpleString() for field in SCHEMAS[name]
    }
    stored_types = _read_stored_types(spark, path, base_path, declared_types)
    fields, select_exprs = [], []
    for column, expected in declared_types.items():
        actual = stored_types.get(column)
        if actual is None:
            raise SchemaError(f"Table {name} has no column {column}")
        if actual != expected and actual not in _COMPATIBLE_TYPES.get(expected, ()):
            raise SchemaError(
                f"Column {column} of table {name} is {actual}, expected {expected}"
            )
        if actual == _NANOS_TIMESTAMP_TYPE:
            micros = f"({column} - pmod({column}, 1000)) div 1000"
            scan_type = "bigint"
            value_expr = f"TIMESTAMP_NTZ '1970-01-01' + make_dt_interval(0, 0, 0, {micros} * 0.000001)"
        else:
            scan_type = "timestamp_ntz" if actual in _TIMESTAMP_TYPES else expected
            value_expr = column
        fields.append(f"{column} {scan_type}")
        select_exprs.append(
            column
            if scan_type == expected
            else f"CAST({value_expr} AS {expected}) AS {column}"
        )
    return ", ".join(fields), select_exprs


def _read_stored_types(
    spark: SparkSession,
    path: str,
    base_path: str | None,
    declared_types: dict[str, str],
) -> dict[str, str]:
    """Return the stored column types, distinguishing nanosecond timestamps from plain integers.

    Spark can only read nanosecond timestamps as integers, and only with ``nanosAsLong`` enabled. A date or timestamp
    column inferred as bigint is therefore treated as nanoseconds if and only if inference fails without that setting.
    """
    types = _try_infer_types(spark, path, base_path, declared_types)
    if types is None:
        spark.conf.set(_NANOS_SETTING, "true")
        types = _infer_types(spark, path, base_path)
    nanos_candidates = [
        c
        for c, expected in declared_types.items()
        if expected in ("timestamp_ntz", "date") and types.get(c) == "bigint"
    ]
    if nanos_candidates:
        strict_session = spark.newSession()
        strict_session.conf.set(_NANOS_SETTING, "false")
        if _try_infer_types(strict_session, path, base_path, declared_types) is None:
            types |= dict.fromkeys(nanos_candidates, _NANOS_TIMESTAMP_TYPE)
    return types


def _try_infer_types(
    spark: SparkSession,
    path: str,
    base_path: str | None,
    declared_types: dict[str, str],
) -> dict[str, str] | None:
    """Infer column types. Return the declared types for an empty folder, or None if Spark rejects a Parquet type."""
    try:
        return _infer_types(spark, path, base_path)
    except (PySparkException, Py4JJavaError) as error:
        message = str(error)
        if "PATH_NOT_FOUND" in message:
            raise FileNotFoundError(path) from None
        if "UNABLE_TO_INFER_SCHEMA" in message:
            return dict(declared_types)
        if "PARQUET_TYPE_ILLEGAL" in message:
            return None
        raise


def _infer_types(
    spark: SparkSession, path: str, base_path: str | None
) -> dict[str, str]:
    reader = spark.read.option("basePath", base_path) if base_path else spark.read
    return dict(reader.parquet(path).dtypes)
