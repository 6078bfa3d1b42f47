"""Batch and streaming readers for input tables, and writers for Parquet and catalog tables.

A *location* is either a folder that holds ``<table>.parquet`` for each table, or
``catalog:<database>`` for the tables of that catalog database. Spark's default catalog does not
persist across processes, so missing tables are re-registered from the database's warehouse
folder. Use ``catalog:<database>@<folder>`` to specify a non-default warehouse folder. A ``typed:``
prefix makes batch jobs read the typed ``actions`` table instead of the raw log.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from shoptrail.sources import files, schemas

CATALOG_PREFIX = "catalog:"
TYPED_PREFIX = "typed:"

_SCHEMA_INFERENCE_ERROR = "UNABLE_TO_INFER_SCHEMA"


def read_table(
    spark: SparkSession, location: str, table: str, exact: bool = False
) -> DataFrame:
    """Read an input table with its declared schema, failing fast on a schema mismatch."""
    location = location.removeprefix(TYPED_PREFIX)
    if location.startswith(CATALOG_PREFIX):
        df = spark.table(_ensure_registered(spark, location, table))
        schemas.validate_schema(table, dict(df.dtypes), exact)
        return _cast_to_schema(df, table)
    path = f"{location}/{table}.parquet"
    df = spark.read.parquet(path)
    actual_schema = dict(df.dtypes)
    schemas.validate_schema(table, actual_schema, exact)
    if actual_schema != schemas.TABLE_SCHEMAS[table]:
        df = spark.read.schema(schemas.get_schema_ddl(table)).parquet(path)
    return df.selectExpr(*schemas.TABLE_SCHEMAS[table])


def stream_table(
    spark: SparkSession, location: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its existing and newly added files."""
    location = location.removeprefix(TYPED_PREFIX)
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if location.startswith(CATALOG_PREFIX):
        df = reader.table(_ensure_registered(spark, location, table))
        schemas.validate_schema(table, dict(df.dtypes))
        return _cast_to_schema(df, table)
    path = f"{location}/{table}.parquet"
    try:
        schemas.validate_schema(table, dict(spark.read.parquet(path).dtypes))
    except AnalysisException as exc:
        if exc.getCondition() != _SCHEMA_INFERENCE_ERROR:
            raise
    if files.is_file(spark, path):
        # The file source accepts only folders and globs, so use a glob that matches just this file.
        path = f"{location}/{{{table}.parquet}}"
    return (
        reader.schema(schemas.get_schema_ddl(table))
        .parquet(path)
        .selectExpr(*schemas.TABLE_SCHEMAS[table])
    )


def get_default_warehouse(spark: SparkSession, database: str) -> str:
    """Return the default warehouse folder for a catalog database."""
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/{database}.db"


def ensure_database(spark: SparkSession, database: str, warehouse: str) -> None:
    """Create a catalog database located at ``warehouse`` if it does not exist."""
    arguments = {"name": database, "path": warehouse}
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path", args=arguments
    )


def _ensure_registered(spark: SparkSession, location: str, table: str) -> str:
    """Return the qualified name of ``table``, registering it first if another process loaded it."""
    database, _, warehouse = location.removeprefix(CATALOG_PREFIX).partition("@")
    qualified_name = f"{database}.{table}"
    if not spark.catalog.tableExists(qualified_name):
        warehouse = files.qualify_path(
            spark, warehouse or get_default_warehouse(spark, database)
        )
        if files.is_complete(spark, f"{warehouse}/{table}.parquet"):
            ensure_database(spark, database, warehouse)
            spark.sql(
                "CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) USING parquet LOCATION :path",
                args={"name": qualified_name, "path": f"{warehouse}/{table}.parquet"},
            )
    return qualified_name


def _cast_to_schema(df: DataFrame, table: str) -> DataFrame:
    return df.select(
        *[df[name].cast(dtype) for name, dtype in schemas.TABLE_SCHEMAS[table].items()]
    )


def overwrite_table(
    rows: DataFrame,
    name: str,
    path: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the catalog table ``name`` with ``rows`` and return the table."""
    writer = _build_overwrite_writer(rows, partition_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return rows.sparkSession.table(name)


def replace_folder(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire Parquet table at ``path`` with ``rows`` and return the table."""
    _build_overwrite_writer(rows, partition_by).option(
        "partitionOverwriteMode", "static"
    ).save(path)
    return read_with_schema_of(rows, path)


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in ``rows`` and return the full table."""
    _build_overwrite_writer(rows, partition_by).option(
        "partitionOverwriteMode", "dynamic"
    ).save(path)
    return read_with_schema_of(rows, path)


def read_with_schema_of(rows: DataFrame, path: str) -> DataFrame:
    """Read the Parquet table at ``path`` with the schema of ``rows``, even if the table is empty."""
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def _build_overwrite_writer(
    rows: DataFrame, partition_by: Sequence[str]
) -> DataFrameWriter:
    if partition_by:
        # Rebalance to avoid small files while still splitting very large partitions.
        rows = rows.hint("rebalance", *partition_by)
    writer = rows.write.format("parquet").option(files.SUCCESS_MARKER_CONF, "true")
    return writer.mode("overwrite").partitionBy(*partition_by)
