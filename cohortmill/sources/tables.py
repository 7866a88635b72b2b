"""Catalog tables that are loaded by full overwrite.

A file-based table's new data is staged alongside its old files and then swapped in (see ``file_tables``).
Transactional formats such as Iceberg are overwritten in place. Only one job may write to a table at a time.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, NullType, StructField, StructType

from cohortmill.errors import ReconciliationError, SchemaChangeError
from cohortmill.functions.columns import as_column, quote_table_name, quote_sql_literal
from cohortmill.sources.file_tables import FILE_FORMATS, FileTable
from cohortmill.sources.storage import qualify_path, make_folder

# Default storage properties set when a published table is created.
TABLE_PROPERTIES = {"format-version": "2", "write.format.default": "parquet"}

# Maps each type to the types it can be widened to without loss.
_WIDER_TYPES = {
    "tinyint": ("smallint", "int", "bigint", "float", "double"),
    "smallint": ("int", "bigint", "float", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
}


def query(spark: SparkSession, sql: str, **dataframes: DataFrame) -> DataFrame:
    """Run a SQL query, binding each ``{name}`` placeholder to the DataFrame passed under that name.

    Each DataFrame gets a unique temporary view, so the session's existing views are unaffected.
    """
    return spark.sql(sql, **dataframes)


def ensure_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    location_clause = f" LOCATION {quote_sql_literal(location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_table_name(database)}{location_clause}"
    )


def ensure_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    location: str,
    provider: str = "parquet",
    properties: Mapping[str, str] = TABLE_PROPERTIES,
    layout: str = "",
) -> None:
    """Create an empty table and its database if they do not exist. ``layout`` is the partitioning DDL clause."""
    if table_exists(spark, table):
        return
    database = table.rpartition(".")[0]
    if database:
        ensure_database(spark, database)
    location = qualify_path(spark, location)
    if provider in FILE_FORMATS:
        make_folder(spark, location)
    properties_sql = ", ".join(
        f"{quote_sql_literal(key)} = {quote_sql_literal(value)}"
        for key, value in properties.items()
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_table_name(table)} ({schema.toNullable().toDDL()}) "
        f"USING {provider} {layout} LOCATION {quote_sql_literal(location)}"
        + (f" TBLPROPERTIES ({properties_sql})" if properties_sql else "")
    )


def read_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(quote_table_name(table))


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(quote_table_name(table))


def table_properties(spark: SparkSession, table: str) -> DataFrame:
    """Return a table's catalog properties as ``property_key`` and ``property_value`` columns."""
    return spark.sql(f"SHOW TBLPROPERTIES {quote_table_name(table)}").toDF(
        "property_key", "property_value"
    )


def overwrite_table(
    df: DataFrame, table: str, evolve: bool = False, expected_rows: int | None = None
) -> None:
    """Overwrite a table, matching columns by name. ``df`` may be derived from the table itself.

    ``evolve`` enables schema evolution: new columns are appended and missing ones are filled with nulls. Otherwise
    both are rejected. Types that cannot be cast losslessly are always rejected. If ``expected_rows`` is given, the
    written row count is verified; for a file-based table, this happens before the data is visible to readers.
    """
    spark = df.sparkSession
    aligned_df, added_fields = align_to_schema(
        df, read_table(spark, table).schema, evolve
    )
    if file_table := FileTable.find(spark, table):
        file_table.expire_own_loads()
        staged_load = file_table.stage(aligned_df)
        if expected_rows is not None:
            _verify_count(
                file_table.read(staged_load, aligned_df.schema), expected_rows, table
            )
        _add_columns(spark, table, added_fields)
        file_table.switch_to(staged_load)
    else:
        _add_columns(spark, table, added_fields)
        aligned_df.write.insertInto(quote_table_name(table), overwrite=True)
        if expected_rows is not None:
            _verify_count(read_table(spark, table), expected_rows, table)


def align_to_schema(
    df: DataFrame, target_schema: StructType, evolve: bool
) -> tuple[DataFrame, list[StructField]]:
    """Return ``df`` reordered and cast to the target schema, with new columns last, and the list of new fields.

    Raises ``SchemaChangeError`` if the schemas are incompatible. No data is read.
    """
    if df.schema == target_schema:
        return df, []
    unmatched_fields = {field.name.lower(): field for field in df.schema}
    columns, missing_columns = [], []
    for target_field in target_schema:
        source_field = unmatched_fields.pop(target_field.name.lower(), None)
        if source_field is None:
            missing_columns.append(target_field.name)
        elif not _is_compatible_type(source_field.dataType, target_field.dataType):
            raise SchemaChangeError(
                f"column {target_field.name} is {target_field.dataType.simpleString()} "
                f"and cannot hold every {source_field.dataType.simpleString()}"
            )
        value = F.lit(None) if source_field is None else as_column(source_field.name)
        columns.append(value.cast(target_field.dataType).alias(target_field.name))
    added_fields = list(unmatched_fields.values())
    if (added_fields or missing_columns) and not evolve:
        raise SchemaChangeError(
            f"the load adds columns {[field.name for field in added_fields]} and omits {missing_columns}, "
            "but schema changes are not allowed"
        )
    return (
        df.select(*columns, *(as_column(field.name) for field in added_fields)),
        added_fields,
    )


def _is_compatible_type(source: DataType, target: DataType) -> bool:
    if isinstance(source, DecimalType) and isinstance(target, DecimalType):
        return (
            source.scale <= target.scale
            and source.precision - source.scale <= target.precision - target.scale
        )
    source_name = source.simpleString()
    return isinstance(source, NullType) or target.simpleString() in (
        source_name,
        *_WIDER_TYPES.get(source_name, ()),
    )


def _add_columns(spark: SparkSession, table: str, fields: list[StructField]) -> None:
    if fields:
        spark.sql(
            f"ALTER TABLE {quote_table_name(table)} ADD COLUMNS ({StructType(fields).toNullable().toDDL()})"
        )


def _verify_count(written_df: DataFrame, expected_rows: int, table: str) -> None:
    actual_rows = written_df.count()
    if actual_rows != expected_rows:
        raise ReconciliationError(
            f"the load of {table} stored {actual_rows} rows instead of {expected_rows}"
        )
