"""Corpus dataset schemas and DataFrame helpers shared by all corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.functions.columns import ColumnOrName, as_column
from cohortmill.operators.sizing import materialize
from cohortmill.session import session_settings
from cohortmill.sources.datasets import dataset_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

ASCII_SPACES = " \t\n\v\f\r"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def text_or_empty(text: ColumnOrName) -> Column:
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def to_utf8_bytes(text: ColumnOrName) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return text_or_empty(text).cast("binary")


def select_id_and_bytes(
    docs: DataFrame, doc_id: ColumnOrName, text: ColumnOrName
) -> DataFrame:
    """Select only ``doc_id`` and ``text`` as UTF-8 bytes, avoiding name collisions with an operator's columns."""
    return docs.select(
        as_column(doc_id).alias("doc_id"), to_utf8_bytes(text).alias("text")
    )


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid collisions with temporary columns. Unpack it with ``row.*``."""
    return F.struct("*").alias("row")


def nulls_last(value: Column) -> Column:
    """Return a struct sort key that orders nulls last. Its ``value`` field holds the original value."""
    return F.struct(value.isNull().alias("missing"), value.alias("value"))


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its shuffle files immediately."""
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df)
