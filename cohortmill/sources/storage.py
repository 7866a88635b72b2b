"""File system helpers for any storage Spark can access, and scratch space shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR = "spark.checkpoint.dir"

_own_folders: set[str] = set()
_scoped_folders: ContextVar[list[str]] = ContextVar("scoped_folders")


def join_path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *(part.strip("/") for part in parts)])


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that the catalog and writers resolve it to the same location."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def make_owned_folder(spark: SparkSession, path: str) -> str:
    """Create a folder that ``delete_owned_folder`` may delete later. An existing folder is not registered as owned."""
    if not exists(spark, path):
        _own_folders.add(make_folder(spark, path))
    return path


def register_owned_subfolder(folder: str, subfolder: str) -> None:
    """Register each level of a path just created inside an owned folder, so that each can be deleted separately."""
    if folder in _own_folders:
        _own_folders.update(accumulate(subfolder.split("/"), join_path, initial=folder))


def delete_owned_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder if it is registered as created by this process. Do nothing for any other path."""
    if path in _own_folders:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
        _own_folders.difference_update(
            [
                folder
                for folder in list(_own_folders)
                if f"{folder}/".startswith(f"{path}/")
            ]
        )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _get_fs_and_path(spark, source)
    if not fs.rename(source_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def count_files(spark: SparkSession, path: str) -> int:
    """Count the files at or under a path, recursively."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getFileCount()


def create_scratch_folder(
    spark: SparkSession, purpose: str, lasting: bool = False
) -> str:
    """Create a temporary folder under ``spark.checkpoint.dir``.

    It is deleted when the application exits or, unless ``lasting`` is set, when the enclosing ``scratch_scope`` exits.
    """
    path = make_owned_folder(
        spark, join_path(_get_checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")
    )
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    if not lasting:
        _scoped_folders.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders scoped to a ``with`` block on exit. Results must be written elsewhere before then."""
    token = _scoped_folders.set(created_folders := [])
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            delete_owned_folder(spark, folder)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortmill-"))
    return sc.getCheckpointDir()


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers on the executors."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return create_small_df(spark, [], schema)


def read_parquet_folder(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet folder, including its partition columns. Return an empty DataFrame if it does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else create_empty_df(spark, schema)
    )


def overwrite_partitions(rows: DataFrame, root: str, *partition_by: str) -> None:
    """Write Parquet with dynamic partition overwrite, replacing only the partitions present in ``rows``.

    Spark stages the files and commits them once every task has succeeded, so a failed write leaves
    the old partitions readable and retries are idempotent.
    """
    rows.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*partition_by).parquet(root)
