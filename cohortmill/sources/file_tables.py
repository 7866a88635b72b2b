"""Overwrite file-based tables without exposing empty or partially written data to readers.

A failed ``INSERT OVERWRITE`` leaves such a table empty. To avoid this, each load is staged in a new ``load-*``
directory under the table's location. Once the write completes, the catalog location is updated, either for the whole
table or one partition at a time. Previous loads are retained so that running queries can finish. Concurrent writes to
the same table are not supported.
"""

import json
import re
import uuid
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortmill.errors import ReconciliationError
from cohortmill.functions.columns import (
    as_column,
    quote_name,
    quote_table_name,
    quote_sql_literal,
)
from cohortmill.sources.storage import (
    delete_owned_folder,
    exists,
    qualify_path,
    join_path,
    list_folder,
    make_folder,
    make_owned_folder,
    register_owned_subfolder,
)

FILE_FORMATS = ("parquet", "orc", "json", "csv", "avro")

_LOAD_NAME = r"load-\d{8}T\d+-[0-9a-f]{8}"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class StagedLoad:
    """Staged files not yet visible to readers. Partitions are relative paths, such as ``year=2026/month=1``."""

    folder: str
    partitions: Collection[str] = ()


@dataclass(frozen=True)
class FileTable:
    """A catalog table in a plain file format, with its catalog metadata in ``details``."""

    spark: SparkSession
    name: str
    details: Mapping

    @classmethod
    def find(cls, spark: SparkSession, table: str) -> "FileTable | None":
        """Look up a table, regardless of who created it. Return None if its format has its own commit protocol."""
        describe_rows = spark.sql(
            f"DESCRIBE TABLE EXTENDED {quote_table_name(table)}"
        ).collect()
        if {row.col_name: row.data_type for row in describe_rows}.get(
            "Provider", ""
        ).lower() not in FILE_FORMATS:
            return None
        return cls(
            spark,
            table,
            json.loads(
                spark.sql(
                    f"DESCRIBE EXTENDED {quote_table_name(table)} AS JSON"
                ).first()[0]
            ),
        )

    @classmethod
    def require(cls, spark: SparkSession, table: str) -> "FileTable":
        if not (file_table := cls.find(spark, table)):
            raise ValueError(
                f"{table} is not a plain file table; use the maintenance commands of its own format"
            )
        return file_table

    @property
    def root(self) -> str:
        return re.sub(f"/{_LOAD_NAME}$", "", self.details["location"])

    @property
    def partition_by(self) -> list[str]:
        return self.details.get("partition_columns", [])

    @property
    def folder(self) -> Column:
        """The unescaped partition path of each row, such as ``year=2026/month=01``. Empty for unpartitioned tables."""
        path_parts = (
            F.concat(
                F.lit(f"{name}="),
                F.coalesce(as_column(name).cast("string"), F.lit(_NULL_PARTITION)),
            )
            for name in self.partition_by
        )
        return F.concat_ws("/", *path_parts)

    def rows(self, partition_paths: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or only those whose ``folder`` is in ``partition_paths``, pruning the other partitions."""
        df = self.spark.table(quote_table_name(self.name))
        return (
            df
            if partition_paths is None
            else df.where(self.folder.isin(list(partition_paths)))
        )

    def stage(self, df: DataFrame) -> StagedLoad:
        """Write ``df`` to a new load directory using the table's format, partitioning and bucketing."""
        suffix = uuid.uuid4().hex[:8]
        load_dir = make_owned_folder(
            self.spark,
            join_path(self.root, f"load-{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{suffix}"),
        )
        writer = (
            df.write.format(self.details["provider"])
            .options(**self._options)
            .mode("append")
        )
        if "num_buckets" in self.details:
            writer = writer.bucketBy(
                self.details["num_buckets"], self.details["bucket_columns"]
            )
            writer = (
                writer.sortBy(self.details["sort_columns"])
                if self.details.get("sort_columns")
                else writer
            )
        elif not self.partition_by:
            writer.save(load_dir)
            return StagedLoad(load_dir)
        # Bucketed writes require saveAsTable. The staging table is external, so dropping it keeps its files.
        staging_table = f"{self.name}_staging_{suffix}"
        writer.partitionBy(*self.partition_by).saveAsTable(
            quote_table_name(staging_table), path=load_dir
        )
        load = StagedLoad(load_dir, self._partitions(staging_table))
        for partition in load.partitions:
            register_owned_subfolder(load_dir, partition)
        self.spark.sql(f"DROP TABLE {quote_table_name(staging_table)}")
        return load

    def read(self, load: StagedLoad, schema: StructType) -> DataFrame:
        return self.spark.read.load(
            load.folder, self.details["provider"], schema, **self._options
        )

    def switch_to(
        self, load: StagedLoad, replaced_partitions: Collection[str] | None = None
    ) -> None:
        """Publish a staged load in place of ``replaced_partitions``, or of the whole table by default."""
        alter_sql = f"ALTER TABLE {quote_table_name(self.name)}"
        if not self.partition_by:
            self.spark.sql(f"{alter_sql} SET LOCATION {quote_sql_literal(load.folder)}")
        existing_partitions = self._partitions(self.name)
        add_clauses = []
        for partition in {
            *load.partitions,
            *(
                existing_partitions
                if replaced_partitions is None
                else existing_partitions & set(replaced_partitions)
            ),
        }:
            location_clause = f"LOCATION {quote_sql_literal(make_folder(self.spark, join_path(load.folder, partition)))}"
            register_owned_subfolder(load.folder, partition)
            spec = _partition_spec(partition)
            if partition in existing_partitions:
                self.spark.sql(f"{alter_sql} {spec} SET {location_clause}")
            else:
                add_clauses.append(f"{spec} {location_clause}")
        if add_clauses:
            self.spark.sql(f"{alter_sql} ADD {' '.join(add_clauses)}")

    def rewrite(self, df: DataFrame, expected_counts: Mapping[str, int]) -> None:
        """Overwrite the partitions in ``expected_counts`` with ``df`` after validating the staged row counts.

        A partition with a count of 0 is dropped from the catalog. It is first pointed at a new, empty directory, because
        Spark deletes the files of a managed table's dropped partition. Old files are left for ``sweep`` to clean up.
        """
        partitions = (
            {unquote(name): name for name in self._partitions(self.name)}
            if self.partition_by
            else {"": ""}
        )
        if unknown_partitions := expected_counts.keys() - partitions.keys():
            raise ValueError(
                f"the catalog lists no partitions {sorted(unknown_partitions)} of {self.name}"
            )
        load = self.stage(df)
        actual_counts = dict(
            self.read(load, df.schema).groupBy(self.folder).count().collect()
        )
        if mismatched_partitions := sorted(
            name
            for name in {*actual_counts, *expected_counts}
            if actual_counts.get(name, 0) != expected_counts.get(name)
        ):
            raise ReconciliationError(
                f"the new files of {self.name} have the wrong number of rows in {mismatched_partitions}"
            )
        self.switch_to(load, [partitions[name] for name in expected_counts])
        if specs_to_drop := [
            _partition_spec(partitions[name])
            for name, row_count in expected_counts.items()
            if name and not row_count
        ]:
            self.spark.sql(
                f"ALTER TABLE {quote_table_name(self.name)} DROP {', '.join(specs_to_drop)}"
            )

    def sweep(self) -> list[str]:
        """Immediately delete unreferenced data from this application's loads and return the remaining unused paths.

        Any other path under the table's location that the catalog does not reference is reported but never deleted.
        """
        unused_paths = self._unused_paths()
        for path in unused_paths:
            if re.match(_LOAD_NAME, path.removeprefix(self.root).lstrip("/")):
                delete_owned_folder(self.spark, path)
        return [path for path in unused_paths if exists(self.spark, path)]

    def superseded_loads(self, retain_last: int = 2) -> list[str]:
        """List unreferenced load directories, except the latest ``retain_last``, which queries may still be reading."""
        locations = [
            self.details["location"],
            *map(self._location_of, self._partitions(self.name)),
        ]
        active_loads = set(re.findall(_LOAD_NAME, " ".join(locations)))
        loads = [
            name
            for name in list_folder(self.spark, self.root)
            if re.fullmatch(_LOAD_NAME, name)
        ]
        unused_paths = [
            join_path(self.root, name) for name in loads if name not in active_loads
        ]
        return unused_paths[: max(len(unused_paths) - retain_last, 0)]

    def expire_own_loads(self, retain_last: int = 1) -> None:
        """Delete the ``superseded_loads`` written by this application. Older ones are left to retention policies.

        This runs before each load, so superseded data is retained at least until the next load starts.
        """
        if len(list_folder(self.spark, self.root)) > retain_last + 1:
            for load_dir in self.superseded_loads(retain_last):
                delete_owned_folder(self.spark, load_dir)

    @property
    def _options(self) -> dict[str, str]:
        return {
            key: value
            for key, value in self.details.get("storage_properties", {}).items()
            if key != "path"
        }

    def _unused_paths(self) -> list[str]:
        if self.partition_by:
            locations = map(self._location_of, self._partitions(self.name))
        else:
            locations = [self.require(self.spark, self.name).details["location"]]
        active_paths = {qualify_path(self.spark, location) for location in locations}
        active_prefixes = {
            path
            for location in active_paths
            for path in accumulate(location.split("/"), "{}/{}".format)
        }

        def find_unused(directory: str, qualified_dir: str) -> Iterator[str]:
            for name in list_folder(self.spark, directory):
                path = join_path(directory, name)
                qualified_path = join_path(qualified_dir, name)
                is_active_file = qualified_dir in active_paths and not re.fullmatch(
                    _LOAD_NAME, name
                )
                if (
                    is_active_file
                    or qualified_path in active_paths
                    or name == "_SUCCESS"
                ):
                    continue
                yield from (
                    find_unused(path, qualified_path)
                    if qualified_path in active_prefixes
                    else [path]
                )

        return list(find_unused(self.root, qualify_path(self.spark, self.root)))

    def _partitions(self, table: str) -> set[str]:
        if not self.partition_by:
            return set()
        return {
            partition
            for (partition,) in self.spark.sql(
                f"SHOW PARTITIONS {quote_table_name(table)}"
            ).collect()
        }

    def _location_of(self, partition: str) -> str:
        describe_rows = self.spark.sql(
            f"DESCRIBE EXTENDED {quote_table_name(self.name)} {_partition_spec(partition)}"
        ).collect()
        return next(
            row.data_type
            for row in describe_rows
            if row.col_name == "Location" and "/" in row.data_type
        )


def _partition_spec(partition: str) -> str:
    parts = (map(unquote, part.split("=")) for part in partition.split("/"))
    assignments = (
        f"{quote_name(name)} = {'NULL' if value == _NULL_PARTITION else quote_sql_literal(value)}"
        for name, value in parts
    )
    return f"PARTITION ({', '.join(assignments)})"
