"""Exactly-once writes to a plain Parquet table, tracked by load ID.

Other clients can still read and append to the table by name or by path. Each load is first written
in full to a hidden staging directory inside the table. A journal record then commits the load, and
its files are moved into place. If a job is interrupted during the moves, they are completed the
next time the table is opened as a ``LoadedTable``.
"""

import contextlib
import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimsift.cluster import files
from claimsift.sources.tables import is_path, align_to_schema, read_table


def _get_table_location(spark: SparkSession, table: str) -> str:
    if is_path(table):
        return table
    metadata = {
        name: value
        for name, value, _ in spark.sql(f"describe extended {table}").collect()
    }
    if metadata.get("Provider", "").lower() != "parquet" or "Num Buckets" in metadata:
        raise ValueError(f"{table} is not a plain Parquet table")
    if "# Partition Information" in metadata:
        raise ValueError(f"{table} is partitioned")
    return metadata["Location"]


class LoadedTable:
    """An unpartitioned table, as created by ``append_table``. Catalog tables must already exist."""

    def __init__(self, spark: SparkSession, table: str):
        self.spark, self.name = spark, table
        self.location = _get_table_location(spark, table)
        self._journal = f"{self.location}/_loads"
        if any("=" in name for name in files.list_names(spark, self.location)):
            raise ValueError(f"{table} is partitioned")
        for load_id in files.list_names(spark, f"{self._journal}/pending"):
            self._complete(load_id)

    @property
    def exists(self) -> bool:
        return not is_path(self.name) or bool(
            files.list_names(self.spark, self.location)
        )

    def has(self, load_id: str) -> bool:
        return files.exists(self.spark, f"{self._journal}/done/{load_id}")

    def read(self) -> DataFrame:
        return read_table(self.spark, self.name)

    def read_files(self, file_names: Sequence[str]) -> DataFrame:
        paths = [f"{self.location}/{name}" for name in file_names]
        return self.spark.read.schema(self.read().schema).parquet(*paths)

    def files_with(self, rows: DataFrame) -> list[str]:
        """Return the names of the files containing ``rows``, a filtered result of ``read``."""
        file_names = rows.select(
            rows.metadataColumn("_metadata")["file_name"]
        ).distinct()
        return sorted(name for (name,) in file_names.collect())

    def load(
        self, load_id: str, rows: DataFrame, replacing: Sequence[str] = ()
    ) -> list[str]:
        """Append rows, matching columns by name, and return the new file names.

        The files in ``replacing`` are removed from the table in the same commit. They are archived
        under ``_loads/replaced`` so they can be restored.
        """
        if self.has(load_id):
            raise FileExistsError(f"{self.name} already holds the load {load_id}")
        staging_dir = f"staged/{uuid.uuid4().hex}"
        rows = align_to_schema(rows, self.read().schema) if self.exists else rows
        rows.write.parquet(f"{self._journal}/{staging_dir}")
        added_files = files.list_names(self.spark, f"{self._journal}/{staging_dir}")
        record = {
            "staged": staging_dir,
            "added": added_files,
            "replaced": list(replacing),
        }
        files.write_json(self.spark, f"{self._journal}/pending/{load_id}", record)
        self._complete(load_id)
        return added_files

    def _complete(self, load_id: str) -> None:
        """Finish a pending load. An interrupted or concurrent job may already have run any step."""
        pending_path, done_path = (
            f"{self._journal}/{state}/{load_id}" for state in ("pending", "done")
        )
        with contextlib.suppress(FileNotFoundError):
            record = files.read_json(self.spark, pending_path)
            for name in record["added"]:
                self._move(f"{self._journal}/{record['staged']}/{name}", self.location)
            for name in record["replaced"]:
                self._move(
                    f"{self.location}/{name}", f"{self._journal}/replaced/{load_id}"
                )
            self._move(pending_path, posixpath.dirname(done_path))
        if not is_path(self.name):
            self.spark.catalog.refreshTable(self.name)

    def _move(self, source: str, target_dir: str) -> None:
        target = f"{target_dir}/{posixpath.basename(source)}"
        try:
            files.move(self.spark, source, target)
        except OSError as error:
            if not files.exists(self.spark, target):
                raise OSError(f"{source} could not be moved to {target_dir}") from error
