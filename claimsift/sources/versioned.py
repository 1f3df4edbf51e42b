"""A Parquet table with atomic partition overwrites.

Overwriting Parquet in place loses rows if the job fails midway, and the job cannot read the table
it is writing. Instead, each write is an ordinary Spark job into a new directory, committed by a
small manifest that maps every partition to its current directory. Readers use the latest manifest,
so they never see an incomplete write. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimsift.cluster import files
from claimsift.sources.tables import align_to_schema


class VersionedTable:
    """A snapshot of the table at the time it was opened, plus this instance's own writes."""

    def __init__(self, spark: SparkSession, root: str, partition_col: str):
        self.spark = spark
        self.root = root
        self.partition_col = partition_col
        manifest_names = files.list_names(spark, f"{root}/manifests")
        self.version = (
            int(manifest_names[-1].removesuffix(".json")) if manifest_names else 0
        )
        self._manifest = {"folders": {}, "properties": {}}
        if manifest_names:
            self._manifest = files.read_json(spark, self._manifest_path(self.version))

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def partitions(self) -> set[str]:
        return set(self._manifest["folders"])

    @property
    def properties(self) -> dict:
        return self._manifest["properties"]

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given partitions."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been written to {self.root}")
        schema = self._schema
        selected = self.partitions if partitions is None else set(map(str, partitions))
        paths = [
            f"{self.root}/data/{folder}"
            for value, folder in self._manifest["folders"].items()
            if folder and value in selected
        ]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.root}/data")
        return reader.parquet(*paths).to(schema)

    def replace_partitions(
        self,
        rows: DataFrame,
        covering: Iterable[str] = (),
        dropping: Iterable = (),
        **properties,
    ) -> None:
        """Overwrite the partitions present in ``rows``, leaving the others unchanged.

        Partitions in ``covering`` are overwritten even if they have no new rows, and those in
        ``dropping`` are removed. ``properties`` are stored as table metadata. The first write
        defines the schema, and later writes are aligned to it by column name.
        """
        if self.exists:
            rows = align_to_schema(rows, self._schema)
        write_dir = f"write_id={uuid.uuid4()}"
        rows.write.partitionBy(self.partition_col).parquet(
            f"{self.root}/data/{write_dir}"
        )
        written = {
            unquote(name.partition("=")[2]): f"{write_dir}/{name}"
            for name in files.list_names(self.spark, f"{self.root}/data/{write_dir}")
        }
        dropped = set(map(str, dropping))
        retained = {
            key: path
            for key, path in self._manifest["folders"].items()
            if key not in dropped
        }
        manifest = {
            "schema": rows.schema.jsonValue(),
            "folders": retained | dict.fromkeys(covering) | written,
            "properties": self.properties | properties,
        }
        files.write_json(self.spark, self._manifest_path(self.version + 1), manifest)
        self.version, self._manifest = self.version + 1, manifest

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted write directories for a retention job to delete.

        An in-progress write counts as uncommitted, so only call this when no write is running.
        """
        referenced = {
            folder.split("/")[0]
            for folder in self._manifest["folders"].values()
            if folder
        }
        write_dirs = files.list_names(self.spark, f"{self.root}/data")
        return [
            f"{self.root}/data/{name}" for name in write_dirs if name not in referenced
        ]

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self._manifest["schema"]).toNullable()

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/manifests/{version:010d}.json"
