"""The model registry: versioned URIs such as ``models:/hazard/16``, kept in a folder.

Plain word models are rows of the tables ``model_versions`` and ``model_weights``, where SQL can
read them, and encoders are rows of ``encoder_versions`` and ``encoder_weights``. All other models
are files under ``<name>/<version>/``. A version becomes visible with its last write, and is never
changed afterwards.
"""

import itertools
import re
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from claimsift.cluster import files
from claimsift.functions.tokens import TokenEncoder, default_vocabulary
from claimsift.functions.words import WordEncoder
from claimsift.models.caller import CallerModel
from claimsift.models.encoder import EncoderModel, EncoderNetwork, collect_tensors
from claimsift.models.sequence import SequenceModel
from claimsift.models.spark_ml import SparkMLModel
from claimsift.models.words import WordModel
from claimsift.operators.model_api import TextModel
from claimsift.sources import tables
from claimsift.sources.loads import LoadedTable

URI_SCHEME = "models:/"
SERVING_ALIAS = "serving"

_URI_PATTERN = re.compile(rf"{URI_SCHEME}([\w-][\w.-]*)/([0-9]+|{SERVING_ALIAS})")
_LOADERS = {
    "CallerModel": CallerModel.restore,
    "SequenceModel": SequenceModel.load,
    "SparkMLModel": SparkMLModel.load,
    "WordModel": WordModel.load,
}
_VERSIONS = "model_versions"
_WEIGHTS = "model_weights"
_ENCODERS = "encoder_versions"
_TENSORS = "encoder_weights"


class UnknownModelError(LookupError):
    """Raised when a URI is malformed or does not refer to a registered version."""


def model_uri(name: str, version: int | str) -> str:
    return f"{URI_SCHEME}{name}/{version}"


def parse_uri(uri: str) -> tuple[str, str]:
    """Parse a model URI into its name and version."""
    if not (match := _URI_PATTERN.fullmatch(uri)):
        raise UnknownModelError(f"{uri!r} is not of the form models:/<name>/<version>")
    return match[1], match[2]


class ModelRegistry:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def load(self, uri: str) -> TextModel:
        """Load a model by URI. ``models:/<name>/serving`` resolves to the serving version."""
        uri = self.resolve(uri)
        model_dir = self._folder(uri)
        if files.exists(self.spark, f"{model_dir}/model.json"):
            metadata = files.read_json(self.spark, f"{model_dir}/model.json")
            return _LOADERS[metadata.pop("kind")](self.spark, model_dir, metadata)
        if model := self.word_models(uri).get(uri):
            return model
        for version in self._listed(_ENCODERS, uri):
            return self._encoder(version)
        raise UnknownModelError(f"{uri} is not registered in {self.root}")

    def versions(self, name: str) -> list[str]:
        """Return the URIs of all versions of ``name``, regardless of model type, oldest first."""
        file_backed_uris = [
            uri for uri in self._reserved(name) if "model.json" in self._stored(uri)
        ]
        return sorted(
            {*file_backed_uris, *self._in_tables(name)},
            key=lambda uri: int(parse_uri(uri)[1]),
        )

    def word_models(self, uri: str | None = None) -> dict[str, WordModel]:
        """Return the table-backed word models keyed by URI, optionally filtered to ``uri``."""
        return {
            row.model_uri: WordModel(
                self._rows(_WEIGHTS, row.model_uri), row.bias, row.max_words
            )
            for row in self._listed(_VERSIONS, uri)
        }

    def register(
        self, name: str, model: TextModel, run_id: str | None = None, **lineage
    ) -> str:
        """Register a model as the next available version of ``name`` and return its URI.

        If ``run_id`` has already registered a model, return the existing URI so retries are safe.
        Extra keyword arguments are stored as lineage metadata, available through ``origin``.
        """
        if type(model).__name__ not in _LOADERS:
            raise TypeError(
                f"only these kinds of model can be registered: {list(_LOADERS)}"
            )
        if run_id and (existing_uri := self._registered_by(name, run_id)):
            return existing_uri
        if isinstance(model, SequenceModel) and isinstance(model.reader, WordEncoder):
            model = WordModel.from_memory(self.spark, model)
        uri = self._reserve(name, {"run_id": run_id, **lineage})
        if (
            isinstance(model, WordModel)
            and not model.distinct
            and model.classes is None
        ):
            self._append_rows(uri, model)
        else:
            model_dir = self._folder(uri)
            metadata = model.save(self.spark, model_dir) | {
                "kind": type(model).__name__
            }
            files.write_json(self.spark, f"{model_dir}/model.json", metadata)
        return uri

    def origin(self, uri: str) -> dict:
        """Return the lineage metadata recorded when the version was registered."""
        return files.read_json(
            self.spark, f"{self._folder(self.resolve(uri))}/origin.json"
        )

    def copy_tables_to(self, root: str) -> "ModelRegistry":
        """Copy the word model tables to ``root`` and return the new registry."""
        for table in (_WEIGHTS, _VERSIONS):
            self._table(table).write.parquet(tables.table_path(root, table))
        return ModelRegistry(self.spark, root)

    def put_in_service(
        self, uri: str, decision_id: str | None = None, **evidence
    ) -> None:
        """Promote a version to serving and record the evidence. The model must be loadable.

        Promotion is idempotent per ``decision_id``, so a retry cannot undo a later promotion.
        """
        uri = self.resolve(uri)
        self.load(uri)
        serving_dir = f"{self.root}/{parse_uri(uri)[0]}/{SERVING_ALIAS}"
        record = {"model_uri": uri, "decision_id": decision_id, **evidence}
        for sequence_number in itertools.count(1):
            path = f"{serving_dir}/{sequence_number:06d}.json"
            if self._create(path, record):
                return
            if (
                decision_id
                and files.read_json(self.spark, path).get("decision_id") == decision_id
            ):
                return

    def service_record(self, name: str) -> dict:
        """Return the latest promotion record written by ``put_in_service``."""
        serving_dir = f"{self.root}/{name}/{SERVING_ALIAS}"
        if not (record_files := files.list_names(self.spark, serving_dir)):
            raise UnknownModelError(f"no version of {name} has been put in service")
        return files.read_json(self.spark, f"{serving_dir}/{record_files[-1]}")

    def resolve(self, uri: str) -> str:
        """Resolve the serving alias to a versioned URI. Versioned URIs are returned unchanged."""
        name, version = parse_uri(uri)
        return (
            self.service_record(name)["model_uri"] if version == SERVING_ALIAS else uri
        )

    def _table(self, name: str) -> DataFrame:
        return tables.load(self.spark, self.root, name)

    def _rows(self, table: str, uri: str) -> DataFrame:
        return self._table(table).where(F.col("model_uri") == uri)

    def _listed(self, table: str, uri: str | None = None) -> list[Row]:
        """Collect the rows of either version table, optionally filtered to ``uri``."""
        if not tables.table_exists(self.spark, tables.table_path(self.root, table)):
            return []
        return (self._rows(table, uri) if uri else self._table(table)).collect()

    def _in_tables(self, name: str) -> list[str]:
        uris = (
            row.model_uri
            for table in (_VERSIONS, _ENCODERS)
            for row in self._listed(table)
        )
        return [uri for uri in uris if uri.removeprefix(model_uri(name, "")).isdigit()]

    def _encoder(self, version: Row) -> EncoderModel:
        if not version.num_classes:
            raise ValueError(f"{version.model_uri} has no classification head")
        network_args = (
            version.num_layers,
            version.num_heads,
            version.num_classes,
            version.norm_eps,
        )
        return EncoderModel(
            TokenEncoder(default_vocabulary(), version.max_length),
            EncoderNetwork(*network_args),
            collect_tensors(self._rows(_TENSORS, version.model_uri)),
        )

    def _create(self, path: str, record: dict) -> bool:
        """Write a record if absent. Return False if another writer created the path first."""
        if files.exists(self.spark, path):
            return False
        try:
            files.write_json(self.spark, path, record)
        except FileExistsError:
            return False
        return True

    def _stored(self, uri: str) -> list[str]:
        return files.list_names(self.spark, self._folder(uri))

    def _folder(self, uri: str) -> str:
        return "/".join((self.root, *parse_uri(uri)))

    def _reserved(self, name: str) -> list[str]:
        entries = files.list_names(self.spark, f"{self.root}/{name}")
        return [model_uri(name, entry) for entry in entries if entry.isdigit()]

    def _reserve(self, name: str, lineage: dict) -> str:
        """Reserve the next version number, never reusing one from an incomplete registration."""
        used_versions = [
            int(parse_uri(uri)[1])
            for uri in (*self._reserved(name), *self._in_tables(name))
        ]
        uris = (
            model_uri(name, n)
            for n in itertools.count(max(used_versions, default=0) + 1)
        )
        return next(
            uri
            for uri in uris
            if self._create(f"{self._folder(uri)}/origin.json", lineage)
        )

    def _registered_by(self, name: str, run_id: str) -> str | None:
        for uri in self._reserved(name):
            file_names = self._stored(uri)
            matches_run = (
                "origin.json" in file_names and self.origin(uri)["run_id"] == run_id
            )
            if matches_run and ("model.json" in file_names or self.word_models(uri)):
                return uri
        return None

    def _append_rows(self, uri: str, model: WordModel) -> None:
        uri_col = F.lit(uri).alias("model_uri")
        now = datetime.now(UTC).replace(tzinfo=None)
        version = self.spark.range(1, numPartitions=1).select(
            uri_col,
            F.lit(now.isoformat()).cast("timestamp_ntz").alias("registered_at"),
            F.lit(model.max_words).alias("max_words"),
            F.lit([float(value) for value in model.bias]).alias("bias"),
        )
        weights = model.weights.select(uri_col, "word", "weights")
        for table, rows in ((_WEIGHTS, weights), (_VERSIONS, version)):
            target_table = LoadedTable(self.spark, tables.table_path(self.root, table))
            target_table.load("version-{}-{}".format(*parse_uri(uri)), rows)
