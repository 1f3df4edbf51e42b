from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from claimsift.cluster import files
from claimsift.cluster.workspace import new_workspace_path, scratch, materialize
from claimsift.queries import registry as queries
from claimsift.queries.defaults import SERVING_MODEL
from claimsift.queries.registry_sql import EVALUATED_EXAMPLES
from claimsift.queries.scoring import build_substring_model
from claimsift.queries.training import train_hazard_model
from claimsift.sources.registry import ModelRegistry, UnknownModelError
from claimsift.sources.tables import load, table_path
from tests.helpers import (
    assert_same_rows,
    default_split_sizes,
    records,
    run_sql,
    read_records,
)


@pytest.fixture
def copy(spark, tiny_dir, folder):
    return ModelRegistry(spark, tiny_dir).copy_tables_to(folder)


@pytest.mark.parametrize(
    "changes", [{}, {"distinct": True, "classes": list(range(10, 18))}]
)
def test_registered_model_gets_next_version_and_round_trips(
    spark, copy, tiny_dir, changes
):
    model = replace(copy.load(SERVING_MODEL), max_words=9, **changes)
    uri = copy.register("hazard", model)
    assert uri == "models:/hazard/18"
    texts_df = load(spark, tiny_dir, "labeled_texts")
    scored_dfs = (
        m.with_prediction(texts_df, F.col("text"), "p") for m in (model, copy.load(uri))
    )
    assert_same_rows(*map(records, scored_dfs))
    existing_weights_df = load(spark, copy.root, "model_weights").where(
        F.col("model_uri") != uri
    )
    assert_same_rows(
        records(existing_weights_df), read_records(tiny_dir, "model_weights")
    )


def test_registration_is_idempotent_per_run_and_failed_versions_are_not_loadable(copy):
    model = copy.load(SERVING_MODEL)
    failing_df = model.weights.withColumn(
        "word", F.raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        copy.register("hazard", replace(model, weights=failing_df), run_id="a")
    with pytest.raises(UnknownModelError):
        copy.load("models:/hazard/18")
    uris = [copy.register("hazard", model, run_id) for run_id in ("a", "a", "b")]
    assert uris == ["models:/hazard/19", "models:/hazard/19", "models:/hazard/20"]


def test_concurrent_registrations_get_unique_versions(copy):
    models = [replace(copy.load(SERVING_MODEL), max_words=n) for n in (1, 2, 3, 4)]
    with ThreadPoolExecutor(4) as pool:
        uris = list(pool.map(lambda model: copy.register("hazard", model), models))
    assert sorted(uris) == [f"models:/hazard/{n}" for n in range(18, 22)]
    assert [copy.load(uri).max_words for uri in uris] == [1, 2, 3, 4]
    assert {copy.load(uri).weights.count() for uri in uris} == {
        models[0].weights.count()
    }


def test_unsupported_model_type_does_not_consume_version(copy):
    with pytest.raises(TypeError, match="kinds of model"):
        copy.register("hazard", object())
    assert (
        copy.register("hazard", build_substring_model("fire", "LABEL_1"))
        == "models:/hazard/18"
    )


def test_ranking_includes_all_model_types(spark, copy, tiny_dir):
    trained_uri = train_hazard_model(spark, tiny_dir, copy, num_epochs=2).model_uri
    custom_uri = copy.register("hazard", build_substring_model("fire", "LABEL_1"))
    load(spark, tiny_dir, "labeled_texts").write.parquet(
        table_path(copy.root, "labeled_texts")
    )
    rows = queries.rank_registered_models(spark, copy.root).collect()
    ranked = {row.model_uri: row for row in rows}
    assert sorted(ranked) == copy.versions("hazard")
    assert sorted(ranked) == [f"models:/hazard/{n}" for n in range(14, 20)]
    assert ranked[trained_uri].accuracy > 0.5 and ranked[trained_uri].mean_loss > 0
    assert (ranked[custom_uri].place, ranked[custom_uri].mean_loss) == (6, None)


def test_serving_alias_resolves_to_last_promoted_version(copy):
    with pytest.raises(UnknownModelError):
        copy.load("models:/hazard/serving")
    for uri in ("models:/hazard/17", "models:/hazard/14"):
        copy.put_in_service(uri)
        assert copy.resolve("models:/hazard/serving") == uri
    with pytest.raises(UnknownModelError):
        copy.put_in_service("models:/hazard/99")
    assert (
        copy.load("models:/hazard/serving").bias == copy.load("models:/hazard/14").bias
    )


def test_held_out_evaluation_matches_full_evaluation(spark, tables):
    all_examples = {
        row["example_id"]: row for row in run_sql(tables, EVALUATED_EXAMPLES)
    }
    held_out = records(queries.evaluate_split(spark, tables))
    assert (
        len(held_out)
        == len(all_examples) - default_split_sizes(len(all_examples))["train"]
    )
    for row in held_out:
        expected = all_examples[row["example_id"]]
        assert row["prediction"] == expected["prediction"]
        assert row["loss"] == pytest.approx(expected["loss"], abs=1e-6)


def test_scratch_deletes_only_tables_created_in_its_scope(spark):
    before_df = materialize(spark.range(1), "before")
    with scratch(spark):
        scratch_files = materialize(spark.range(2), "within").inputFiles()
    assert not any(files.exists(spark, path) for path in scratch_files)
    assert (before_df.count(), materialize(spark.range(3), "after").count()) == (1, 3)


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        context.setCheckpointDir = lambda path: None
        return SimpleNamespace(sparkContext=context, conf=conf)

    session = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_workspace_path(session, "run").startswith("hdfs:///shared/run-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_workspace_path(make_cluster_session({}), "run")
