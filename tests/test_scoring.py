import math
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer, SQLTransformer
from pyspark.sql import functions as F

from claimsift.models.caller import CallerModel
from claimsift.models.spark_ml import SparkMLModel
from claimsift.models.words import WordModel
from claimsift.operators.comparison import evaluate_model, rank_models
from claimsift.operators.scoring import OutputConfig, filter_recent, score_text
from claimsift.operators.softmax import get_top_k_classes
from claimsift.plans.scoring import ScoringSettings, run_scoring, get_session_date
from claimsift.queries.defaults import SERVING_MODEL, RUN_DATE
from claimsift.sources.registry import ModelRegistry, UnknownModelError
from claimsift.sources.tables import append_table, load, read_table, table_path
from tests.helpers import assert_same_rows, records


@pytest.fixture
def word_models(spark, tiny_dir):
    return ModelRegistry(spark, tiny_dir)


def scripted_model():
    """Return a stub model that echoes each text as its label or simulates the failure it names."""

    def predict(text):
        errors = {"value": ValueError, "key": KeyError, "crash": RuntimeError}
        if text in errors:
            raise errors[text](f"scripted {text}")
        return {"label": "1"} if text == "no score" else {"label": text, "score": 0.75}

    return CallerModel(
        lambda: lambda texts: [predict(text) for text in texts], batch_size=4
    )


@pytest.mark.parametrize("kind", ["timestamp_ntz", "timestamp", "date", "string"])
def test_lookback_starts_at_midnight_and_has_no_upper_bound(spark, kind):
    timestamps = [
        "2024-01-20 23:59:59",
        "2024-01-21 00:00:00",
        "2024-02-15 00:00:00",
        "never",
        None,
    ]
    df = spark.createDataFrame(list(enumerate(timestamps)), "n int, at string")
    typed_df = df.withColumn("at", F.col("at").try_cast(kind))
    assert [
        row.n for row in filter_recent(typed_df, "at", date(2024, 1, 28)).collect()
    ] == [1, 2]


def test_rejected_text_falls_back_without_affecting_other_rows(spark):
    texts = ["LABEL_1", "value", "LABEL_2", None, "key", "OTHER", "no score", "", "3"]
    df = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)
    scored_rows = score_text(df, scripted_model(), "text").collect()
    assert [row.label for row in scored_rows] == [1, 99, 2, 99, 99, 99, 99, 99, 3]
    assert all(row.score == (0 if row.label == 99 else 0.75) for row in scored_rows)


def test_unexpected_model_error_fails_job(spark):
    df = spark.createDataFrame([("LABEL_1",), ("crash",)], "text string").coalesce(1)
    with pytest.raises(PythonException, match="scripted crash"):
        score_text(df, scripted_model(), "text").collect()
    with pytest.raises(PythonException, match="0 answers for 2 texts"):
        score_text(df, CallerModel(lambda: lambda texts: []), "text").collect()


def test_output_columns_and_fallback_label_are_configurable(spark, word_models):
    df = spark.createDataFrame([("kept", None)], "label string, text string")
    output_config = OutputConfig(
        label_col="hazard", score_col="certainty", fallback_label=-1
    )
    scored_df = score_text(df, word_models.load(SERVING_MODEL), "text", output_config)
    assert records(scored_df) == [
        {"label": "kept", "text": None, "hazard": -1, "certainty": 0.0}
    ]


@pytest.mark.parametrize("room", [10**6, 0])
def test_scoring_preserves_columns_with_special_or_internal_names(
    spark, word_models, folder, room
):
    model = replace(word_models.load(SERVING_MODEL), max_broadcast_weights=room)
    internal_cols = [
        "_prediction",
        "_logits",
        "_top_logit",
        "_softmax_sum",
        "_digest",
        "_sums",
        "_salt",
    ]
    input_row = {"claim.text": "it caught fire", "opened`.at": RUN_DATE} | dict(
        zip(internal_cols, internal_cols)
    )
    df = spark.createDataFrame([tuple(input_row.values())], list(input_row))
    df.createOrReplaceTempView("oddly_named")
    settings = ScoringSettings(
        "m", "oddly_named", folder, "claim.text", "opened`.at", 0, RUN_DATE
    )
    for _ in range(2):
        run_scoring(spark, settings, model)
    first, second = records(read_table(spark, folder))
    assert first == second and first.items() >= (input_row | {"label": 1}).items()


def test_evaluation_handles_non_contiguous_class_labels(spark):
    weights_df = spark.sql("select 'fire' as word, array(0D, ln(2), ln(5)) as weights")
    model = WordModel(weights_df, [0.0] * 3, max_words=9, classes=[0, 2, 5])
    df = spark.sql("select 'fire' as text, 5L as target_class")
    assert score_text(df, model, "text").first().label == 5
    result = evaluate_model(df, model).select("prediction", "correct", "loss").first()
    assert result == (5, True, pytest.approx(math.log(8 / 5)))
    assert rank_models(df, {"m": model}).first() == (
        "m",
        1,
        1,
        1,
        pytest.approx(result.loss),
        1,
    )
    top_classes_df = get_top_k_classes(
        model.with_logits(df, F.col("text")), 3, model.label_of
    )
    assert [row.label for row in top_classes_df.collect()] == [5, 2, 0]
    unknown_class_row = evaluate_model(
        df.withColumn("target_class", F.lit(1)), model
    ).first()
    assert (
        unknown_class_row.prediction,
        unknown_class_row.correct,
        unknown_class_row.loss,
    ) == (5, False, None)


def test_catalog_output_is_created_then_appended_to(spark, word_models):
    spark.sql(
        """select 'stale' as label, current_timestamp() - make_dt_interval(age) as rec_create_date,
        'it caught fire' as Narrative from values (0), (3), (30) as t(age)"""
    ).write.saveAsTable("complaints")
    settings = ScoringSettings(SERVING_MODEL, "complaints", "complaints_scored")
    for n_rows in (2, 4):
        run_scoring(spark, settings, word_models)
        assert spark.table("complaints_scored").count() == n_rows
    output_df = spark.table("complaints_scored")
    assert output_df.columns == [
        "label",
        "rec_create_date",
        "Narrative",
        "score",
        "rec_create_by",
    ]
    assert {row[:2] for row in output_df.collect()} == {(1, get_session_date(spark))}


def test_scoring_accepts_caller_supplied_model(spark, tiny_dir, folder):
    settings = ScoringSettings(
        "own/1", table_path(tiny_dir, "claims"), folder, run_date=RUN_DATE
    )
    run_scoring(spark, settings, scripted_model())
    assert {row.rec_create_by for row in read_table(spark, folder).collect()} == {
        "own/1"
    }


@pytest.mark.parametrize(
    "change, error",
    [
        ({"model_uri": "models:/hazard/99"}, UnknownModelError),
        ({"model_uri": "models:/../16"}, UnknownModelError),
        ({"input_table": "no_such_table"}, AnalysisException),
        ({"text_col": "missing"}, ValueError),
        ({"date_col": "missing"}, ValueError),
    ],
)
def test_invalid_settings_fail_before_writing(
    spark, word_models, tiny_dir, tmp_path, change, error
):
    settings = ScoringSettings(
        SERVING_MODEL, table_path(tiny_dir, "claims"), f"{tmp_path}/out"
    )
    with pytest.raises(error):
        run_scoring(spark, replace(settings, **change), word_models)
    assert not list(tmp_path.iterdir())


def test_append_to_path_matches_columns_by_name(spark, folder):
    append_table(spark.sql("select 1L as a, 'x' as b"), folder)
    append_table(spark.sql("select 'y' as b, 2 as a"), folder)
    assert sorted(read_table(spark, folder).collect()) == [(1, "x"), (2, "y")]
    with pytest.raises(ValueError, match="columns"):
        append_table(spark.sql("select 3L as a"), folder)


@pytest.mark.parametrize("distinct", [False, True])
def test_non_broadcast_model_matches_broadcast_model(
    spark, word_models, odd_dir, distinct
):
    broadcast_model = replace(word_models.load(SERVING_MODEL), distinct=distinct)
    non_broadcast_model = replace(broadcast_model, max_broadcast_weights=80)
    assert (
        broadcast_model.in_memory is not None and non_broadcast_model.in_memory is None
    )
    claims_df = load(spark, odd_dir, "claims").select("claim_id", "narrative")
    results = (
        records(model.with_logits(claims_df, F.col("narrative")))
        for model in (non_broadcast_model, broadcast_model)
    )
    assert_same_rows(*results)


@pytest.mark.parametrize("logits_as", ["vector", "array"])
def test_spark_ml_model_supports_registration_and_scoring(spark, registry, logits_as):
    stages = [RegexTokenizer(inputCol="text", outputCol="words")]
    if logits_as == "vector":
        stages += [
            HashingTF(inputCol="words", outputCol="features", numFeatures=64),
            NaiveBayes(),
        ]
    else:
        logits_expr = "array(0, int(array_contains(words, 'fire'))) as rawPrediction"
        stages += [SQLTransformer(statement=f"select *, {logits_expr} from __THIS__")]
    labeled_df = spark.createDataFrame(
        [("fine", 0), ("fire", 1)], "text string, label int"
    )
    uri = registry.register(
        "own", SparkMLModel(Pipeline(stages=stages).fit(labeled_df), 2)
    )
    df = spark.sql(
        "select *, 'kept' as words from values ('fine'), ('fire'), (null) as t(note)"
    )
    scored_df = score_text(df, registry.load(uri), "note").select("words", "label")
    assert scored_df.collect() == [("kept", 0), ("kept", 1), ("kept", 99)]
