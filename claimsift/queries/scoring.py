"""Queries that score claims: the lookback job, its individual steps, and external models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.cluster.workspace import new_workspace_path
from claimsift.functions import predictions
from claimsift.models.caller import CallerModel
from claimsift.operators import replies, scoring
from claimsift.operators.claims import REVISION_KEY, deduplicate_revisions
from claimsift.operators.softmax import get_top_k_classes
from claimsift.plans.scoring import ScoringSettings, run_scoring
from claimsift.queries.defaults import (
    ENCODER_MODEL,
    SERVING_MODEL,
    PREDICTION_COLUMNS,
    RUN_DATE,
    load_scorer,
)
from claimsift.sources.registry import ModelRegistry
from claimsift.sources.tables import append_table, load, read_table, table_path

# Keywords that the baseline classifier maps to classes 1 to 4, in order.
HAZARD_KEYWORDS = ("fire", "shock", "leak", "heat")


def score_recent_with_model(
    spark: SparkSession, data_dir: str, registry: ModelRegistry, model_uri: str
) -> DataFrame:
    """Score the last seven days of claims with a registered model, into a new output table."""
    claims_path = table_path(data_dir, "claims")
    output_path = new_workspace_path(spark, "recent")
    run_scoring(
        spark,
        ScoringSettings(model_uri, claims_path, output_path, run_date=RUN_DATE),
        registry,
    )
    return read_table(spark, output_path)


def score_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job, scoring the last seven days of claims with the serving model."""
    return score_recent_with_model(
        spark, data_dir, ModelRegistry(spark, data_dir), SERVING_MODEL
    )


def score_with_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job with a registered transformer encoder instead of the word model."""
    return score_recent_with_model(
        spark, data_dir, ModelRegistry(spark, data_dir), ENCODER_MODEL
    )


def score_from_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append three scoring runs with different models, columns and lookbacks to one table.

    The last run reads a non-text column, so all its rows get the fallback prediction.
    """
    claims_path = table_path(data_dir, "claims")
    output_path = new_workspace_path(spark, "runs")
    make_settings = partial(
        ScoringSettings,
        input_table=claims_path,
        output_table=output_path,
        run_date=RUN_DATE,
    )
    note_columns = {"text_col": "technician_note", "date_col": "failure_date"}
    for settings in (
        make_settings("models:/hazard/15", **note_columns, lookback_days=30),
        make_settings("models:/hazard/17", date_col="arrived_at"),
        make_settings("models:/hazard/14", text_col="amount", lookback_days=0),
    ):
        run_scoring(spark, settings, ModelRegistry(spark, data_dir))
    return read_table(spark, output_path).select(*PREDICTION_COLUMNS)


def classify_by_keywords(texts: list[str]) -> list[dict]:
    """Classify each text by its most frequent hazard keyword, as a ``CallerModel`` baseline."""
    results = []
    for text in texts:
        if "\N{REPLACEMENT CHARACTER}" in text:
            raise ValueError("the text was not decoded properly")
        counts = [text.count(keyword) for keyword in HAZARD_KEYWORDS]
        max_count = max(counts)
        class_name = (
            f"LABEL_{counts.index(max_count) + 1 if max_count else 0}"
            if text
            else "NONE"
        )
        results.append(
            {"label": class_name, "score": (max_count + 1) / (sum(counts) + 2)}
        )
    return results


def score_with_caller_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all claims with a custom Python model. A rejected text affects only its own row."""
    model = CallerModel(load=lambda: classify_by_keywords)
    scored = scoring.score_text(load(spark, data_dir, "claims"), model, "narrative")
    return scored.select(*REVISION_KEY, "label", "score")


def build_substring_model(substring: str, class_name: str) -> CallerModel:
    """Build a single-hazard baseline whose score increases with the number of substring matches."""

    def predict(text: str) -> dict:
        if not text:
            raise ValueError("the text is empty")
        n_matches = text.count(substring)
        return {
            "label": class_name if n_matches else "LABEL_0",
            "score": (n_matches + 1) / (n_matches + 2),
        }

    return CallerModel(load=lambda: lambda texts: [predict(text) for text in texts])


def register_caller_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register two custom models in a copy of the registry, and score with each by its URI."""
    registry = ModelRegistry(spark, data_dir).copy_tables_to(
        new_workspace_path(spark, "registry")
    )
    models = build_substring_model("fire", "LABEL_1"), build_substring_model(
        "leak", "LABEL_3"
    )
    claims_path = table_path(data_dir, "claims")
    output_path = new_workspace_path(spark, "runs")
    for uri in [registry.register("hazard", model) for model in models]:
        run_scoring(
            spark,
            ScoringSettings(uri, claims_path, output_path, run_date=RUN_DATE),
            registry,
        )
    return read_table(spark, output_path).select(*PREDICTION_COLUMNS)


def score_top_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three classes per revision, to surface near ties and secondary hazards."""
    claims = load(spark, data_dir, "claims").where("narrative is not null")
    model = load_scorer(spark, data_dir).model
    scored = model.with_logits(claims, F.col("narrative"))
    return get_top_k_classes(deduplicate_revisions(scored, "logits"), 3, model.label_of)


def decode_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode hosted model replies into labels and scores; malformed replies get the fallback."""
    return replies.decode_replies(load(spark, data_dir, "model_replies"))


def attach_replies_to_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every claim row to its latest hosted model reply and append to an output table."""
    output_path = new_workspace_path(spark, "replies")
    claims, model_replies = (
        load(spark, data_dir, name) for name in ("claims", "model_replies")
    )
    append_table(replies.attach_replies(claims, model_replies, RUN_DATE), output_path)
    columns = [
        *REVISION_KEY,
        "product_code",
        "label",
        "score",
        "rec_create_date",
        "rec_create_by",
    ]
    return read_table(spark, output_path).select(*columns)


def load_scoring_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scoring input table as the job does: by name, without enforcing a schema."""
    return read_table(spark, table_path(data_dir, "claims"))


def filter_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims within the default lookback window."""
    return scoring.filter_recent(
        load(spark, data_dir, "claims"), "rec_create_date", RUN_DATE
    )


def score_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving model's label and score for every claim row, without writing them."""
    model = load_scorer(spark, data_dir).model
    scored = scoring.score_text(load(spark, data_dir, "claims"), model, "narrative")
    return scored.select(*REVISION_KEY, "label", "score")


def decode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and decoded label for each class name in the hosted model replies."""
    return (
        load(spark, data_dir, "model_replies")
        .groupBy(F.col("prediction.label").alias("class_name"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn("label", predictions.decode_label(F.col("class_name")))
    )


def guard_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reply row's unrounded prediction, or the fallback if it is incomplete."""
    decoded = replies.with_decoded_prediction(load(spark, data_dir, "model_replies"))
    prediction_col = predictions.prediction_or_fallback(F.col("prediction")).alias(
        "prediction"
    )
    return decoded.select("reply_id", prediction_col).select("reply_id", "prediction.*")


def attach_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the replies table's prediction struct into a label and a rounded score."""
    decoded = replies.with_decoded_prediction(load(spark, data_dir, "model_replies"))
    return scoring.attach_prediction(decoded, "prediction")


def stamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add audit columns to the claims; the run date overwrites the claim creation timestamp."""
    return scoring.add_audit_columns(
        load(spark, data_dir, "claims"), RUN_DATE, SERVING_MODEL
    )


def append_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a new run to a copy of the output table, keeping earlier rows for the same claims."""
    output_path = new_workspace_path(spark, "appended")
    append_table(load(spark, data_dir, "scored_claims"), output_path)
    new_predictions = load_scorer(spark, data_dir).score(
        filter_recent(spark, data_dir), RUN_DATE
    )
    append_table(new_predictions, output_path)
    return read_table(spark, output_path).select(*PREDICTION_COLUMNS)
