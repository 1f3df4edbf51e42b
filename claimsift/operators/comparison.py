"""Model evaluation and comparison. These functions never modify a model."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsift.functions import logits as L
from claimsift.functions.predictions import FALLBACK_LABEL
from claimsift.operators.claims import REVISION_KEY, get_latest_revisions
from claimsift.operators.metrics import (
    per_class_metrics,
    confusion_counts,
    fraction_of_group,
)
from claimsift.operators.model_api import LogitModel, TextModel
from claimsift.operators.scoring import score_text
from claimsift.operators.softmax import evaluate_logits
from claimsift.operators.splitting import DEFAULT_SEED, sample_keys


def evaluate_model(df: DataFrame, model: LogitModel) -> DataFrame:
    """Add ``logits``, ``prediction``, ``score``, ``loss`` and ``correct`` to each labeled row.

    The loss is null if the target class is unknown to the model.
    """
    target = model.position_of(F.col("target_class"))
    evaluated_df = evaluate_logits(model.with_logits(df, F.col("text")), target)
    return evaluated_df.withColumn("prediction", model.label_of(F.col("prediction")))


def with_predicted_classes(df: DataFrame, **models: TextModel) -> DataFrame:
    """Add a predicted class column for each model, named after its keyword argument."""
    for name, model in models.items():
        df = model.with_prediction(df, F.col("text"), name)
    return df.withColumns({name: F.col(name)["label"] for name in models})


def _prediction_and_loss(
    model: TextModel, output: Column, max_logit: Column
) -> tuple[Column, Column]:
    """Return the predicted class and loss from a model's logits or prediction struct."""
    if not isinstance(model, LogitModel):
        return F.coalesce(output["label"], F.lit(FALLBACK_LABEL)), F.lit(None).cast(
            "double"
        )
    target = model.position_of(F.col("target_class"))
    loss = L.cross_entropy(
        output, target, max_logit, L.softmax_denominator(output, max_logit)
    )
    return model.label_of(L.argmax_class(output)), F.coalesce(loss, F.lit(float("inf")))


def rank_models(df: DataFrame, models: Mapping[str, TextModel]) -> DataFrame:
    """Compute each model's accuracy, macro F1, mean loss and rank (``place``) in a single scan.

    The loss is null for a model without logits, and infinite for one that lacks a target class.
    """
    df = df.select("text", "target_class")
    max_logits = {}
    model_results = []
    for i, (uri, model) in enumerate(models.items()):
        if isinstance(model, LogitModel):
            df = model.with_logits(df, F.col("text"), f"output_{i}")
            max_logits[f"top_{i}"] = L.max_logit(F.col(f"output_{i}"))
        else:
            df = model.with_prediction(df, F.col("text"), f"output_{i}")
        label, loss = _prediction_and_loss(
            model, F.col(f"output_{i}"), F.col(f"top_{i}")
        )
        model_results.append(
            F.struct(
                F.lit(uri).alias("model_uri"),
                label.alias("prediction"),
                loss.alias("loss"),
            )
        )
    eval_df = df.withColumns(max_logits).select(
        "target_class", F.inline(F.array(*model_results))
    )
    model = Window.partitionBy("model_uri")
    confusion_df = confusion_counts(
        eval_df, ["model_uri"], loss_sum=F.sum("loss")
    ).withColumn(
        "mean_loss", F.sum("loss_sum").over(model) / F.sum("n_rows").over(model)
    )
    # An unpartitioned window is safe here: there is only one row per model.
    rank_window = Window.orderBy(F.desc("accuracy"), "model_uri")
    return (
        per_class_metrics(confusion_df, ["model_uri", "mean_loss"])
        .groupBy("model_uri")
        .agg(
            F.sum("support").alias("n_rows"),
            (F.sum("hits") / F.sum("support")).alias("accuracy"),
            F.avg("f1_score").alias("macro_f1"),
            F.first("mean_loss").alias("mean_loss"),
        )
        .withColumn("place", F.row_number().over(rank_window))
    )


def compute_label_transitions(
    claims_df: DataFrame, old: TextModel, new: TextModel
) -> DataFrame:
    """Compute the distribution of the new model's labels for each of the old model's labels.

    Only each claim's latest revision counts. It is selected after scoring to avoid shuffling text.
    """
    text = F.col("narrative")
    scored_df = new.with_prediction(
        old.with_prediction(claims_df, text, "old"), text, "new"
    )
    return (
        get_latest_revisions(scored_df, "old", "new")
        .where("old.label is not null and new.label is not null")
        .groupBy(
            F.col("old.label").alias("old_label"), F.col("new.label").alias("new_label")
        )
        .agg(
            F.count("*").alias("n_claims"),
            F.avg("old.score").alias("mean_old_score"),
            F.avg("new.score").alias("mean_new_score"),
        )
        .select(
            "old_label",
            "new_label",
            "n_claims",
            fraction_of_group("n_claims", ["old_label"]).alias("share_of_old"),
            "mean_old_score",
            "mean_new_score",
        )
    )


def estimate_label_distribution(
    claims_df: DataFrame, model: LogitModel, sample_size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate each label's share by scoring only a uniform sample of the revisions."""
    n_total, sample_df = sample_keys(claims_df, REVISION_KEY, sample_size, seed)
    scored_df = (
        score_text(sample_df, model, "narrative")
        .select(*REVISION_KEY, "label")
        .distinct()
    )
    labels = [model.label_of(F.lit(i)) for i in range(model.num_classes)] + [
        F.lit(FALLBACK_LABEL)
    ]
    shares = [
        F.struct(
            label.alias("label"),
            F.lit(n_total).cast("long").alias("n_total"),
            F.count("*").alias("n_sampled"),
            F.avg((F.col("label") == label).cast("double")).alias("share"),
        )
        for label in labels
    ]
    return scored_df.agg(F.array(*shares).alias("shares")).select(F.inline("shares"))
