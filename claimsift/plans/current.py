"""A table with one current prediction per claim."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from claimsift.operators.claims import get_latest_predictions, get_latest_revisions
from claimsift.plans.scoring import Scorer
from claimsift.sources.keyed import UpsertTable


class CurrentPredictions(UpsertTable):
    """The latest prediction per claim. Text is omitted so that upserts move far less data."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, ["claim_id"], "revision")

    def merge_scored(self, scored_df: DataFrame) -> None:
        """Upsert the latest row for each claim from an append-only output table."""
        self.merge(get_latest_predictions(scored_df, "arrived_at", "label", "score"))

    def merge_claims(
        self, claims: DataFrame, scorer: Scorer, run_date: date | Column
    ) -> None:
        """Score the highest revision of each claim in ``claims`` and upsert the results."""
        latest_df = get_latest_revisions(claims, "arrived_at", scorer.text_col)
        self.merge(scorer.score(latest_df, run_date).drop(scorer.text_col))
