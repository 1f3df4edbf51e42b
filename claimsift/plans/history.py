"""Scheduled jobs on the output table, which must be idempotent and safe to interrupt."""

import uuid
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.cluster.sizing import broadcast_if_small
from claimsift.cluster.workspace import checkpoint
from claimsift.operators.claims import REVISION_KEY, get_unscored_revisions
from claimsift.operators.scoring import DEFAULT_LOOKBACK_DAYS, filter_recent
from claimsift.plans.scoring import Scorer
from claimsift.sources.loads import LoadedTable


class PredictionHistory:
    """Maintenance jobs for the table (catalog name or path) that ``run_scoring`` appends to.

    Do not run maintenance jobs concurrently on the same table.
    """

    def __init__(self, spark: SparkSession, table: str):
        self.table = LoadedTable(spark, table)

    def read(self) -> DataFrame:
        return self.table.read()

    def score_days(
        self,
        claims: DataFrame,
        scorer: Scorer,
        days: Iterable[date],
        lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    ) -> list[date]:
        """Run daily scoring on the claims available as of each day, skipping days already loaded.

        Returns the days that were processed.
        """
        pending = [day for day in days if not self.table.has(f"daily-{day}")]
        for day in pending:
            as_of_df = claims.where(
                F.col("arrived_at") < F.lit(day + timedelta(days=1))
            )
            recent_df = filter_recent(as_of_df, "rec_create_date", day, lookback_days)
            self.table.load(f"daily-{day}", scorer.score(recent_df, day))
        return pending

    def score_missing(
        self, claims: DataFrame, scorer: Scorer, run_date: date
    ) -> DataFrame:
        """Score all unscored revisions, regardless of date, and return the new rows.

        The two tables are compared on key columns only; full rows are fetched afterwards.
        """
        pending_df = claims.dropDuplicates(REVISION_KEY)
        if self.table.exists:
            missing_df = checkpoint(
                get_unscored_revisions(claims.select(*REVISION_KEY), self.read())
            )
            # Spark pushes a broadcast semi join below the deduplication and its shuffle.
            pending_df = pending_df.join(
                broadcast_if_small(missing_df), REVISION_KEY, "left_semi"
            )
        load_id = f"missing-{run_date}-{uuid.uuid4().hex}"
        return self.table.read_files(
            self.table.load(load_id, scorer.score(pending_df, run_date))
        )

    def withdraw_model(self, faulty_uri: str, scorer: Scorer, run_date: date) -> None:
        """Rescore a faulty model's rows, rewriting only the files that contain them."""
        is_faulty = F.col("rec_create_by").eqNullSafe(faulty_uri)
        if affected_files := self.table.files_with(self.read().where(is_faulty)):
            existing_df = self.table.read_files(affected_files)
            rescored_df = scorer.score(existing_df.where(is_faulty), run_date)
            df = existing_df.where(~is_faulty).unionByName(rescored_df)
            self.table.load(
                f"withdrawal-{run_date}-{uuid.uuid4().hex}",
                df,
                replacing=affected_files,
            )
