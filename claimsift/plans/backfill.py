"""Backfill the full claim history with one model, committing monthly partitions as they finish."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.cluster import files
from claimsift.cluster.workspace import make_unique_path
from claimsift.plans.scoring import Scorer
from claimsift.sources.versioned import VersionedTable

MONTH_COL = "opened_month"
UNKNOWN_MONTH = "unknown"
DEFAULT_ROWS_PER_COMMIT = 10_000_000


def _opened_month() -> Column:
    month = F.date_format(F.col("rec_create_date").cast("date"), "yyyy-MM")
    return F.coalesce(month, F.lit(UNKNOWN_MONTH))


def _within(months: Sequence[str]) -> Column:
    """Build a range filter spanning ``months`` on the raw date column, for predicate pushdown."""
    opened_date = F.col("rec_create_date")
    condition = opened_date.isNull() & F.lit(UNKNOWN_MONTH in months)
    if known := sorted(set(months) - {UNKNOWN_MONTH}):
        first, last = (
            F.to_date(F.lit(f"{month}-01")) for month in (known[0], known[-1])
        )
        condition |= (opened_date >= first) & (opened_date < F.add_months(last, 1))
    return condition


def _plan_commit_batches(
    row_counts: Mapping[str, int], rows_per_commit: int
) -> Iterator[list[str]]:
    """Batch small months (e.g. from outlier dates) together; large months get their own commit."""
    months, n_rows = [], 0
    for month, row_count in row_counts.items():
        if months and n_rows + row_count > rows_per_commit:
            yield months
            months, n_rows = [], 0
        months = [*months, month]
        n_rows = n_rows + row_count
    if months:
        yield months


class Backfill:
    """A table with one scored row per revision, partitioned by the month the claim was opened."""

    def __init__(self, spark: SparkSession, root: str, scorer: Scorer, run_date: date):
        self.table = VersionedTable(spark, root, MONTH_COL)
        self.scorer = scorer
        self.run_date = run_date

    def run(
        self,
        claims: DataFrame,
        max_months: int | None = None,
        rows_per_commit: int = DEFAULT_ROWS_PER_COMMIT,
    ) -> list[str]:
        """Score up to ``max_months`` pending months, oldest first, and return the months scored.

        The first run stages the claims partitioned by month, so each month is then read only once
        regardless of the source layout. A restart resumes from the staged copy.
        """
        if (initial_model_uri := self._begun_by) != self.scorer.model_uri:
            raise ValueError(
                f"the finished months in {self.table.root} are those of {initial_model_uri}"
            )
        staged_df = self._filed_by_month(claims)
        row_counts = sorted(staged_df.groupBy(MONTH_COL).count().collect())
        pending = [
            (month, n) for month, n in row_counts if month not in self.table.partitions
        ]
        selected = dict(pending[:max_months])
        for months in _plan_commit_batches(selected, rows_per_commit):
            self._score(staged_df, months)
        if not self.table.exists:
            self._score(staged_df, [])
        return list(selected)

    def score_months(self, claims: DataFrame, months: Sequence[str]) -> None:
        """Score the given months, even if already committed, and overwrite only their partitions."""
        self._score(
            claims.where(_within(months)).withColumn(MONTH_COL, _opened_month()), months
        )

    def _filed_by_month(self, claims: DataFrame) -> DataFrame:
        spark = claims.sparkSession
        staging_path = f"{self.table.root}/by_month"
        with_month_df = claims.withColumn(MONTH_COL, _opened_month())
        if not files.exists(spark, staging_path):
            temp_path = make_unique_path(self.table.root, "draft")
            with_month_df.write.partitionBy(MONTH_COL).parquet(temp_path)
            files.move(spark, temp_path, staging_path)
        return spark.read.schema(with_month_df.schema).parquet(staging_path)

    def _score(self, with_month_df: DataFrame, months: Sequence[str]) -> None:
        revisions_df = with_month_df.where(F.col(MONTH_COL).isin(*months)).distinct()
        scored_df = self.scorer.score(revisions_df, self.run_date)
        self.table.replace_partitions(
            scored_df, covering=months, begun_by=self._begun_by
        )

    @property
    def _begun_by(self) -> str:
        return self.table.properties.get("begun_by", self.scorer.model_uri)
