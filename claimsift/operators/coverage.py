"""Coverage of lookback-based scoring: missed revisions and duplicate writes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsift.cluster.sizing import broadcast_if_small
from claimsift.cluster.workspace import checkpoint
from claimsift.operators.claims import REVISION_KEY, get_unscored_revisions
from claimsift.operators.scoring import DEFAULT_LOOKBACK_DAYS


def _next_run_by_day(scored_df: DataFrame, first_day: Column) -> DataFrame:
    """Map each ``day`` from ``first_day`` through the last run to the first run on or after it.

    The unpartitioned window is safe because there is only one row per run date.
    """
    runs_df = scored_df.select(F.col("rec_create_date").alias("next_run")).distinct()
    day_after_prev_run = F.date_add(
        F.lag("next_run").over(Window.orderBy("next_run")), 1
    )
    start_date = F.coalesce(day_after_prev_run, F.least("first_day", "next_run"))
    return (
        runs_df.withColumn("first_day", first_day)
        .withColumn("since", start_date)
        .select(F.explode(F.sequence("since", "next_run")).alias("day"), "next_run")
    )


def find_missed_revisions(
    claims_df: DataFrame,
    scored_df: DataFrame,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Return revisions that were available to a run but never scored, each with a ``reason``."""
    revision_dates_df = claims_df.select(
        *REVISION_KEY,
        F.col("arrived_at").cast("date").alias("day"),
        F.col("rec_create_date").cast("date").alias("opened"),
    )
    calendar_df = _next_run_by_day(
        scored_df, first_day=revision_dates_df.agg(F.min("day")).scalar()
    )
    days_late = F.datediff("day", "opened")
    reason = (
        F.when(F.col("opened").isNull(), "no_date")
        .when(days_late > lookback_days, "late")
        .when(F.datediff("next_run", "opened") > lookback_days, "run_gap")
        .otherwise("unexplained")
    )
    return (
        get_unscored_revisions(revision_dates_df, scored_df)
        .join(broadcast_if_small(checkpoint(calendar_df)), "day")
        .select(
            *REVISION_KEY,
            "next_run",
            days_late.alias("days_late"),
            reason.alias("reason"),
        )
    )


def compare_lookbacks(
    claims_df: DataFrame, first_run: date, last_run: date, lookbacks: Sequence[int]
) -> DataFrame:
    """Count the rows that daily runs would score, miss and write for each lookback.

    The runs that include a row form a contiguous date range, so they can be counted without
    being enumerated.
    """
    first_eligible_run = F.greatest(F.col("arrived_at").cast("date"), F.lit(first_run))
    spans_df = claims_df.select(
        F.datediff(F.lit(last_run), first_eligible_run).alias("days_left"),
        F.datediff(first_eligible_run, F.col("rec_create_date").cast("date")).alias(
            "age"
        ),
    )

    def summarize(days: int) -> Column:
        n_runs = F.expr(
            f"if(age is null, 0, greatest(least(days_left, {days} - age) + 1, 0))"
        )
        return F.struct(
            F.lit(days).alias("lookback_days"),
            F.count_if(n_runs > 0).alias("n_scored"),
            F.count_if(n_runs == 0).alias("n_missed"),
            F.zeroifnull(F.sum(n_runs)).alias("n_written"),
        )

    return spans_df.agg(F.array(*map(summarize, lookbacks)).alias("totals")).select(
        F.inline("totals")
    )
