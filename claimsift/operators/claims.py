"""Keys and deduplication for claims, which can be redelivered, amended and rescored."""

from pyspark.sql import Column, DataFrame

from claimsift.operators.ranking import get_latest_rows

REVISION_KEY = ["claim_id", "revision"]
RUN_KEY = ["rec_create_date", "rec_create_by"]

_SCORING_ORDER = ["rec_create_date", "revision", "rec_create_by"]


def deduplicate_revisions(claims_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per revision, with its key and the given columns.

    Redelivered rows are exact duplicates. Comparing whole rows keeps this a hash aggregate,
    whereas picking one row per key would require a sort.
    """
    return claims_df.select(*REVISION_KEY, *columns).distinct()


def get_latest_revisions(claims_df: DataFrame, *columns: str) -> DataFrame:
    """Return each claim's highest revision, with its key and the given columns."""
    return get_latest_rows(
        claims_df.select(*REVISION_KEY, *columns), ["claim_id"], ["revision"]
    )


def get_latest_predictions(
    scored_df: DataFrame, *columns: str, **aggregates: Column
) -> DataFrame:
    """Return each claim's latest prediction, by run date, then revision, then model URI."""
    required_cols = {"claim_id", *_SCORING_ORDER, *columns}
    projected_df = scored_df.select(
        [name for name in scored_df.columns if name in required_cols]
    )
    return get_latest_rows(projected_df, ["claim_id"], _SCORING_ORDER, **aggregates)


def get_unscored_revisions(claims_df: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Return one row of ``claims_df`` for each revision missing from ``scored_df``."""
    deduped_df = claims_df.dropDuplicates(REVISION_KEY)
    return deduped_df.join(deduplicate_revisions(scored_df), REVISION_KEY, "left_anti")
