"""The scoring job: classify a table's recent rows and append them to an output table."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from claimsift.operators.model_api import TextModel
from claimsift.operators.scoring import (
    DEFAULT_LOOKBACK_DAYS,
    DEFAULT_OUTPUT_CONFIG,
    OutputConfig,
    filter_recent,
    score_text,
    add_audit_columns,
)
from claimsift.sources.registry import ModelRegistry
from claimsift.sources.tables import append_table, read_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Scorer:
    """A model with its input text column and the URI recorded in its audit columns."""

    model: TextModel
    model_uri: str
    text_col: str = "narrative"
    output: OutputConfig = DEFAULT_OUTPUT_CONFIG

    @classmethod
    def from_registry(
        cls, registry: ModelRegistry, model_uri: str, **options
    ) -> "Scorer":
        versioned_uri = registry.resolve(model_uri)
        return cls(registry.load(versioned_uri), versioned_uri, **options)

    def score(self, df: DataFrame, run_date: date | Column) -> DataFrame:
        """Return all input columns plus the label, the score and the two audit columns."""
        scored_df = score_text(df, self.model, self.text_col, self.output)
        return add_audit_columns(scored_df, run_date, self.model_uri, self.output)


@dataclass(frozen=True)
class ScoringSettings:
    """Tables are catalog names or Parquet paths. ``run_date`` defaults to ``current_date()``."""

    model_uri: str
    input_table: str
    output_table: str
    text_col: str = "narrative"
    date_col: str = "rec_create_date"
    lookback_days: int = DEFAULT_LOOKBACK_DAYS
    run_date: date | None = None


def get_session_date(spark: SparkSession) -> date:
    return spark.sql("select current_date()").first()[0]


def run_scoring(
    spark: SparkSession,
    settings: ScoringSettings,
    model_source: ModelRegistry | TextModel,
    output: OutputConfig = DEFAULT_OUTPUT_CONFIG,
) -> None:
    """Score the rows in the lookback window and append them, in one pass without a shuffle.

    ``model_source`` is a model registry or the model itself. An unknown model, table or column
    fails before anything is written. The append does not deduplicate against existing rows: run
    daily with a lookback of 7 days, the job writes each row 8 times.
    """
    if isinstance(model_source, ModelRegistry):
        scorer = Scorer.from_registry(
            model_source, settings.model_uri, text_col=settings.text_col, output=output
        )
    else:
        scorer = Scorer(model_source, settings.model_uri, settings.text_col, output)
    run_date = settings.run_date or get_session_date(spark)
    input_df = read_table(spark, settings.input_table)
    recent_df = filter_recent(
        input_df, settings.date_col, run_date, settings.lookback_days
    )
    append_table(scorer.score(recent_df, run_date), settings.output_table)
    logger.info("appended the run of %s to %s", run_date, settings.output_table)
