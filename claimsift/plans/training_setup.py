"""Training run settings and model initialization."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from claimsift.functions.tokens import TokenEncoder, load_vocabulary
from claimsift.models.sequence import SequenceModel
from claimsift.models.words import WordModel
from claimsift.plans.datasets import ExampleSettings
from claimsift.sources.registry import ModelRegistry, model_uri, parse_uri
from claimsift.training.epochs import StepSettings
from claimsift.training.learner import Learner
from claimsift.training.vocabulary import build_word_learner


@dataclass(frozen=True, kw_only=True)
class TrainingSettings(StepSettings, ExampleSettings):
    """A run ends after ``num_epochs``, or after ``patience`` epochs without a lower val loss.

    ``base_model`` is the URI of a registered linear model. Without one, a bag-of-tokens model is
    trained from scratch. The result is registered under ``model_name``. ``run_name`` defaults to
    ``run_prefix`` plus the start time. If ``runs_table`` and ``metrics_table`` are set, the run is
    also logged to these shared tracking tables.
    """

    num_epochs: int = 20
    patience: int = 2
    base_model: str | None = None
    model_name: str = "hazard"
    run_prefix: str = "hazard"
    run_name: str | None = None
    runs_table: str | None = None
    metrics_table: str | None = None

    def __post_init__(self):
        super().__post_init__()
        for name in ("num_epochs", "patience", "batch_size", "steps_per_epoch"):
            if getattr(self, name) < 1:
                raise ValueError(
                    f"{name} must be at least 1, not {getattr(self, name)}"
                )
        if self.learning_rate is not None and not self.learning_rate > 0:
            raise ValueError(
                f"learning_rate must be positive, not {self.learning_rate}"
            )
        if (self.runs_table is None) != (self.metrics_table is None):
            raise ValueError("runs_table and metrics_table must be given together")
        parse_uri(model_uri(self.model_name, 1))


def initialize_learner(
    settings: TrainingSettings,
    registry: ModelRegistry,
    num_classes: int,
    train_df: DataFrame,
) -> Learner:
    """Initialize from ``base_model``, if set. A word model also gets new words from ``train_df``."""
    if settings.base_model is None:
        vocabulary = load_vocabulary(registry.spark, settings.vocabulary)
        encoder = TokenEncoder(vocabulary, settings.max_length)
        return Learner.starting_at(SequenceModel.untrained(encoder, num_classes))
    base = registry.load(settings.base_model)
    if not isinstance(base, SequenceModel | WordModel):
        raise ValueError(
            f"{settings.base_model} can score, but cannot be trained further"
        )
    if base.num_classes != num_classes:
        raise ValueError(
            f"the base model has {base.num_classes} classes, the data {num_classes}"
        )
    if isinstance(base, SequenceModel):
        encoder = replace(base.reader, max_length=settings.max_length)
        return Learner.starting_at(replace(base, reader=encoder))
    if base.classes is not None and list(base.classes) != list(range(num_classes)):
        raise ValueError(
            f"the base model's classes {base.classes} are not numbered from 0 on"
        )
    return build_word_learner(base, train_df)
