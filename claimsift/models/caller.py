"""Score text with any Python model, such as a Hugging Face text-classification pipeline."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.cluster import files
from claimsift.functions.predictions import decode_prediction
from claimsift.operators.model_api import TextModel

ClassifyFn = Callable[[list[str]], Sequence[Mapping]]


def _classify_with_bisection(
    classify: ClassifyFn, texts: list[str]
) -> list[tuple | None]:
    """Return one prediction per text. Bisect failed batches so only rejected texts get None."""
    if not texts:
        return []
    try:
        predictions = [(output["label"], output["score"]) for output in classify(texts)]
    except (KeyError, ValueError):
        if len(texts) == 1:
            return [None]
        mid = len(texts) // 2
        return _classify_with_bisection(
            classify, texts[:mid]
        ) + _classify_with_bisection(classify, texts[mid:])
    if len(predictions) != len(texts):
        raise RuntimeError(
            f"the model gave {len(predictions)} answers for {len(texts)} texts"
        )
    return predictions


@dataclass(frozen=True)
class CallerModel(TextModel):
    """Wraps a user-supplied model returned by ``load``, which runs once per task.

    The model takes a list of up to ``batch_size`` texts and returns one mapping per text, such as
    ``{"label": "LABEL_3", "score": 0.9}``. It rejects a text by raising ``ValueError`` or
    ``KeyError``; any other error fails the job.

    The registry pickles ``load``, so only load these models from a trusted registry. Any modules
    and files it depends on must be available wherever scoring runs.
    """

    load: Callable[[], ClassifyFn]
    batch_size: int = 64

    def with_prediction(
        self, df: DataFrame, text: Column, output_col: str
    ) -> DataFrame:
        load, batch_size = self.load, self.batch_size

        @F.arrow_udf("struct<label: string, score: double>")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            classify = load()
            for batch in batches:
                results = []
                for start in range(0, len(batch), batch_size):
                    texts = batch[start : start + batch_size].to_pylist()
                    predictions = iter(
                        _classify_with_bisection(
                            classify, [t for t in texts if t is not None]
                        )
                    )
                    results += [None if t is None else next(predictions) for t in texts]
                yield pa.array(
                    results, pa.struct({"label": pa.string(), "score": pa.float64()})
                )

        return df.withColumn(output_col, predict(text)).withColumn(
            output_col, decode_prediction(F.col(output_col))
        )

    def save(self, spark: SparkSession, model_dir: str) -> dict:
        """Write the pickled loader and return the metadata that ``restore`` needs."""
        files.write_bytes(
            spark, f"{model_dir}/loader.pickle", cloudpickle.dumps(self.load)
        )
        return {"batch_size": self.batch_size}

    @classmethod
    def restore(
        cls, spark: SparkSession, model_dir: str, metadata: dict
    ) -> "CallerModel":
        load = cloudpickle.loads(files.read_bytes(spark, f"{model_dir}/loader.pickle"))
        return cls(load, **metadata)
