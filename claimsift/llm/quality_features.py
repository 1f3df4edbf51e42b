"""Text features for quality classification in any language with space-delimited words."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, FloatType

from claimsift.functions.arrays import lists_from_matrix, utf8_buffers
from claimsift.llm.words import NORMALIZED_BYTE_MAP, Words, runs, rebatch_by_size

# Each class's fraction of the bytes is a feature. Lowercase and non-ASCII letters are unclassified.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_breaks": "\r\n",
    "full_stops": ".",
    "commas": ",;:",
    "exclamations": "!?",
    "quotes": "\"'()-",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
}
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES.values(), 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 3

FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "short_words",
    "repeated_words",
    "repeated_phrases",
    "log_words",
    "log_word_length",
    "is_wordless",
)


def _count_repeats(
    text_indices: np.ndarray, values: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the duplicate values in each text, excluding first occurrences."""
    keys = np.sort(text_indices << 32 | values.astype(np.uint32))
    n_distinct = np.bincount(keys[runs(keys)[:-1]] >> 32, minlength=n_texts)
    return np.bincount(text_indices, minlength=n_texts) - n_distinct


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURE_NAMES`` order.

    Fractions are square-root transformed to make the features sensitive to small amounts of noise.
    """
    (content, byte_offsets), n_texts = utf8_buffers(texts), len(texts)
    n_bytes = np.diff(byte_offsets)
    n_classes = len(_BYTE_CLASSES) + 1
    class_ids = np.frombuffer(content.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    bin_indices = (
        np.arange(0, n_texts * n_classes, n_classes).repeat(n_bytes) + class_ids
    )
    class_counts = np.bincount(bin_indices, minlength=n_texts * n_classes).reshape(
        n_texts, n_classes
    )[:, 1:]

    words = Words.split(texts, NORMALIZED_BYTE_MAP)
    text_indices = words.owners
    n_words = np.maximum(words.counts, 1)
    is_short = (pc.binary_length(words.terms).to_numpy() <= _SHORT_WORD_BYTES)[
        words.codes
    ]
    ngram_starts = words.window_starts(_PHRASE_WORDS)
    word_stats = [
        np.bincount(text_indices[is_short], minlength=n_texts),
        _count_repeats(text_indices, words.codes, n_texts),
        _count_repeats(
            text_indices[ngram_starts],
            words.fingerprints(ngram_starts, _PHRASE_WORDS),
            n_texts,
        ),
    ]
    return np.column_stack(
        [
            np.sqrt(class_counts / np.maximum(n_bytes, 1)[:, None]),
            np.sqrt(np.column_stack(word_stats) / n_words[:, None]),
            np.log(n_words),
            np.log1p(n_bytes / n_words),
            words.counts == 0,
        ]
    )


def with_features(texts: DataFrame) -> DataFrame:
    """Replace the ``text`` column with a ``features`` array column."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            features = lists_from_matrix(extract_features(batch["text"])).cast(
                pa.list_(pa.float32())
            )
            yield batch.drop_columns("text").append_column("features", features)

    schema = (
        texts.drop("text").schema.toNullable().add("features", ArrayType(FloatType()))
    )
    return texts.mapInArrow(featurize_batches, schema)
