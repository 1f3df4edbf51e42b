"""Tokenization for word-level models. A word is a maximal run of ASCII letters, case preserved."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from claimsift.functions.arrays import (
    list_lengths,
    unflatten_lists,
    strings_from_buffers,
    utf8_buffers,
)

WORD_PATTERN = "[A-Za-z]+"

_LETTERS_ONLY = bytes(
    byte if bytes([byte]).isalpha() else ord(" ") for byte in range(256)
)


def first_words(text: Column, max_words: int, distinct: bool = False) -> Column:
    """Extract the first ``max_words`` words of the text and optionally deduplicate them."""
    words = F.slice(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), 1, max_words)
    return F.array_distinct(words) if distinct else words


def lookup_word_ids(
    words: pa.ListArray, vocab: pa.Array, max_words: int, distinct: bool
) -> pa.ListArray:
    """Map each list's first ``max_words`` words to indices in ``vocab``, dropping unknown words."""
    lengths = list_lengths(words)
    row_indices = np.repeat(np.arange(len(words)), lengths)
    positions = np.arange(len(row_indices)) - np.repeat(
        lengths.cumsum() - lengths, lengths
    )
    ids = pc.index_in(words.flatten(), vocab).fill_null(-1).to_numpy()
    is_valid = (ids >= 0) & (positions < max_words)
    row_indices = row_indices[is_valid]
    ids = ids[is_valid]
    if distinct and len(ids):
        row_indices, ids = np.divmod(
            np.unique(row_indices * len(vocab) + ids), len(vocab)
        )
    return unflatten_lists(row_indices, ids.astype(np.int32), len(words))


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words. A text with no words yields a single empty string."""
    data, offsets = utf8_buffers(texts)
    normalized = strings_from_buffers(data.tobytes().translate(_LETTERS_ONLY), offsets)
    return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(normalized))


@dataclass(frozen=True)
class WordEncoder:
    """Encodes text as indices into a word vocabulary."""

    words: pa.Array
    max_words: int
    distinct: bool = False

    @property
    def n_ids(self) -> int:
        return len(self.words)

    @property
    def max_ids(self) -> int:
        return self.max_words

    def distribute(self, spark: SparkSession) -> Callable[[pa.Array], pa.ListArray]:
        """Broadcast the vocabulary and return a function that encodes text batches on executors."""
        vocab = spark.sparkContext.broadcast(self.words)
        max_words = self.max_words
        distinct = self.distinct
        return lambda texts: lookup_word_ids(
            split_words(texts), vocab.value, max_words, distinct
        )
