"""Subword tokenization of text columns, using the ``tokenizers`` package on Arrow batches."""

import functools
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimsift.cluster import files
from claimsift.functions.arrays import (
    truncate_lists,
    list_lengths,
    strings_from_buffers,
    iter_text_slices,
    utf8_buffers,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
DEFAULT_MAX_LENGTH = 256

# The start, end and padding tokens. A vocabulary that lacks them is extended with three new ids.
SPECIAL_TOKENS = ("<s>", "</s>", "<pad>")

_MAX_CACHED_PIECES = 200_000
_MAX_CACHED_PIECE_LENGTH = 32
# Encoding uses many times the input size in memory, and a batch of long texts can be tens of MB.
_SLICE_BYTES = 2**20


def max_text_tokens(max_length: int) -> int:
    """Return how many text tokens fit in ``max_length`` alongside the start and end tokens."""
    if max_length < 2:
        raise ValueError(f"max_length must be at least 2, not {max_length}")
    return max_length - 2


def _encode_pieces(
    tokenizer: Tokenizer, pieces: list[str], cache: dict
) -> pa.ListArray:
    # Default to single-threaded tokenization because Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer.encode_special_tokens = True
    uncached = [piece for piece in pieces if piece not in cache]
    encodings = tokenizer.encode_batch_fast(uncached, add_special_tokens=False)
    new_ids = {
        piece: tuple(encoding.ids) for piece, encoding in zip(uncached, encodings)
    }
    if len(cache) < _MAX_CACHED_PIECES:
        cache.update(
            item for item in new_ids.items() if len(item[0]) <= _MAX_CACHED_PIECE_LENGTH
        )
    ids = [new_ids[piece] if piece in new_ids else cache[piece] for piece in pieces]
    return pa.array(ids, pa.list_(pa.int32()))


def _encode(
    tokenizer: Tokenizer,
    texts: pa.Array,
    split_on_spaces: bool,
    cache: dict,
    min_ids: int | None,
) -> pa.ListArray:
    """Return at least the first ``min_ids`` token ids of each text, or all of them if it is None.

    Words repeat often, so each task deduplicates the pieces and caches their encodings.
    """
    data, offsets = utf8_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if split_on_spaces:
        is_visible = (data > ord(" ")) & (data <= ord("~"))
        is_boundary[1:-1] = is_visible[:-1] & (data[1:] == ord(" "))
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    list_offsets = np.searchsorted(boundaries, offsets)
    pieces_by_text = pa.ListArray.from_arrays(
        list_offsets, strings_from_buffers(data, boundaries)
    )
    if min_ids is not None:
        pieces_by_text = truncate_lists(pieces_by_text, min_ids)
    pieces = pieces_by_text.values.dictionary_encode()
    distinct_ids = _encode_pieces(tokenizer, pieces.dictionary.to_pylist(), cache)
    if min_ids is not None and not list_lengths(distinct_ids).all():
        # The first n pieces are only guaranteed to yield n tokens if none has an empty encoding.
        return _encode(tokenizer, texts, split_on_spaces, cache, None)
    ids = distinct_ids.take(pieces.indices)
    text_offsets = ids.offsets.take(pieces_by_text.offsets)
    return pa.ListArray.from_arrays(text_offsets, ids.values, mask=texts.is_null())


class Vocabulary:
    """A ``tokenizer.json`` definition. Special tokens in the input are encoded as plain text."""

    def __init__(self, definition: bytes):
        self.definition = definition
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(definition)
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.size = self.tokenizer.get_vocab_size()
        if not added_tokens.keys() >= set(SPECIAL_TOKENS):
            added_tokens = {
                token: self.size + i for i, token in enumerate(SPECIAL_TOKENS)
            }
            self.size += len(SPECIAL_TOKENS)
        self.start_id, self.end_id, self.pad_id = (
            added_tokens[token] for token in SPECIAL_TOKENS
        )
        self._cut_at_spaces = self._never_merges_across_spaces(config)

    @staticmethod
    def _never_merges_across_spaces(config: dict) -> bool:
        """Detect plain byte-level BPE, which always splits at a space after a visible character."""
        pre_tokenizer = config["pre_tokenizer"] or {}
        return (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and config["normalizer"] is None
            and all(token["special"] for token in config["added_tokens"])
        )

    def distribute(
        self, spark: SparkSession, max_ids: int | None = None
    ) -> Callable[[pa.Array], pa.ListArray]:
        """Broadcast the tokenizer and return a function that encodes text batches on executors.

        The function encodes one slice at a time and truncates each result to ``max_ids``, if set.
        """
        tokenizer = spark.sparkContext.broadcast(self.tokenizer)
        split_on_spaces, cache = self._cut_at_spaces, {}

        def encode(texts: pa.Array) -> pa.ListArray:
            ids = _encode(tokenizer.value, texts, split_on_spaces, cache, max_ids)
            return ids if max_ids is None else truncate_lists(ids, max_ids)

        return lambda texts: pa.concat_arrays(
            [*map(encode, iter_text_slices(texts, _SLICE_BYTES))]
        )


_parse_vocabulary = functools.lru_cache(maxsize=4)(Vocabulary)


def default_vocabulary() -> Vocabulary:
    """Load the default byte-level BPE vocabulary from the local directory set in TOKENIZER_DIR."""
    if not (folder := os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError("name a tokenizer.json file, or set TOKENIZER_DIR")
    return _parse_vocabulary(Path(folder, DEFAULT_VOCABULARY).read_bytes())


def load_vocabulary(spark: SparkSession, path: str | None) -> Vocabulary:
    """Load a vocabulary from a ``tokenizer.json`` file, or the default one if no path is given."""
    return (
        _parse_vocabulary(files.read_bytes(spark, path))
        if path
        else default_vocabulary()
    )


@dataclass(frozen=True)
class TokenEncoder:
    """Encodes text as token ids truncated to a length limit, without special tokens or padding."""

    vocabulary: Vocabulary
    max_length: int = DEFAULT_MAX_LENGTH

    @property
    def n_ids(self) -> int:
        return self.vocabulary.size

    @property
    def max_ids(self) -> int:
        return max_text_tokens(self.max_length)

    def distribute(self, spark: SparkSession) -> Callable[[pa.Array], pa.ListArray]:
        encode = self.vocabulary.distribute(spark, self.max_ids)
        return lambda texts: encode(texts.fill_null(""))


def token_ids(spark: SparkSession, text: Column, vocabulary: Vocabulary) -> Column:
    """Return the token ids of the full text, or null if the text is null."""
    return F.arrow_udf(vocabulary.distribute(spark), "array<int>")(text)


def token_count(spark: SparkSession, text: Column, vocabulary: Vocabulary) -> Column:
    """Return the length of ``token_ids`` without transferring the ids from Python to the JVM."""
    encode = vocabulary.distribute(spark)
    return F.arrow_udf(lambda texts: encode(texts).value_lengths(), "int")(text)


def framed(ids: Column, vocabulary: Vocabulary) -> Column:
    """Prepend the start token and append the end token to the ids."""
    return F.concat(F.lit([vocabulary.start_id]), ids, F.lit([vocabulary.end_id]))


def pad_array(values: Column, pad_value: int, pad_length: Column) -> Column:
    return F.concat(values, F.array_repeat(F.lit(pad_value), pad_length))
