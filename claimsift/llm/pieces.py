"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer

from claimsift.functions.arrays import list_lengths
from claimsift.llm.corpus import select_texts
from claimsift.llm.words import VERBATIM_BYTE_MAP, Words, expand_ranges, rebatch_by_size

SEQUENCE_TOKENS = 2048
ID_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLICE_BYTES = 2 * 2**20
_TEXTS_PER_CALL = 256
_MAX_CACHE_BYTES = 32 * 2**20
_NO_WORDS = pa.array([], pa.large_string())
_NO_IDS = pa.array([], pa.list_(pa.uint32()))


def load_tokenizer(name: str, folder: str | None = None) -> Tokenizer:
    """Load a ``tokenizer.json`` file from a local folder, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer.from_file(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    )


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    chunks = [_NO_IDS]
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        text_batch = texts[start : start + _TEXTS_PER_CALL].to_pylist()
        encodings = tokenizer.encode_batch_fast(text_batch, add_special_tokens=False)
        chunks.append(pa.array([encoding.ids for encoding in encodings], _NO_IDS.type))
    return pa.concat_arrays(chunks)


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode words in batches, adding a newline token to the tokenizer to use as the separator."""
    tokenizer.add_tokens([AddedToken("\n", normalized=False)])
    chunks = [np.zeros(0, np.uint32)]
    for start in range(0, len(words), _TEXTS_PER_CALL):
        joined_words = "\n".join(
            [*words[start : start + _TEXTS_PER_CALL].to_pylist(), ""]
        )
        (encoding,) = tokenizer.encode_batch_fast(
            [joined_words], add_special_tokens=False
        )
        chunks.append(np.array(encoding.ids, np.uint32))
    ids = np.concatenate(chunks)
    separator_indices = np.flatnonzero(ids == tokenizer.token_to_id("\n"))
    offsets = np.append(
        0, separator_indices - np.arange(len(separator_indices))
    ).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.delete(ids, separator_indices))


def _encode_with_word_cache(
    tokenizer: Tokenizer, texts: pa.Array, cache: dict
) -> pa.ListArray:
    """Encode texts word by word, tokenizing only cache misses and caching them if there is room."""
    cached_words = pa.chunked_array(cache["words"])
    cached_ids = pa.chunked_array(cache["ids"])
    words = Words.split(texts, VERBATIM_BYTE_MAP)
    cached_term_indices = pc.index_in(cached_words, words.terms)
    hits = cached_term_indices.drop_null().to_numpy()
    misses = np.delete(np.arange(len(words.terms)), hits)
    new_words = words.terms.take(misses)
    new_ids = _encode_words(tokenizer, new_words)
    if cached_words.nbytes + cached_ids.nbytes < _MAX_CACHE_BYTES and len(misses):
        cache["words"].append(new_words)
        cache["ids"].append(new_ids)
    lookup = pa.concat_arrays(
        [*cached_ids.filter(cached_term_indices.is_valid()).chunks, new_ids]
    )
    ids = lookup.take(np.argsort(np.concatenate([hits, misses]))[words.codes])
    return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)


def _split_tokens(
    doc_ids: pa.Array, tokens: pa.ListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    n_tokens = list_lengths(tokens).astype(np.int64)
    ids = np.insert(
        tokens.flatten().to_numpy().astype(ID_TYPE), n_tokens.cumsum(), end_id
    )
    n_pieces = n_tokens // capacity + 1
    doc_indices = np.arange(len(tokens)).repeat(n_pieces)
    piece_indices = expand_ranges(np.zeros_like(n_pieces), n_pieces)
    lengths = np.minimum(n_tokens[doc_indices] + 1 - piece_indices * capacity, capacity)
    byte_offsets = pa.array(
        np.append(0, lengths.cumsum()) * ID_TYPE.itemsize, pa.int32()
    )
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(piece_indices), buffers),
        }
    )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    by_word: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (the token offset in
    the document), ``length`` and ``ids`` (little-endian unsigned 32-bit integers).

    Set ``by_word`` for a tokenizer that drops whitespace and never merges across it. Each worker
    then caches the encoding of each distinct word, which gives the same ids several times faster.

    Null or empty text yields one piece containing only ``end_id``. Long texts are not truncated.
    Duplicate rows and rows with a null id are encoded normally. Empty input returns no rows, and
    other columns are ignored.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, not {capacity}")
    # Workers reuse broadcast values, so the word cache persists across tasks.
    empty_cache = {"words": [_NO_WORDS], "ids": [_NO_IDS]}
    broadcast_state = docs.sparkSession.sparkContext.broadcast((tokenizer, empty_cache))
    encode_special_tokens = tokenizer.encode_special_tokens

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism by default, since Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        worker_tokenizer, cache = broadcast_state.value
        worker_tokenizer.no_truncation()
        worker_tokenizer.no_padding()
        worker_tokenizer.encode_special_tokens = encode_special_tokens
        for batch in rebatch_by_size(batches, _SLICE_BYTES):
            texts = batch["text"]
            tokens = (
                _encode_with_word_cache(worker_tokenizer, texts, cache)
                if by_word
                else _encode_full_texts(worker_tokenizer, texts)
            )
            yield _split_tokens(batch["doc_id"], tokens, capacity, end_id)

    return (
        select_texts(docs, id_col, text_col)
        .drop("text_hash")
        .mapInArrow(tokenize_batches, _PIECE_SCHEMA)
    )
