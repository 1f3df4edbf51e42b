"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019) over word k-mers.

Each k-mer is labelled with its occurrence number so that repeats count. A hash function selects the
few smallest labelled k-mers of a text, and the sketch value is a hash of those in text order. Two
texts therefore share a sketch value only if they contain those k-mers in the same order.
"""

import numpy as np
import pyarrow as pa

from claimsift.functions.arrays import flatten_lists, list_lengths
from claimsift.llm.words import NORMALIZED_BYTE_MAP, Words, expand_ranges, mix, runs

_RANK_MASK = np.uint64(0xFFFFFFFF00000000)


def _to_list_array(sizes: np.ndarray, values: np.ndarray) -> pa.ListArray:
    offsets = np.append(0, sizes.cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values.view(np.int64))


def hash_kmers(texts: pa.Array, k: int) -> pa.ListArray:
    """Hash each window of ``k`` normalized words. A shorter text with any words is one k-mer."""
    words = Words.split(texts, NORMALIZED_BYTE_MAP)
    widths = np.minimum(words.counts, k)
    sizes = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = expand_ranges(words.offsets[:-1], sizes)
    return _to_list_array(sizes, words.fingerprints(starts, widths.repeat(sizes)))


def label_occurrences(kmers: pa.ListArray) -> pa.ListArray:
    """Hash each k-mer together with the number of its earlier occurrences in the same text."""
    row_indices, values = flatten_lists(kmers)
    keys = values.view(np.uint64) + row_indices.astype(np.uint64)
    order = np.argsort(keys, kind="stable")
    run_offsets = runs(keys[order])
    occurrence = np.empty(len(keys), np.uint64)
    occurrence[order] = np.arange(len(keys)) - run_offsets[:-1].repeat(
        np.diff(run_offsets)
    )
    return _to_list_array(list_lengths(kmers), mix(values.view(np.uint64) + occurrence))


def compute_sketches(
    kmers: pa.ListArray, n_values: int, kmers_per_value: int, seed: int
) -> pa.ListArray:
    """Return ``n_values`` independent sketch values per text, or none for a text without k-mers."""
    labelled = label_occurrences(kmers).values.to_numpy().view(np.uint64)
    has_kmers = list_lengths(kmers) > 0
    sizes = list_lengths(kmers)[has_kmers]
    starts = sizes.cumsum() - sizes
    positions = np.arange(len(labelled), dtype=np.uint64)
    multipliers = mix(
        mix(np.full(n_values, seed, np.uint64)) + np.arange(n_values, dtype=np.uint64)
    )
    sketches = np.empty((len(sizes), n_values), np.uint64)
    for hash_idx, multiplier in enumerate(multipliers | np.uint64(1)):
        # Store the position in the low 32 bits, so each text's minimum rank also gives its argmin.
        ranks = labelled * multiplier
        ranks &= _RANK_MASK
        ranks |= positions
        min_positions = np.empty((kmers_per_value, len(sizes)), np.intp)
        for row in min_positions:
            row[:] = np.minimum.reduceat(ranks, starts) & ~_RANK_MASK
            ranks[row] |= _RANK_MASK
        hashes = np.full(len(sizes), multiplier)
        for row in np.sort(min_positions, axis=0):
            hashes = mix(hashes ^ labelled[row])
        sketches[:, hash_idx] = hashes
    return _to_list_array(has_kmers * n_values, sketches.ravel())
