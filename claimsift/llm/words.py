"""Words and their fingerprints, for a batch of texts at a time inside a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from claimsift.functions.arrays import strings_from_buffers, utf8_buffers

SLICE_BYTES = 2**20

_SPACE = ord(" ")

# An alphabet maps each byte of a text to itself or its folded form, and separators to a space.
# FOLDED words are runs of anything but ASCII punctuation and controls, with A to Z in lower case.
NORMALIZED_BYTE_MAP = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
).lower()
# VERBATIM words are runs of anything but ASCII white space, unchanged.
VERBATIM_BYTE_MAP = bytes(_SPACE if bytes([b]).isspace() else b for b in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def runs(values: np.ndarray) -> np.ndarray:
    """The offsets that delimit the runs of equal values."""
    is_border = np.ones(len(values) + 1, bool)
    is_border[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_border)


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterable[tuple[int, int]]:
    """Consecutive ranges of items, each within the limit apart from its last item."""
    return pairwise(runs((np.cumsum(sizes, dtype=np.int64) - sizes) // limit))


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about so much ``text``, which bounds a task's working memory."""
    for batch in batches:
        for start, end in split_ranges_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All the positions in the given ranges, one range after the other."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (lengths.cumsum() - lengths), lengths
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one."""
    values = values + np.uint64(_GOLDEN)
    for shift, factor in ((30, _MIX_1), (27, _MIX_2)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()


@dataclass(frozen=True)
class Words:
    """The words of several texts in one run. Text ``i`` has those from ``offsets[i]`` on."""

    terms: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    first_bytes: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, alphabet: bytes) -> "Words":
        """``terms`` are the distinct words, and ``codes`` give each word's place among them."""
        content, borders = utf8_buffers(texts)
        mapped = np.frombuffer(content.tobytes().translate(alphabet), np.uint8)
        inside = mapped != _SPACE
        may_begin = np.concatenate([[True], ~inside])
        may_begin[borders] = True
        begins = may_begin[:-1] & inside
        first_bytes = np.flatnonzero(begins)
        letters = mapped[inside]
        cuts = np.append(np.flatnonzero(begins[inside]), len(letters))
        words = strings_from_buffers(letters, cuts).dictionary_encode()
        offsets = np.searchsorted(first_bytes, borders)
        return cls(words.dictionary, words.indices.to_numpy(), offsets, first_bytes)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.arange(len(self.offsets) - 1).repeat(self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """The positions from which so many words follow within one text."""
        return expand_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    @cached_property
    def _term_hashes(self) -> np.ndarray:
        terms = self.terms.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms))

    def fingerprints(
        self, starts: np.ndarray, width: int | np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """A 64-bit rolling hash of the words from each start, the same in any batch."""
        n_words = len(self.codes)
        weighted = mix(self._term_hashes ^ np.uint64(seed))[self.codes] * _powers(
            _GOLDEN, n_words
        )
        sums = np.concatenate([np.zeros(1, np.uint64), weighted.cumsum()])
        unshift = _powers(pow(_GOLDEN, -1, 2**64), n_words)[starts]
        return mix((sums[starts + width] - sums[starts]) * unshift)
