"""Banded alignment to check whether two sequences are within a given edit distance."""

import numpy as np

_INITIAL_BAND_WIDTH = 512


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())


def _within_band(shorter: list, longer: list, max_edits: int) -> bool:
    """Check for an edit distance of at most ``max_edits`` using Myers's bit-parallel algorithm.

    Only the band of diagonals reachable within ``max_edits`` is computed. Bit ``t`` of a column's
    vectors represents one diagonal, as in Hyyrö (2003). The distance is tracked along the diagonal
    that ends in the last cell, where it never decreases.
    """
    distance = length_diff = len(longer) - len(shorter)
    margin = (max_edits - length_diff) // 2
    width = length_diff + 2 * margin + 1
    band_mask = (1 << width) - 1
    last_diagonal = 1 << (margin + length_diff)
    vert_neg = (1 << margin) - 1
    vert_pos = band_mask ^ vert_neg
    # Map each symbol of the longer sequence to an offset and a bitmask of occurrences from there.
    symbol_masks: dict[int, tuple[int, int]] = {}
    for top_row in range(1 - width, len(shorter) - margin):
        if (bottom_row := top_row + width - 1) < len(longer):
            offset, bits = symbol_masks.get(longer[bottom_row], (bottom_row, 0))
            if offset < top_row:
                offset, bits = top_row, bits >> (top_row - offset)
            offset = offset if bits else bottom_row
            symbol_masks[longer[bottom_row]] = offset, bits | 1 << (bottom_row - offset)
        if top_row < -margin:
            continue
        offset, bits = symbol_masks.get(shorter[top_row + margin], (top_row, 0))
        matches = (
            bits << (offset - top_row)
            if offset >= top_row
            else bits >> (top_row - offset)
        )
        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        ) & band_mask
        if not diag_zero & last_diagonal:
            distance += 1
            if distance > max_edits:
                return False
        horiz_pos = vert_neg | band_mask ^ (diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        diag_zero >>= 1
        vert_pos = horiz_neg | band_mask ^ (diag_zero | horiz_pos)
        vert_neg = diag_zero & horiz_pos
    return True


def within_edit_distance(left: np.ndarray, right: np.ndarray, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``.

    The band is widened only after a failed check, so long near-duplicates are cheap to compare.
    """
    start = _common_prefix_length(left, right)
    left = left[start:][::-1]
    right = right[start:][::-1]
    start = _common_prefix_length(left, right)
    shorter, longer = sorted((left[start:], right[start:]), key=len)
    length_diff = len(longer) - len(shorter)
    if len(longer) <= max_edits or length_diff > max_edits:
        return length_diff <= max_edits
    shorter = shorter.tolist()
    longer = longer.tolist()
    band = length_diff + _INITIAL_BAND_WIDTH
    while band < max_edits:
        if _within_band(shorter, longer, band):
            return True
        band *= 8
    return _within_band(shorter, longer, max_edits)
