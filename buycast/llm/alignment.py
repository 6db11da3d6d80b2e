"""Smith-Waterman local alignment of two word sequences."""

from typing import NamedTuple

import numpy as np

# Per-word scores for a match, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell packs its alignment's start index into this many low bits, with the score above them.
_START_BITS = 32


class Alignment(NamedTuple):
    """An alignment's score and its word span [start, stop) in the passage."""

    points: int
    start: int
    stop: int


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment, keeping one row of the scoring matrix in memory at a time.

    The gap penalty is linear, so gaps within a row are resolved with a single cumulative maximum.
    """
    zero_score_row = np.arange(len(passage) + 1)
    gap_penalties = zero_score_row * (GAP << _START_BITS)
    row, best = zero_score_row, zero_score_row.copy()
    for word in query:
        match_scores = np.where(
            passage == word, MATCH << _START_BITS, MISMATCH << _START_BITS
        )
        cells = np.maximum(row + (GAP << _START_BITS), zero_score_row)
        np.maximum(cells[1:], row[:-1] + match_scores, out=cells[1:])
        row = np.maximum.accumulate(cells - gap_penalties) + gap_penalties
        np.maximum(best, row, out=best)
    stop = int((best >> _START_BITS).argmax())
    return Alignment(*divmod(int(best[stop]), 1 << _START_BITS), stop)
