"""Edit distance between two sequences, using banded bit-parallel alignment."""

from collections import Counter
from collections.abc import Hashable, Iterator, Sequence

_STRIP_SIZE = 256
_INITIAL_BAND_WIDTH = 256


def _banded_edit_distance(
    pattern: Sequence[Hashable], text: Sequence[Hashable], band: int
) -> int:
    """Return the edit distance if it is at most ``band``, otherwise some value greater than ``band``.

    Uses Myers's algorithm (1999): each column of the distance matrix is encoded as two bit vectors, the positive
    (``vp``) and negative (``vn``) vertical deltas. For each strip of columns, only the rows within the band are kept.
    """
    top = bottom = top_score = vp = vn = 0
    for start in range(0, len(text), _STRIP_SIZE):
        strip = text[start : start + _STRIP_SIZE]
        n_dropped = max(0, start - band) - top
        n_added = min(len(pattern), start + len(strip) + band) - bottom
        drop_mask = (1 << n_dropped) - 1
        top_score += (
            (vp & drop_mask).bit_count() - (vn & drop_mask).bit_count() + len(strip)
        )
        vp = (vp | ((1 << n_added) - 1) << (bottom - top)) >> n_dropped
        vn = vn >> n_dropped
        top, bottom = top + n_dropped, bottom + n_added

        row_mask = (1 << (bottom - top)) - 1
        match_masks = dict.fromkeys(strip, 0)
        for row, symbol in enumerate(pattern[top:bottom]):
            if symbol in match_masks:
                match_masks[symbol] |= 1 << row
        for eq in map(match_masks.__getitem__, strip):
            d0 = (((eq & vp) + vp) ^ vp) | eq | vn
            hp = (vn | (d0 | vp) ^ row_mask) << 1 | 1
            vp = ((vp & d0) << 1 | (d0 | hp) ^ row_mask) & row_mask
            vn = hp & d0 & row_mask
    return top_score + vp.bit_count() - vn.bit_count() + len(pattern) - bottom


def _iter_band_distances(
    left: Sequence[Hashable], right: Sequence[Hashable], limit: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(band, distance)`` for increasing band widths up to ``limit``, so similar sequences can exit early.

    Yields nothing if the number of unmatched symbols, a lower bound on the edit distance, already exceeds the limit.
    """
    longer, shorter = (left, right) if len(left) >= len(right) else (right, left)
    if len(longer) - (Counter(longer) & Counter(shorter)).total() > limit:
        return
    band = max(_INITIAL_BAND_WIDTH, len(longer) - len(shorter))
    while band < limit:
        yield band, _banded_edit_distance(longer, shorter, band)
        band *= 4
    yield limit, _banded_edit_distance(longer, shorter, limit)


def is_within_edit_distance(
    left: Sequence[Hashable], right: Sequence[Hashable], limit: int
) -> bool:
    """Return whether the sequences differ by at most ``limit`` insertions, deletions and substitutions."""
    return any(
        distance <= limit for _, distance in _iter_band_distances(left, right, limit)
    )


def capped_edit_distance(
    left: Sequence[Hashable], right: Sequence[Hashable], limit: int
) -> int:
    """Return the edit distance, capped at ``limit``."""
    return next(
        (
            distance
            for band, distance in _iter_band_distances(left, right, limit)
            if distance <= band
        ),
        limit,
    )
