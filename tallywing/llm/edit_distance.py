"""Bounded edit distance with bit vectors along a diagonal band (Myers 1999, Hyyrö 2003)."""

from bisect import bisect_left


def _common_prefix_length(one: str, other: str) -> int:
    positions = range(min(len(one), len(other)))
    return bisect_left(
        positions, True, key=lambda pos: one[: pos + 1] != other[: pos + 1]
    )


def within_edits(one: str, other: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between `one` and `other` is at most `max_edits`."""
    distance = abs(len(one) - len(other))
    if distance > max_edits:
        return False
    for _ in range(2):
        prefix_length = _common_prefix_length(one, other)
        one = one[prefix_length:][::-1]
        other = other[prefix_length:][::-1]

    # Each vector has one bit per diagonal of the band. `vp` and `vn` mark vertical deltas of +1 and
    # -1 in the distance matrix, `hp` and `hn` horizontal ones, and `d0` diagonal deltas of 0.
    band_mask = (1 << 2 * max_edits + 1) - 1
    high_bit = 1 << 2 * max_edits
    final_diagonal = 1 << max_edits + len(one) - len(other)
    vn = (1 << max_edits) - 1
    vp = band_mask ^ vn
    last_seen: dict[str, tuple[int, int]] = {}
    for pos in range(len(other) + max_edits):
        if pos < len(one):
            last_pos, char_mask = last_seen.get(one[pos], (pos, 0))
            last_seen[one[pos]] = pos, char_mask >> pos - last_pos | high_bit
        if pos < max_edits:
            continue
        last_pos, char_mask = last_seen.get(other[pos - max_edits], (pos, 0))
        match_mask = char_mask >> pos - last_pos
        d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
        if not d0 & final_diagonal:
            distance += 1
            if distance > max_edits:
                return False
        hp, hn = vn | ~(d0 | vp), d0 & vp
        vp = (hn | ~(d0 >> 1 | hp)) & band_mask
        vn = d0 >> 1 & hp
    return True
