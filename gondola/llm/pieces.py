"""Split texts into the pieces that byte-level BPE tokenizers encode separately.

The rule is the usual pattern of contractions, letters, numbers and other
signs, each with an optional space before it, and white space.  It is
applied to many texts at once with array operations on character classes.
"""

from __future__ import annotations

import functools

import numpy as np
import regex

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

OTHER, LETTER, NUMBER, SPACE = range(4)


@functools.cache
def _classes() -> np.ndarray:
    """The class of every code point."""
    out = np.zeros(0x110000, np.uint8)
    for low, high in ((0, 0xD800), (0xE000, 0x110000)):  # the gap holds no characters
        points = "".join(map(chr, range(low, high)))
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
            for m in regex.finditer(pattern, points):
                out[low + m.start():low + m.end()] = kind
    return out


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The byte at which each piece of the texts starts; offsets bound the texts in data."""
    n_bytes = len(data)
    if not n_bytes:
        return np.zeros(0, np.int64)
    chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    ascii_only = len(chars) == n_bytes
    at = None if ascii_only else np.flatnonzero((data & 0xC0) != 0x80)
    kind = _classes()[chars]
    texts = offsets[:-1][offsets[1:] > offsets[:-1]]
    first = np.zeros(len(chars) + 1, bool)
    first[texts if ascii_only else np.searchsorted(at, texts)] = True
    first[-1] = True
    run = first[:-1].copy()
    run[1:] |= kind[1:] != kind[:-1]
    space = kind == SPACE
    after_blank = np.zeros(len(chars), bool)
    after_blank[1:] = (chars[:-1] == 32) & ~first[1:-1]
    start = run & (space | ~after_blank)
    # The last white space before a word or sign stands apart from the white space before it.
    last = np.flatnonzero(space[:-1] & ~space[1:] & ~first[1:-1])
    start[last] = True
    quote = np.flatnonzero((chars == 39) & start & ~space)
    quote = quote[quote + 1 < len(chars)]
    quote = quote[~first[quote + 1]]
    if len(quote):
        one = chars[quote + 1]
        more = np.minimum(quote + 2, len(chars) - 1)
        two = np.where((quote + 2 < len(chars)) & ~first[quote + 2], chars[more], 0)
        r, v, e, l = map(ord, "rvel")
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = (((one == r) | (one == v)) & (two == e)) | ((one == l) & (two == l))
        start[quote[short | long] + 1] = False
        for found, length in ((quote[short], 2), (quote[long], 3)):
            rest = found + length
            rest = rest[rest < len(chars)]
            rest = rest[(kind[rest] == LETTER) & ~first[rest]]
            start[rest] = True
    starts = np.flatnonzero(start)
    return starts if ascii_only else at[starts]
