"""Character, word and repetition counts of a text and of each of its lines."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np

SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\x0b\x0c\r"
# Kinds of UTF-8 bytes that are counted for each line. Bytes outside ASCII count as letters.
SPACE, LOWER, UPPER, DIGIT, SYMBOL, OTHER = range(6)
_KIND = np.full(256, OTHER, np.int64)
for _kind, _bytes in ((SPACE, _SPACES.encode()), (DIGIT, b"0123456789"), (SYMBOL, SYMBOLS.encode())):
    _KIND[list(_bytes)] = _kind
_KIND[ord("a") : ord("z") + 1] = LOWER
_KIND[ord("A") : ord("Z") + 1] = UPPER
_KIND[128:] = LOWER


@dataclass
class LineCounts:
    """Counts of a text; the arrays have one row for each line."""

    word_chars: int  # characters in words
    n_symbols: int
    kinds: np.ndarray  # bytes of each kind
    words: np.ndarray
    distinct: np.ndarray  # different words
    repeated: np.ndarray  # words in runs of three that the text has more than once
    duplicate: np.ndarray  # has a word and equals an earlier line


def count_lines(text: str | None) -> LineCounts:
    """Count a whole text; NULL counts as empty, which is one empty line.

    Words are runs of anything but the six ASCII white-space characters.
    """
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    lines = data.split(b"\n")
    split = [line.split() for line in lines]
    words = np.fromiter(map(len, split), np.int64, len(lines))
    line_of_word = np.repeat(np.arange(len(lines)), words)
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in chain.from_iterable(split)), np.int64, words.sum())

    seen: set[bytes] = set()
    duplicate = np.zeros(len(lines), bool)
    for k in np.flatnonzero(words):
        duplicate[k] = lines[k] in seen
        seen.add(lines[k])

    points = np.frombuffer(data, np.uint8)
    line_of_byte = np.cumsum(points == 10)
    n = len(lines)
    return LineCounts(
        word_chars=len(text) - sum(map(text.count, _SPACES)),
        n_symbols=sum(map(text.count, SYMBOLS)),
        kinds=np.bincount(line_of_byte * 6 + _KIND[points], minlength=6 * n).reshape(n, 6),
        words=words,
        distinct=np.bincount(np.unique(line_of_word * (len(number) + 1) + ids) // (len(number) + 1), minlength=n),
        repeated=np.bincount(line_of_word[_in_repeated_runs(ids)], minlength=n),
        duplicate=duplicate,
    )


def _in_repeated_runs(ids: np.ndarray) -> np.ndarray:
    """For each word, whether it lies in a run of three words that occurs twice or more."""
    inside = np.zeros(len(ids), bool)
    if len(ids) > 3:
        pairs = np.unique(ids[:-1] * (ids.max() + 1) + ids[1:], return_inverse=True)[1]
        _, run, count = np.unique(pairs[:-1] * (ids.max() + 1) + ids[2:], return_inverse=True, return_counts=True)
        again = count[run] > 1
        inside[:-2] |= again
        inside[1:-1] |= again
        inside[2:] |= again
    return inside
