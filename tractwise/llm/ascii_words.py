"""Words of texts cut at ASCII characters, as UTF-8 bytes with A-Z in lower case."""

from __future__ import annotations

from collections.abc import Iterator

LETTERS = b"abcdefghijklmnopqrstuvwxyz"
DIGITS = b"0123456789"
#: Bytes whose words are split off at a time.
SEGMENT = 1 << 22


def word_table(inside: bytes) -> bytes:
    """A translation that lowers A-Z and blanks ASCII characters that are not ``inside`` a word."""
    lowered = bytes(range(256)).lower()
    return bytes(c if c in inside or c >= 128 else 32 for c in lowered)


def words(text: bytes, table: bytes) -> Iterator[list[bytes]]:
    """The words of a text, a bounded number at a time."""
    start = 0
    while start < len(text):
        part = text[start : start + SEGMENT].translate(table)
        cut = len(part) if start + SEGMENT >= len(text) else part.rfind(b" ") + 1
        size = SEGMENT
        while not cut:  # one word is longer than the segment
            size *= 2
            part = text[start : start + size].translate(table)
            cut = len(part) if start + size >= len(text) else part.rfind(b" ") + 1
        yield part[:cut].split()
        start += cut
