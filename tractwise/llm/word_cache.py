"""A per-process memory of how a tokenizer encodes words.

Tokenizers split a text at white space before anything else, so a corpus asks
for the same few hundred thousand words again and again. Encoding each of them
once, in batches, gives the same ids at a fraction of the time.
"""

from __future__ import annotations

from collections.abc import Callable


#: Words that are encoded at a time.
SLICE = 5_000


class WordCache(dict):
    """word -> what ``encode(list of words)`` returns for it; holds about ``limit`` words.

    When it is full, only the words of the current call stay: among them are the
    frequent ones.
    """

    def __init__(self, encode: Callable[[list[str]], list], limit: int = 600_000):
        super().__init__()
        self.encode, self.limit = encode, limit

    def learn(self, texts: list[list[str]]) -> None:
        """Hold every word of these lists until the next call."""
        asked = set().union(*texts)
        new = [w for w in asked if w not in self]  # a set's difference() would walk through all known words
        if len(self) + len(new) > self.limit:
            kept = {w: self[w] for w in asked if w in self}
            self.clear()
            self.update(kept)
        # What a tokenizer returns for a word takes about a kilobyte until it is read.
        for first in range(0, len(new), SLICE):
            part = new[first : first + SLICE]
            self.update(zip(part, self.encode(part)))
