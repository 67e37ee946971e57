"""Exact token counts for texts of any length.

A huge text is encoded in overlapping chunks, with offsets. Two neighbouring
chunks are spliced at a position where both start a piece of the tokenizer's
first split. The split reads from left to right, so from a common start on both
chunks go on alike: the boundary is proven. If an overlap holds none, it is
widened, at last to the whole left chunk.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tractwise.llm.frames import without
from tractwise.llm.word_cache import WordCache

#: Characters of text whose words are looked up together.
GROUP = 4_000_000


class TokenCounter:
    """Counts tokens by ``tokenizers`` (a .json file) or ``sentencepiece`` (.model).

    ``path`` may hold environment variables; they are read where the task runs.
    No special tokens are added, nothing is cut or padded, and special strings
    inside a text are treated as the library does by default.
    """

    def __init__(self, path: str, chunk: int = 65_536, overlap: int = 512):
        path = os.path.expandvars(path)
        self.chunk, self.overlap, self.words = chunk, overlap, None
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.whole = lambda texts: [len(x) for x in model.encode(texts, num_threads=1)]
            self.splits = False  # its merges may span any distance: no boundary is proven
            return
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.margin = max([1, *(len(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())])
        self.whole = lambda texts: [len(x) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        self.splits = self.tokenizer.pre_tokenizer is not None
        if isinstance(self.tokenizer.pre_tokenizer, ByteLevel) and self.tokenizer.normalizer is None:
            self.words = WordCache(self.spaced)

    def spaced(self, words: list[str]) -> list[float]:
        """Tokens of each word with the space before it; NaN if it touches more white space."""
        counts = self.whole([" " + w for w in words])
        return [n if w and not w[0].isspace() and not w[-1].isspace() else np.nan for w, n in zip(words, counts)]

    def pieces(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Where the pieces of the first split start in a chunk, and their tokens."""
        found = self.tokenizer.encode(text, add_special_tokens=False)
        first = np.flatnonzero(np.diff(np.array(found.word_ids, np.int64), prepend=-1))
        starts = np.array([a for a, _ in found.offsets], np.int64)[first]
        return starts, np.diff(first, append=len(found.word_ids))

    def spliced(self, text: str) -> int:
        """Tokens of a huge text, chunk by chunk."""
        total, begin, end = 0, 0, self.chunk
        starts, counts = self.pieces(text[:end])
        while end < len(text):
            overlap, common = self.overlap, []
            while not len(common) and overlap < end - begin:
                after = end - overlap
                more, more_counts = self.pieces(text[after : end + self.chunk])
                # The last pieces of the left chunk may go on behind its end; the first ones of
                # the right chunk may have started before it, as may a special token cut in two.
                common = np.intersect1d(starts[:-2], more[2:] + after)
                common = common[(common >= after + self.margin) & (common <= end - self.margin)]
                overlap *= 4
            if len(common):
                total += int(counts[: np.searchsorted(starts, common[-1])].sum())
                keep = np.searchsorted(more + after, common[-1])
                starts, counts, begin = more[keep:] + after, more_counts[keep:], int(common[-1])
            else:
                more, counts = self.pieces(text[begin : end + self.chunk])
                starts = more + begin
            end += self.chunk
        return total + int(counts.sum())

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        out: list[int | None] = [self.spliced(t) if self.splits and len(t) > self.chunk else None for t in texts]
        short = [i for i, n in enumerate(out) if n is None]
        if self.words is not None:
            # A single space between visible characters always starts a piece, so the words
            # between the first and the last can be counted apart.
            cut = [texts[i].split(" ") for i in short]
            self.words.learn(cut)
            ends = self.whole([t for words in cut for t in (words[0], " " + words[-1])])
            for i, words, head, tail in zip(short, cut, ends[::2], ends[1::2]):
                inner = sum(map(self.words.__getitem__, words[1:-1]))
                touching = len(words) > 1 and (words[0][-1:].isspace() or not words[0] or not words[-1] or words[-1][0].isspace())
                if len(words) > 1 and inner == inner and not touching:
                    out[i] = int(head + inner + tail)
            short = [i for i in short if out[i] is None]
        for i, n in zip(short, self.whole([texts[i] for i in short])):
            out[i] = n
        return out


def by_size(texts: Iterable[str], limit: int = GROUP) -> Iterator[list[str]]:
    """Runs of texts with about ``limit`` characters each."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= limit:
            yield run
            run, size = [], 0
    if run:
        yield run


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", column: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of every whole text as ``column`` (long).

    Null and empty texts have 0 tokens. An input column of that name is replaced.
    Rows are independent: repeated rows all return, an empty table stays empty.
    """

    @pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        counter = TokenCounter(tokenizer)
        for batch in batches:
            yield pd.Series([n for run in by_size(batch.tolist()) for n in counter.count(run)], dtype="int64")

    return without(docs, [column]).withColumn(column, tokens(F.coalesce(F.col(text), F.lit(""))))
