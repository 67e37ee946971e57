"""Packing token streams into training windows by multiway number partitioning.

Documents longer than a window fill whole windows by themselves. What is left
of them, and every shorter document, is cut into quarter windows at most and
dealt into groups at random; each group is split into windows by the Karmarkar-Karp differencing method, which merges
partial partitions with opposing imbalances until all windows are nearly equal.
If one is over capacity, the group gets one more window.
"""

from __future__ import annotations

import heapq
import itertools
import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.llm.token_counts import by_size
from tractwise.llm.word_cache import WordCache
from tractwise.session import checkpoint


#: Words, and pieces of words, that a process remembers.
WORDS = 250_000
#: The steps before the merges of tokenizers that ignore case and encode each run of letters,
#: each digit and each run of other characters by itself.
STEPS = (
    [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}],
    [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ],
)
#: The same pieces, and single spaces, in lower-cased words of ASCII characters and Latin-1 letters.
PIECE = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]| |[^ 0-9a-zß-öø-ÿ]+")
#: Stands for a space between the ids of two words; no id is as large.
GAP = b"\xff" * 4


class TokenStream:
    """Ids of texts as little-endian 32-bit bytes, by a ``tokenizers`` file."""

    def __init__(self, path: str, end_id: int):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(os.path.expandvars(path))
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.end = np.array([end_id], "<u4").tobytes()
        # A tokenizer that drops white space encodes each word by itself.
        apart = self.whole(["a b\n c"])[0] == b"".join(self.whole(["a", "b", "c"]))
        self.words = WordCache(self.whole, WORDS) if apart else None
        settings, added = json.loads(self.tokenizer.to_str()), self.tokenizer.get_added_tokens_decoder().values()
        steps = tuple((settings[k] or {}).get(v) for k, v in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers")))
        if apart and steps == STEPS and not any(t.normalized or re.search(r"\s", t.content) for t in added):
            self.merges = Tokenizer(self.tokenizer.model)
            self.merges.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
            self.pieces = WordCache(self.merged, WORDS)
            self.plain = re.compile("".join(f"(?!.*{re.escape(t.content)})" for t in added) + "[ -~À-ÖØ-öø-ÿ]+")
            self.words.encode = self.by_pieces

    def whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def merged(self, pieces: list[str]) -> list[bytes]:
        """The ids of single pieces, or the gap for a space."""
        ids = [x.ids for x in self.merges.encode_batch_fast(pieces, add_special_tokens=False)]
        data = np.array(list(itertools.chain.from_iterable(ids)), "<u4").tobytes()
        ends = list(itertools.accumulate(4 * len(x) for x in ids))
        return [data[a:b] if p != " " else GAP for p, a, b in zip(pieces, [0, *ends], ends)]

    def by_pieces(self, words: list[str]) -> list[bytes]:
        """The ids of words. Many words share their pieces, so few pieces are left to encode."""
        text = " ".join(words)
        if not self.plain.fullmatch(text):
            plain = [w for w in words if self.plain.fullmatch(w)]
            odd = [w for w in words if not self.plain.fullmatch(w)]
            known = dict(zip(odd, self.whole(odd))) | (dict(zip(plain, self.by_pieces(plain))) if plain else {})
            return [known[w] for w in words]
        pieces = PIECE.findall(text.lower())
        self.pieces.learn([pieces])
        return b"".join(map(self.pieces.__getitem__, pieces)).split(GAP)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text and the end id."""
        if self.words is None:
            return [x + self.end for x in self.whole(texts)]
        cut = [t.split() for t in texts]
        self.words.learn(cut)
        out = [b"".join(map(self.words.__getitem__, words)) + self.end for words in cut]
        # str.split() also cuts at four control characters that tokenizers keep.
        odd = [i for i, t in enumerate(texts) if any(c in t for c in "\x1c\x1d\x1e\x1f")]
        for i, ids in zip(odd, self.whole([texts[i] for i in odd])):
            out[i] = ids + self.end
        return out


@lru_cache(maxsize=1)
def stream_for(path: str, end_id: int) -> TokenStream:
    """The stream of this worker process; its known words serve one task after the other."""
    return TokenStream(path, end_id)


def difference(sizes: list[int], k: int) -> list[list[int]]:
    """Items split into ``k`` sets of nearly equal sums: largest differencing first.

    Every partial partition is kept as its non-zero sums, less their smallest.
    Merging pairs the largest sums of one with the smallest of the other.
    """
    heap = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        free = k - len(a)
        # b in rising order behind a in falling order: first into a's empty sets
        joined = a + b[:free]
        for at, (size, items) in enumerate(b[free:]):
            other, more = joined[len(a) - 1 - at]
            joined[len(a) - 1 - at] = (other + size, more + items)
        joined.sort(key=lambda s: -s[0])
        if len(joined) == k and joined[-1][0]:
            low = joined[-1][0]
            joined = [(size - low, items) for size, items in joined]
        heapq.heappush(heap, (joined[-1][0] * (len(joined) == k) - joined[0][0], order, joined))
    return [items for _, items in heap[0][2]] if heap else []


def windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Items by window, none over capacity, with as few windows as differencing finds."""
    k = max(1, -(-sum(sizes) // capacity))
    while True:
        found = difference(sizes, k)
        if all(sum(sizes[i] for i in items) <= capacity for items in found):
            return found
        k += 1


PIECES = "doc_id {id}, start long, length long, ids_crc32 long, doc_tokens long"


def pack_documents(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
    capacity: int = 2048, end_id: int = 1, group_rows: int = 1200, with_ids: bool = False,
) -> DataFrame:
    """Pack every document's tokens, and an end id each, into windows of ``capacity``.

    Returns one row per piece: doc_id, start (its document's ids before it),
    length, ids_crc32, doc_tokens, sequence_id, offset in the sequence, and with
    ``with_ids`` the ids. Null and empty texts are one end id. Repeated rows and
    null keys are packed like any other; other columns are not looked at.
    """
    schema = PIECES.format(id=docs.schema[key].dataType.simpleString()) + (", ids binary" if with_ids else "")

    small = max(1, capacity // 4)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        stream = stream_for(tokenizer, end_id)
        for batch in batches:
            at = 0
            for run in by_size(t.as_py() or "" for t in batch.column(1)):
                rows, starts, sizes, sums, totals, ids = [], [], [], [], [], []
                for i, data in enumerate(stream.encode(run), at):
                    view, n = memoryview(data), len(data) // 4
                    start = 0
                    while start < n:
                        part = view[4 * start : 4 * (start + (capacity if n - start >= capacity else small))]
                        rows.append(i)
                        starts.append(start)
                        sizes.append(len(part) // 4)
                        sums.append(zlib.crc32(part))
                        totals.append(n)
                        if with_ids:
                            ids.append(bytes(part))
                        start += sizes[-1]
                at += len(run)
                columns = [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(x, pa.int64()) for x in (starts, sizes, sums, totals))]
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
                if with_ids:
                    columns, names = [*columns, pa.array(ids, pa.binary())], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names)

    def deal(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        sizes = table["length"].to_pylist()
        sequence, offset = [0] * len(sizes), [0] * len(sizes)
        for number, items in enumerate(windows(sizes, capacity)):
            at = 0
            for i in items:
                sequence[i], offset[i] = number, at
                at += sizes[i]
        group = table["part"][0].as_py()
        table = table.drop_columns(["part"])
        table = table.append_column("sequence_id", pa.array([((group << 32) + x) * 2 + 1 for x in sequence], pa.int64()))
        return table.append_column("offset", pa.array(offset, pa.int64()))

    pieces = checkpoint(docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string")).mapInArrow(cut, schema))
    full = (F.monotonically_increasing_id() * 2).alias("sequence_id")
    rest = pieces.where(F.col("length") < capacity)
    groups = max(1, -(-rest.count() // group_rows))
    part = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32", F.monotonically_increasing_id()), F.lit(groups))
    packed = rest.withColumn("part", part).groupBy("part").applyInArrow(deal, schema + ", sequence_id long, offset long")
    return pieces.where(F.col("length") == capacity).select("*", full, F.lit(0).cast("long").alias("offset")).unionByName(packed)
