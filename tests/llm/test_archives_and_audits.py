"""Web archives, importance resampling and the source audit, on rows made up for the tests."""

import base64
import collections
import hashlib
import math
import re
import zlib

import numpy as np
import pytest

from tractwise.llm.ascii_words import DIGITS, LETTERS, word_table, words
from tractwise.llm.importance import Gains, resample
from tractwise.llm.source_audit import audit_sources, shares
from tractwise.llm.web_archives import Stream, chunk_rows, read_archives, write_archives

PAGES = [
    (5, "http://a/5", "same"), (2, "http://a/2", "same"), (2, "http://a/2", "same"), (None, None, "same"),
    (3, "http://a/\r\n3", None), (4, None, ""), (6, "http://é/6", "line\r\n\r\nWARC/1.1\r\n" * 40 + "\r"), (7, "u", "ü" * 5000), (8, "u", "x" * 128),
    (None, "u", "only without a key"),
]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*row, "clash", 1) for row in PAGES], "page_id long, url string, html string, key string, first int")


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


@pytest.mark.parametrize("least", [0, 10])
def test_archives_return_every_byte(spark, pages, scratch, least):
    path = f"{scratch}/archives-{least}"
    write_archives(pages, path, least_bytes=least, chunk_bytes=64)
    rows = read_archives(spark, path, chunk_bytes=100).collect()
    records = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: r.chunk):
        records[r.key, r.digest_so_far if r.record_type == "revisit" else r.declared_digest].append(r)
    payloads = {(None if k is None else str(k), digest((h or "").encode())): (h or "").encode() for k, _, h in PAGES}
    assert records.keys() == payloads.keys()
    for at, parts in records.items():
        assert {r.size_so_far for r in parts if r.last} == {len(payloads[at])} and {r.digest_so_far for r in parts if r.last} == {at[1]}
        assert all(len(r.data) <= 100 for r in parts)
        if parts[0].record_type == "response" and at != ("2", digest(b"same")):
            assert b"".join(r.data for r in parts) == payloads[at]
    refers = {(r.key, r.refers_to) for r in rows if r.record_type == "revisit"}
    assert refers == ({("5", "2"), (None, "2"), ("4", "3")} if not least else set())
    assert read_archives(spark, path, with_data=False).where("data is not null").count() == 0


def test_archives_of_no_pages(spark, pages, scratch):
    write_archives(pages.limit(0), f"{scratch}/archives-none")
    assert read_archives(spark, f"{scratch}/archives-none").count() == 0


def test_records_of_other_writers():
    body = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\nplain \r\n body"
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <a>\r\nContent-Length: 4\r\n\r\nx\r\ny\r\n\r\n"
    page = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <b>\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
    data = info + page % (len(body), body)
    (row,) = chunk_rows(Stream(iter(data.split(b"\r\n")[:-1])), 1000)
    assert (row[0], row[6], row[8]) == ("b", b"plain \r\n body", digest(b"plain \r\n body"))
    with pytest.raises(ValueError, match="ends inside a record"):
        list(chunk_rows(Stream(iter((page % (900, body)).split(b"\r\n"))), 1000))


TEXTS = [
    (i, lang, source, " ".join(f"{'Wort' if i % 3 else 'Über'}{'abcdefgh'[i * k % 7]} B{k % 5} the" for k in range(1, i)))
    for i, lang, source in [(n, "de" if n % 2 else None, f"s{n % 4}" if n % 5 else None) for n in range(1, 60)]
] + [(100, "de", "empty", None), (101, "fr", "a", "one two"), (102, "fr", "b", ""), (103, "de", "s1", "9 9 9"), (7, "de", "s1", "the same key " * 9)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*t, 0, "clash") for t in TEXTS], "doc_id long, lang string, source string, text string, rank int, value string").repartition(5)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_words_of_long_texts_are_cut_at_gaps(monkeypatch):
    monkeypatch.setattr("tractwise.llm.ascii_words.SEGMENT", 7)
    text = "A bcd-Efghijklmnop  Ünï9x 1\x00z " * 3
    table = word_table(LETTERS + DIGITS)
    assert [w for part in words(text.encode(), table) for w in part] == [w.encode() for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))]


def test_resampling_equals_direct_sums(spark, docs, monkeypatch):
    monkeypatch.setattr("tractwise.llm.ascii_words.SEGMENT", 50)  # runs of words go on across parts
    target = ["Wortb b1 the", "the the b2", None]

    def features(text):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        return len(w), [zlib.crc32(f.encode()) % 10000 for f in w + [f"{a} {b}" for a, b in zip(w, w[1:])]]

    corpus = collections.Counter(b for *_, t in TEXTS for b in features(t)[1])
    wanted = collections.Counter(b for t in target for b in features(t)[1])
    n, m = corpus.total() + 10000, wanted.total() + 10000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * n / ((corpus[b] + 1) * m)))
    expected, fit = [], []
    for i, _, _, text in TEXTS:
        size, found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        row = [i, size, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
        expected.append(row)
        if size >= 20:
            fit.append(row)
    for rank, row in enumerate(sorted(fit, key=lambda r: (-r[4], r[0]))[: len(fit) * 40 // 100], 1):
        row[5] = rank
    found = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=40)
    order = lambda rows: sorted(map(tuple, rows), key=str)
    assert order(found.collect()) == order(expected)
    none = resample(docs.limit(0), docs.limit(0))
    assert none.count() == 0


def test_bit_planes_sum_signed_gains():
    rng = np.random.default_rng(1)
    gains, counts = rng.integers(-9000, 9000, 1000), rng.integers(0, 5000, 1000)
    assert Gains(gains).total(counts) == int(gains @ counts)
    assert Gains(gains).total(counts * 0) == 0


def test_source_audit_equals_direct_comparison(docs, monkeypatch):
    monkeypatch.setattr("tractwise.llm.source_audit.FLUSH", 20)
    count = lambda: collections.defaultdict(collections.Counter)
    groups, langs, documents = count(), count(), count()
    for _, lang, source, text in TEXTS:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))
        for counter, at in ((groups, (lang or "", source or "")), (langs, lang or "")):
            counter[at].update(found)
        documents[lang or ""].update(set(found))
    expected = set()
    for lang, source in groups:
        kept = [t for t, n in documents[lang].items() if n >= 3]

        def parts(counter):
            total = sum(counter[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counter[t] + 1) // total for t in kept}

        own, whole = parts(groups[lang, source]), parts(langs[lang])
        others = [(s, parts(groups[n, s])) for n, s in groups if n == lang and s != source]
        pairs = [(-sum((own[t] - q[t]) ** 2 // q[t] for t in kept), s.encode()) for s, q in others]
        terms = [(-((own[t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if groups[lang, source][t] and own[t] > whole[t]]
        for part, rows in (("pair", sorted(pairs)), ("term", sorted(terms)[:4])):
            expected |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(rows, 1)}
    found = [tuple(r) for r in audit_sources(docs, top=4).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert audit_sources(docs.limit(0)).count() == 0


def test_shares_of_very_large_counts_are_exact():
    counts, total = np.array([0, 5 * 10**14, 9 * 10**14]), 10**15 - 7
    assert shares(counts, total).tolist() == [1 + 10**9 * (int(c) + 1) // total for c in counts]
