"""Corpus operators against brute force, on small rows made up for the tests."""

import collections
import os
import random
import re
import time

import numpy as np
import pytest

from tractwise.llm.ngram_join import near_duplicates
from tractwise.llm.packing import TokenStream, difference, pack_documents
from tractwise.llm.quality import clean_lines
from tractwise.llm.repeated_bytes import remove_repeated_bytes
from tractwise.llm.recurrence import by_range, messages
from tractwise.llm.repeated_passages import crowded_prefixes, remove_repeated_passages, suffixes
from tractwise.llm.sentencepiece_codec import Codec, decode_ids, encode_texts
from tractwise.llm.sharding import shuffle_into_shards
from tractwise.llm.token_counts import TokenCounter, count_tokens
from tractwise.llm.toxicity import KNOWN, Lexicon, fit, labelled_sample, score_toxicity, segments
from tractwise.llm.vector_links import in_parts, link_vectors
from tractwise.llm.word_cache import WordCache

SCHEMA = "doc_id long, text string, n_words string, shard string, score string, __block int"


def made_up_texts() -> dict[int, str | None]:
    """Texts with copies, near copies, shared passages, odd spaces, nulls and a long one."""
    rng = random.Random(4)
    vocabulary = ["the", "of", "Über", "naïve", "x|y", "日本", "rain,", "stone.", "<|endoftext|>", "a"] + [f"w{i}" for i in range(300)]
    body = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    texts = {0: None, 1: "", 2: " \n\t ", 3: "one", 4: "ONE", 5: "a a a a a a a a " * 20}
    for i in range(10, 40):
        texts[i] = body(rng.randrange(3, 200)) + "\n" + body(30)
    passage = body(90)
    for i in range(40, 50):
        texts[i] = f"{body(20)}\n{passage}  {body(15)}"
        words = texts[20].split(" ")
        words[i] = "changed"
        texts[i + 20] = " ".join(words)
        texts[i + 40] = texts[30]
    texts[99] = body(30000)
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", None, 1) for i, t in texts.items()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_counts_and_verdict_of_line_cleaning(spark, docs, texts, none):
    for row in clean_lines(docs).collect():
        w = words(texts[row.doc_id])
        grams = list(zip(w, w[1:], w[2:]))
        often = collections.Counter(grams)
        inside = {i + k for i, g in enumerate(grams) if often[g] > 1 for k in range(3)}
        assert (row.n_words, row.n_repeat_words, row.word_chars) == (len(w), len(inside), sum(map(len, w)))
        assert row.base_failed == (len(w) < 50 or 2 * len(inside) > len(w))
    assert clean_lines(none).count() == 0
    good = "\n".join(" ".join(f"word{i * k}" for k in range(11, 20)) + "." for i in range(1, 9))
    rows = [(1, good), (2, good + "\nHome | News | Sport | About | Contact"), (3, "Home | News | Sport | About\n" * 20 + good[:60])]
    kept = {r.doc_id: r for r in clean_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert kept[1].kept and kept[1].text == good and kept[2].kept and kept[2].text == good and not kept[3].kept


def test_passages_that_start_earlier_go(docs, texts, none, monkeypatch):
    monkeypatch.setattr("tractwise.llm.repeated_passages.SAMPLE", 1.0)
    seen, expected = set(), {}
    for i in sorted(texts):
        w = words(texts[i])
        keep = [True] * len(w)
        for a in range(len(w) - 19):
            window = tuple(w[a : a + 20])
            if window in seen:
                keep[a : a + 20] = [False] * 20
            seen.add(window)
        expected[i] = (len(w), keep.count(False), " ".join(x for x, k in zip(w, keep) if k))
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs, block_bytes=20_000).collect()}
    assert found == expected
    assert remove_repeated_passages(none).count() == 0


def test_passages_that_start_alike_are_split_by_longer_prefixes(spark):
    # Made-up passages: all share four words, half of them ten.
    rng = random.Random(3)
    texts = []
    for i in range(4000):
        start = ["we", "use", "cookies", "to"] + ["improve", "your", "visit", "on", "this", "site"] * (i % 2)
        texts.append(" ".join(start + [f"w{rng.randrange(900)}" for _ in range(20 - len(start))]))
    docs = spark.createDataFrame([(t,) for t in texts], "__text string").repartition(4)
    crowded = crowded_prefixes(docs, 20, groups=16)
    assert 0 < len(crowded) < 2 * 16 * 5
    data = [t.encode() for t in texts]
    sizes = [np.bincount(by_range(suffixes(data, 20, c)[1], 16), minlength=16) for c in (crowded[:0], crowded)]
    assert sizes[0].max() == 4000 and sizes[1].max() < 2 * 4000 / 16
    again = suffixes([t.encode() for t in (texts[5] + " x", "y " + texts[5])], 20, crowded)
    assert again[0][0] == again[0][3] and again[1][0] == again[1][3]


def test_messages_grow_with_their_keys_not_with_the_buckets():
    keys = np.sort(np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64) * np.uint64(2))
    head = np.arange(0, 6000, 3)
    sizes = []
    for buckets in (100, 5000):
        table = messages(0, keys, np.arange(20_000) % 2000, by_range(keys, buckets), head)
        sizes.append(sum(len(x.as_py()) for name in ("keys", "notes", "head") for x in table[name]))
    assert sizes[1] <= 20 * len(keys) and sizes[1] < 1.2 * sizes[0]


def test_byte_strings_that_occur_twice_go(docs, texts, none):
    data = {i: (t or "").encode() for i, t in texts.items()}
    often = collections.Counter(t[a : a + 100] for t in data.values() for a in range(len(t) - 99))
    expected = {}
    for i, t in data.items():
        gone = bytearray(len(t))
        for a in range(len(t) - 99):
            if often[t[a : a + 100]] > 1:
                gone[a : a + 100] = b"\1" * 100
        expected[i] = (len(t), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), bytes(c for c, g in zip(t, gone) if not g))
    rows = remove_repeated_bytes(docs, length=100, block_bytes=20_000).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in rows} == expected
    assert remove_repeated_bytes(none).count() == 0


def test_bytes_that_changed_places_stay(spark):
    # Two made-up texts, equal but for two digits in the middle.
    rng = random.Random(7)
    before, behind = ("".join(rng.choices("abcdefghij 0123456789", k=1500)) for _ in range(2))
    pairs = ["12", "21"]
    rows = [(i, before + p + behind) for i, p in enumerate(pairs)]
    found = remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept_bytes).decode()) for r in found} == {i: (3000, 2, p) for i, p in enumerate(pairs)}


def test_near_duplicates_equal_all_pairs(docs, texts, none):
    sets = {}
    for i, t in texts.items():
        w = words("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or ""))
        sets[i] = {tuple(w[a : a + 5]) for a in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = near_duplicates(docs, block_bytes=20_000).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_duplicates(none).count() == 0


def test_tokens_equal_the_library(docs, texts, none):
    path = "$TOKENIZER_DIR/byte_bpe_50k.json"
    counter = TokenCounter(path, chunk=50, overlap=4)
    plain = [t or "" for t in texts.values()]
    expected = dict(zip(texts, counter.whole(plain)))
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs, path).collect()} == expected
    assert [counter.spliced(t) for t in plain[:30]] == list(expected.values())[:30]
    assert count_tokens(none, path).count() == 0


def test_rebuilt_sentencepiece_equals_the_model(docs, texts, none):
    path = "$TOKENIZER_DIR/piece_bpe_32k.model"
    library = Codec(path).check
    for r in decode_ids(encode_texts(docs, path), path).collect():
        assert r.ids == library.encode(texts[r.doc_id] or "")
        assert r.decoded == (texts[r.doc_id] or "")
    assert encode_texts(none, path).count() == 0


def test_packing_keeps_every_token_once(docs, texts, none):
    path = "$TOKENIZER_DIR/word_bpe_49k.json"
    rows = pack_documents(docs, path, capacity=256, with_ids=True).collect()
    library = __import__("tokenizers").Tokenizer.from_file(os.path.expandvars(path))
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t in texts.items():
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 1]
        assert b"".join(x for _, x in sorted(pieces[i])) == np.array(ids, "<u4").tobytes()
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert pack_documents(none, path).count() == 0
    assert sorted(sum(x) for x in ([[8, 7, 6, 5, 4][i] for i in s] for s in difference([8, 7, 6, 5, 4], 2))) == [14, 16]


def test_shards_are_gapless_and_grow_by_one(docs, texts, none):
    few, more = ({r.doc_id: r for r in shuffle_into_shards(docs, n, bucket_bytes=5000).collect()} for n in (4, 5))
    assert few.keys() == texts.keys() and all(few[i].text == texts[i] for i in texts)
    slots = collections.defaultdict(list)
    for r in few.values():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(more[i].shard in (few[i].shard, 4) for i in texts)
    assert shuffle_into_shards(none, 4).count() == 0


def test_toxicity_on_held_out_rows(spark, none):
    # Invented training rows: two marker words stand for insults.
    rng = random.Random(2)
    rows = []
    for i in range(1500):
        w = ["".join(rng.choices("abcdefghijklmnop", k=3)) for _ in range(rng.randrange(5, 80))]
        if i % 4 == 0:
            w[rng.randrange(len(w))] = rng.choice(["badmarker", "worsemarker"])
        rows.append((i, " ".join(w), int(i % 4 == 0)))
    df = spark.createDataFrame(rows + [(9000, None, 1), (9001, "", 0)], "doc_id int, text string, toxic int")
    lexicon = fit(df.where("doc_id < 1000"))
    scored = score_toxicity(df, lexicon).where("doc_id between 1000 and 1499 or doc_id >= 9000").collect()
    assert [(r.text, r.score) for r in scored if r.doc_id < 9000 and (r.score >= 0.5) != bool(r.toxic)] == []
    assert all(0 <= r.score < 0.5 for r in scored if r.doc_id >= 9000)
    # Stray marker words do not add up in long texts; the same words close together do count.
    stray = [" ".join(["abc"] * 2000 + ["badmarker"]) for _ in range(40)]
    assert [lexicon.probability(" ".join(stray[:n])) < 0.5 for n in (10, 20, 40)] == [True] * 3
    assert lexicon.probability(" ".join([*stray[:10], "badmarker " * 9])) >= 0.5
    assert score_toxicity(none, fit(none.withColumnRenamed("n_words", "toxic").selectExpr("text", "1 toxic"))).count() == 0


def test_label_sample_is_bounded_and_sound(spark, docs, none):
    labels = spark.createDataFrame([(i, i % 2) for i in range(10, 40)] + [(41, None), (42, 7), (None, 1)], "doc_id long, toxic int")
    assert labelled_sample(docs, labels).count() == 30
    few = labelled_sample(docs, labels, most=12)
    assert few.columns == ["text", "toxic"] and few.count() == 12
    assert sorted(few.collect()) == sorted(labelled_sample(docs, labels, most=12).collect())
    assert labelled_sample(none, labels).count() == 0


def test_segments_are_the_best_ones():
    assert segments([0, 2, 9], [2.0, 2.0, 3.0], -1.0) == [(3.0, 0, 2), (3.0, 9, 9)]
    assert segments([], [], -1.0) == []
    # A text full of stray words takes time in proportion to them, not to their square.
    began = time.process_time()
    places = list(range(0, 600_000, 20))
    assert segments(places, [2.0] * 30_000, -1.0) == [(2.0, i, i) for i in places]
    assert time.process_time() - began < 5


def test_full_cells_are_dealt_out_in_bounded_parts(spark):
    visits = spark.range(3000).selectExpr("id % 2 cell", "id", "id < 1000 home")
    parts = in_parts(visits, chunk=100, guests=200).collect()
    sizes = collections.Counter((r.cell, r.chunk, r.block, r.home) for r in parts)
    assert max(n for k, n in sizes.items() if k[3]) < 200 and max(n for k, n in sizes.items() if not k[3]) < 400
    places = collections.defaultdict(lambda: (set(), set()))
    for r in parts:
        places[r.cell, r.id][r.home].add((r.chunk, r.block))
    met = lambda a, b: len(places[a % 2, a][False] & places[b % 2, b][True])
    assert all(met(a, b) == 1 for a in range(0, 3000, 37) for b in range(a % 2, 1000, 14))


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 8))
    points = np.concatenate([base[i % 40] + rng.normal(size=(1, 8)) * 0.15 for i in range(400)])
    points[7] = points[3]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(900, None), (901, [0.0] * 8), (902, [1.0] * 7 + [None]), (903, [float("nan")] * 8), (904, [1.0])]
    found = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), recall=1, per_cell=20, chunk=5, guests=30).collect()}
    units = points / np.linalg.norm(points, axis=1)[:, None]
    close = units @ units.T >= 0.95
    group = np.arange(400)
    for _ in range(400):
        new = np.array([group[c].min() for c in close])
        if (new == group).all():
            break
        group = new
    assert [found[i].n_links for i in range(400)] == (close.sum(1) - 1).tolist()
    assert [found[i].component_id for i in range(400)] == group.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i, _ in odd)
    some = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), per_cell=20, chunk=5, guests=30).collect()
    links = {r.vec_id: r.n_links for r in some}
    assert all(n <= found[i].n_links for i, n in links.items()) and sum(links.values()) % 2 == 0
    assert sum(links.values()) >= 0.9 * (close.sum() - 400)
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_versions_that_each_resemble_only_the_next_are_one_group(spark):
    words = [f"w{i}" for i in range(2000)]
    texts = [(i, " ".join(words[10 * i : 10 * i + 100])) for i in range(100)]  # made-up versions of one text, in order
    found = near_duplicates(spark.createDataFrame([*texts, (500, "quite another text with words")], "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: 0 for i in range(100)} | {500: 500}


def test_many_new_words_are_encoded_in_slices():
    asked = []
    words = WordCache(lambda part: asked.append(len(part)) or [w.upper() for w in part])
    words.learn([[f"w{i}" for i in range(12_000)], ["w1", "x"]])
    assert len(words) == 12_001 and words["w11999"] == "W11999" and words["x"] == "X"
    assert sum(asked) == 12_001 and max(asked) <= 5_000


def test_looking_up_a_text_does_not_walk_through_the_known_words():
    class Counted(WordCache):
        walks = 0

        def __iter__(self):
            self.walks += 1
            return super().__iter__()

    words = Counted(lambda part: [w.upper() for w in part])
    for text in (["a", "b"], ["b", "c"], ["a"]):
        words.learn([text])
    assert words == {"a": "A", "b": "B", "c": "C"} and words.walks == 0


def test_a_lexicon_remembers_a_bounded_number_of_words():
    lexicon = Lexicon({"badmarker": 3.0}, -1.0)
    letters = str.maketrans("0123456789", "abcdefghij")
    for first in range(0, 250_000, 50_000):  # made-up words of letters, all different
        lexicon.suspicious(" ".join(f"{i:06}" for i in range(first, first + 50_000)).translate(letters))
    assert len(lexicon.known) <= KNOWN <= 200_000
    assert lexicon.suspicious("a badmarker b") == ([1], [3.0], 3)


def test_words_share_the_ids_of_their_pieces():
    stream = TokenStream("$TOKENIZER_DIR/word_bpe_49k.json", 1)
    # Made-up words, half of them with characters and special strings that need the whole tokenizer.
    rng = random.Random(3)
    parts = [*"abzABZ09'.,-_|<&$\u00e9\u00c9\u00df\u00ff\u00d7\u00f7\u00b5\u00aa\u00b2\u0130\u017f\u212a\u65e5\u0301\u00ad\u0153\u201c", "'s", "'LL", "<|endoftext|>"]
    words = ["".join(rng.choices(parts if i % 2 else parts[:17], k=rng.randrange(1, 9))) for i in range(20_000)]
    texts = [" ".join(words[i : i + 9]) for i in range(0, len(words), 9)]
    assert stream.encode(texts) == [ids + stream.end for ids in stream.whole(texts)]
    # Words that differ only in case and punctuation are encoded once.
    asked, merged = [], stream.pieces.encode
    stream.pieces.encode = lambda pieces: asked.extend(pieces) or merged(pieces)
    stream.encode(["Qwertzuiop qwertzuiop, (QWERTZUIOP) qwertzuiop..."])
    assert asked.count("qwertzuiop") == 1
