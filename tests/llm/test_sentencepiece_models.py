"""SentencePiece models of both kinds, against the original library."""

import struct

import pytest

from tractwise.llm.sentencepiece_codec import Codec, decode_ids, encode_texts


def field(number: int, value) -> bytes:
    """One protobuf field: bytes, a whole number or a float."""
    if isinstance(value, bytes):
        return bytes([number << 3 | 2, len(value)]) + value
    return bytes([number << 3 | 5]) + struct.pack("<f", value) if isinstance(value, float) else bytes([number << 3, value])


@pytest.fixture(scope="module")
def unigram(tmp_path_factory):
    """A unigram model made up for the test."""
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), ("▁", -3.0, 1), ("a", -3.5, 1), ("b", -3.6, 1), ("ab", -4.0, 1), ("▁a", -4.5, 1), ("ba", -5.0, 1), ("▁ab", -9.0, 1)]
    data = b"".join(field(1, field(1, p.encode()) + field(2, s) + field(3, kind)) for p, s, kind in pieces)
    path = tmp_path_factory.mktemp("models") / "unigram.model"
    path.write_bytes(data + field(2, field(3, 1)) + field(3, field(3, 1) + field(4, 0) + field(5, 1)))
    return str(path)


@pytest.mark.parametrize("kind", ["unigram", "bpe"])
def test_ids_equal_the_librarys(spark, unigram, kind):
    path = unigram if kind == "unigram" else "$TOKENIZER_DIR/piece_bpe_32k.model"
    texts = ["ab", "abab ba", "a b  ab", " a", "b ", "", "▁ a", "a▁b ab", "a\nb"] + (["İ ▁ x", "日本 \x00"] if kind == "bpe" else [])
    library = Codec(path).check
    rows = spark.createDataFrame(list(enumerate([*texts, None])), "id int, text string")
    for r in decode_ids(encode_texts(rows, path), path).collect():
        text = r.text or ""
        assert r.ids == library.encode(text)
        assert r.decoded == library.decode(r.ids)
