"""One entry point per corpus job: a function of (spark, folder) that returns digests.

The folder holds ``documents``, ``labels`` and ``embeddings`` as Parquet tables.
Tokenizer files are read from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm.frames import read_table
from tractwise.llm.importance import resample
from tractwise.llm.ngram_join import near_duplicates
from tractwise.llm.packing import pack_documents
from tractwise.llm.quality import clean_lines
from tractwise.llm.repeated_bytes import remove_repeated_bytes
from tractwise.llm.repeated_passages import remove_repeated_passages
from tractwise.llm.sentencepiece_codec import decode_ids, encode_texts
from tractwise.llm.sharding import shard_of, shuffle_into_shards
from tractwise.llm.source_audit import audit_sources
from tractwise.llm.token_counts import count_tokens
from tractwise.llm.toxicity import fit, labelled_sample, score_toxicity
from tractwise.llm.vector_links import link_vectors
from tractwise.llm.web_archives import read_archives, write_archives
from tractwise.session import ensure_checkpoint_dir


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and the verdict of line-first cleaning for every document."""
    judged = clean_lines(_texts(spark, folder))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "lost_share")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    counted = count_tokens(_texts(spark, folder), "$TOKENIZER_DIR/byte_bpe_50k.json")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 20 words that stand earlier."""
    left = remove_repeated_passages(_texts(spark, folder))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def byte_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 400-byte strings that occur elsewhere."""
    left = remove_repeated_bytes(_texts(spark, folder))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of every document by a SentencePiece model, and whether they decode to its text."""
    model = "$TOKENIZER_DIR/piece_bpe_32k.model"
    coded = decode_ids(encode_texts(_texts(spark, folder), model), model)
    same = F.col("decoded") == F.translate(F.coalesce("text", F.lit("")), "▁", " ")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.xxhash64("ids").alias("ids_hash"), same.alias("round_trip"))


def token_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in windows of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), "$TOKENIZER_DIR/word_bpe_49k.json")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and the place in it of every document, for 40 shards and for one more."""
    sharded = shuffle_into_shards(_texts(spark, folder), shards=40)
    body = F.coalesce("text", F.lit(""))
    return sharded.select(
        "doc_id",
        (F.octet_length(body) + 16).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        shard_of(F.col("doc_id"), 41).alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels is held out of the fit."""
    docs, labels = _texts(spark, folder), read_table(spark, folder, "labels").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lexicon = fit(labelled_sample(docs, labels.where(~held_out)))
    scored = score_toxicity(docs, lexicon)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(_texts(spark, folder))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.95 or more."""
    return link_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and return what the archives say of each page."""
    archives = f"{ensure_checkpoint_dir(spark)}/archives-{uuid.uuid4()}"
    write_archives(read_table(spark, folder, "pages").select("page_id", "url", "html"), archives)
    read = read_archives(spark, archives, with_data=False).where("last")
    return read.select(
        F.col("key").cast("long").alias("page_id"),
        F.col("size_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
        (F.col("digest_so_far") == F.col("declared_digest")).alias("intact"),
    )


def target_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they resemble the benchmark's texts."""
    drawn = resample(_texts(spark, folder), read_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How each source's words differ from those of the others and of its language."""
    return audit_sources(read_table(spark, folder, "documents").select("lang", "source", "text"))
