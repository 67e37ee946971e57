"""From raw documents to packed training windows.

Each stage takes the documents that the one before it kept and returns them in
the same columns; the last returns the packed pieces. ``run`` writes every
stage's result as Parquet in the session's shared checkpoint folder and reads it
back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm.frames import read_table
from tractwise.llm.ngram_join import near_duplicates
from tractwise.llm.packing import pack_documents
from tractwise.llm.quality import clean_lines
from tractwise.llm.repeated_passages import remove_repeated_passages
from tractwise.llm.toxicity import fit, labelled_sample, score_toxicity
from tractwise.session import checkpoint, ensure_checkpoint_dir


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove bad lines; drop documents that fail the base rules or lose too much."""
    # The checkpoint keeps the filter from being merged into the expressions it depends on.
    kept = checkpoint(clean_lines(docs)).where("kept")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents, as learned from the folder's labels."""
    lexicon = fit(labelled_sample(docs, read_table(spark, folder, "labels")))
    return score_toxicity(docs, lexicon).where("score < 0.5").select(docs.columns)


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    Documents without an id can't be told apart by it and all stay; rows that repeat an
    id stay or go together.
    """
    groups = near_duplicates(docs.where("doc_id IS NOT NULL"))
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that stand in an earlier document, and documents with nothing else."""
    left = remove_repeated_passages(docs).where("n_removed = 0 or kept_text <> ''")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return left.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of what is left into windows of 2048."""
    return pack_documents(docs, "$TOKENIZER_DIR/word_bpe_49k.json")


STAGES = [
    ("quality_rules", quality_rules),
    ("toxicity", toxicity),
    ("near_duplicate_groups", near_duplicate_groups),
    ("repeated_passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    out = f"{ensure_checkpoint_dir(spark)}/pipeline-{uuid.uuid4()}"
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
