"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir), works on all that the stage before
it kept, and returns a DataFrame. All but the last return the columns of the
documents table: doc_id, text, lang, source, n_chars.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bakeline.llm import mixing, packing, quality, repeats, simhash
from bakeline.llm.shared import documents, pinned


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    scored = quality.with_scores(docs, quality.quality_scorer(docs, labels), "quality_score_")
    return scored.where(F.col("quality_score_") >= 0.3).drop("quality_score_")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each SimHash group: three-word shingles, three bits."""
    return simhash.keep_one_of_each(docs, shingle=3, distance=3)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut strings of 240 bytes, about 40 words, that occur more than once."""
    cut = repeats.without_repeats(docs, length=240, as_text=True)
    text = F.when(F.col("n_removed_") > 0, F.col("kept_")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents until each source has its share of words."""
    return mixing.mixed(docs, weights=(1, 2, 3), limit=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack their ids into sequences of 4096."""
    return packing.packed_ids(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeats),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing each one's result."""
    docs = documents(spark, data_dir)
    for _, stage in STAGES:
        docs = pinned(stage(spark, docs, data_dir))
    return docs
