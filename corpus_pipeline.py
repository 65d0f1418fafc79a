"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All but the
last return the columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import mixing, ngram_join, packing, quality_classifier, substring_dedup
from wardline.llm.tables import read, stored, word_count


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the weakly supervised classifier rejects."""
    return quality_classifier.good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Documents are near duplicates from 80% common five-word n-grams on. Rows that share an id stay or go together.
    """
    found = ngram_join.near_duplicates(docs)
    first = found.where(F.col("component_id").eqNullSafe(F.col("doc_id"))).select(F.col("doc_id").alias("_first"))
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("_first")), "left_semi")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that were seen before; documents with nothing left go.

    A character that a cut would split goes with the passage.
    """
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text"))
    cut = substring_dedup.remove_repeats(docs.withColumn("_id", F.col("doc_id")), keep=("_id", *others))
    text = F.when(F.col("n_removed") == 0, F.col("kept").cast("string")).otherwise(_whole_characters("kept"))
    cleaned = cut.where("n_bytes = 0 OR n_removed < n_bytes").withColumn("text", text).withColumn("doc_id", F.col("_id"))
    if "n_chars" in others:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def _whole_characters(column: str):
    """The text of UTF-8 bytes, without the marks that stand for broken characters."""
    return F.replace(F.make_valid_utf8(F.col(column).cast("string")), F.lit("�"), F.lit(""))


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents so that sources weigh 3, 1, 2, repeating, by name; some come twice, some go."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    taken = mixing.mix_sources(sized, mixing.rank_weights(docs))
    return mixing.mixed_documents(docs, taken)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens, one row per piece.

    The tokenizer is byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents under ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
