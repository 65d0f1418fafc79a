"""The operators applied to the standard tables, one function of (spark, data_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import mixing, neighbours, ngram_join, packing, private_data, quality_classifier, quality_rules, sharding, substring_dedup, toxicity
from wardline.llm.tables import read, word_count


def document_shards(spark: SparkSession, data_dir: str, num_shards: int = 24) -> DataFrame:
    """All documents in shards of near-equal bytes, those of like source, language and length together.

    A document's size is its text's UTF-8 bytes plus 8 for its length field.
    ``law`` names what holds: sizes are near equal (``bytes``). ``grown_shard``
    is null, as this kind of split is made anew when the number of shards changes.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), "source", "lang"
    )
    dimensions = {
        "source": sharding.category_coordinate(F.col("source")),
        "lang": sharding.category_coordinate(F.col("lang")),
        "length": F.log2("size"),
    }
    dealt = sharding.kd_shards(docs, row_id="doc_id", size="size", dimensions=dimensions, num_shards=num_shards)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix takes of each document when sources weigh 3, 1, 2, repeating, by name.

    The mix has 150% of all words; no source gives more than twice what it has.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mixing.mix_sources(docs, mixing.rank_weights(read(spark, data_dir, "documents")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, from the labelled documents that are not held out."""
    return toxicity.score_toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def document_windows(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens, one row per piece.

    ``tokenizer`` defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_documents(read(spark, data_dir, "documents"), tokenizer)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document and whether the quality rules keep it."""
    return quality_rules.filter_quality(read(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from heuristic votes alone."""
    return quality_classifier.classify_quality(read(spark, data_dir, "documents"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents joined by links of at least 90% common three-word n-grams."""
    return ngram_join.near_duplicates(read(spark, data_dir, "documents"), words=3, percent=90)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when strings of 100 bytes seen earlier are removed."""
    cleaned = substring_dedup.remove_repeats(read(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding, by inner product."""
    return neighbours.nearest_by_product(read(spark, data_dir, "embeddings"))


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in all documents, and how many of each the rules found."""
    return private_data.private_data_report(private_data.find_private_data(read(spark, data_dir, "documents")))
