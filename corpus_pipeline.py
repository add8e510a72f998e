"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before has kept and writes its
result to the shared folder, so a lost executor costs no more than its stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import bpe, mixing, outliers, secret_tagger, simhash
from fleetlake.llm.common import corpus_table, stored
from fleetlake.llm.jobs import tokenizer_file


def with_ids(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose ids are in ``kept``.

    Both sides are always dealt out by id: the ids of a corpus grow with it, so a
    plan that sends them to every task would hold for small inputs only.
    """
    return docs.join(kept.hint("merge"), "doc_id", "left_semi")


def keep_regular(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that the quality rules reject, and rows without an id."""
    kept = stored(outliers.quality_rules(docs).where("kept").select(F.col("id").alias("doc_id")).distinct(), "kept")
    return with_ids(docs, kept)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest id; of repeated rows keep one."""
    groups = simhash.near_duplicates(docs, shingle=3, max_bits=2).where("id = component")
    kept = stored(groups.groupBy(F.col("id").alias("doc_id")).agg(F.count(F.lit(1)).alias("times")), "kept")
    once = with_ids(docs, kept.where("times = 1"))
    repeated = docs.join(kept.where("times > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(repeated)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts by a mask."""
    masked = secret_tagger.mask_secrets(docs, secret_tagger.train(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def balance_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and drop documents so that all sources have the same share, in random order."""
    return mixing.mix(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, packed as little-endian unsigned 32-bit integers."""
    return bpe.encode(docs, tokenizer_file()).select(
        F.col("id").alias("doc_id"), (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_regular),
    ("near copies", keep_one_of_copies),
    ("secrets", mask_secrets),
    ("source mix", balance_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``."""
    docs = corpus_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
