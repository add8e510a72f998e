"""Corpus jobs of ``(spark, root)``: each applies one operator to its whole table and reports digests."""

from __future__ import annotations

import os
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import (attention_lm, bpe, mixing, outliers, quality_gam, secret_tagger, simhash, token_records,
                           vector_search, warc, whitening)
from fleetlake.llm.common import corpus_table, drop_at_exit, holdout
from fleetlake.session import scratch_path


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    coded = bpe.encode_and_decode(corpus_table(spark, root, "documents"), tokenizer_file())
    return coded.select(F.col("id").alias("doc_id"), (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


END_ID = 1
"""Token id that ends each document in the record files."""


def token_record_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids as record files, and report each document as read back from them."""
    path = scratch_path(spark, "token-records")
    token_records.write_records(corpus_table(spark, root, "documents"), tokenizer_file(), path, end_id=END_ID)
    index = token_records.index_records(spark, path, f"{path}-index")
    drop_at_exit(spark, path)
    drop_at_exit(spark, f"{path}-index")
    return index.select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies that it belongs to."""
    found = simhash.near_duplicates(corpus_table(spark, root, "documents"), shingle=3, max_bits=2)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    judged = outliers.quality_rules(corpus_table(spark, root, "documents"))
    return judged.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "distance")


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labelled documents outside the held-out fold."""
    docs, labels = corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels")
    held_out = holdout(F.col("doc_id"), 4, 2)
    model = quality_gam.train(docs, labels.where(~held_out))
    return (quality_gam.score(docs, model).withColumnRenamed("id", "doc_id")
            .select("doc_id", held_out.alias("held_out"), "score", "predicted"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts and digest of what the plain patterns find, and all spans."""
    docs = corpus_table(spark, root, "documents")
    found = secret_tagger.find_secrets(docs, secret_tagger.train(docs))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("spans", lambda s: s["kind"] != "tagged")
    counts = map(count, secret_tagger.KINDS[:3])
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """All documents, repeated so that every source has the same share, in random order."""
    return mixing.mix(corpus_table(spark, root, "documents"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all other vectors."""
    return vector_search.top_k(corpus_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's 32 leading components, uncorrelated and with variance 1 over all vectors."""
    vectors = corpus_table(spark, root, "embeddings")
    return whitening.whiten(vectors, whitening.fit(vectors)).select(
        F.col("id").alias("vec_id"), "component", "n", F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", "explained", "identity_error")


def listed_ids(members: DataFrame, group_col: str, id_col: str) -> DataFrame:
    """SHA-256 of each group's ids in ascending order, in decimal and joined by commas, as ``ids_sha256``.

    A group of any size runs through its task as a stream.
    """
    def digest(batches):
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        for group, ids in groupby(rows, lambda r: r[0]):
            found = sha256(str(next(ids)[1]).encode())
            for _, i in ids:
                found.update(b",%d" % i)
            yield pa.RecordBatch.from_arrays([pa.array([group], pa.binary()), pa.array([found.hexdigest()])], names=[group_col, "ids_sha256"])

    return (members.select(group_col, id_col).repartition(group_col).sortWithinPartitions(group_col, id_col)
            .mapInArrow(digest, f"{group_col} binary, ids_sha256 string"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives, and report every capture as read back from them.

    The pages carry no time of capture; their ids stand for its order.
    """
    path = scratch_path(spark, "archives")
    warc.write_archives(corpus_table(spark, root, "pages"), path, F.timestamp_seconds("page_id"))
    drop_at_exit(spark, path)
    return warc.capture_history(spark, path).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured")


def document_log_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document by the attention model and by plain word counts.

    Both learn from the documents outside the held-out fold.
    """
    docs = attention_lm.with_ids(corpus_table(spark, root, "documents"), tokenizer_file()).withColumnRenamed("id", "doc_id")
    held_out = holdout(F.col("doc_id"), 7, 2)
    model = attention_lm.train(docs.where(~held_out), tokenizer_file(), ids_col="ids")
    return (attention_lm.score(docs, model, ids_col="ids").withColumnRenamed("id", "doc_id")
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                    "base_score", "score"))
