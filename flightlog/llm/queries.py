"""The operators with production settings over the tables of a data folder.

Each query takes (spark, folder), reads ``<folder>/documents.parquet`` or
another table there in full, and returns one row per document or result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlog.llm import (
    importance, language, language_model, mixing, quality_classifier, quality_rules, secret_scan, sharding, simhash, token_counts,
    top_k, vector_codes, word_bpe,
)
from flightlog.llm.tables import spare_name
from flightlog.operators.broadcast import bounded_broadcast
from flightlog.session import scratch_path, store
from flightlog.sources.tables import read_table

TOKEN_LIMIT = 4096
SHARDS = 24
SHARD_FILE_BYTES = 32_000_000  # text in each file of a shard


def held_out(key: str = "doc_id") -> Column:
    """The fifth of all documents that no model learns from."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def vocabulary(name: str) -> str:
    """Path of a public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k vectors with the highest integer inner product for every twentieth vector.

    Components are scaled by 64 and floored.  Vectors that are missing or hold
    a missing or non-finite component take no part.  A component or a reported
    score that does not fit a bigint stops the query with an error.
    """
    def whole(x: Column) -> Column:
        y = F.lit(64.0) * x.cast("double")
        return F.when(F.abs(y) < 2.0**63, F.floor(y)).otherwise(F.raise_error(F.lit("a vector component does not fit a bigint")).cast("bigint"))

    vectors = read_table(spark, folder, "embeddings").where(vector_codes.usable(F.col("embedding")))
    vectors = vectors.select("vec_id", F.transform("embedding", whole).alias("vector"))
    return top_k.top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0), k)


def quality_rule_verdicts(spark: SparkSession, folder: str, policy: str = "v1") -> DataFrame:
    """Measurements, failure bits and verdict of every document under a policy."""
    ledger = quality_rules.build_ledger(read_table(spark, folder, "documents"))
    failed = ~quality_rules.passes("base")
    return ledger.select("*", failed.alias("base_failed"), (~failed & quality_rules.passes(policy)).alias("kept"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality score of every document; a fifth is held out from learning."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out())
    ranking = quality_classifier.learn(docs, labels)
    return quality_classifier.score_documents(docs, ranking).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that the mix takes of every document, all copies together, in the order of the mix."""
    rows = mixing.queue(read_table(spark, folder, "documents"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    taken = (mixing.copies() * F.col("size")).cast("bigint")
    return rows.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "finish").repartitionByRange(
        parts, "finish", "doc_id").sortWithinPartitions("finish", "doc_id")


def document_secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document, scanned once per content; a new ledger unless one is given."""
    found = secret_scan.scan(read_table(spark, folder, "documents"), ledger or scratch_path(spark, "secret-ledger"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    joined = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *[count(r.kind) for r in secret_scan.RULES], F.sha2(joined, 256).alias("base_sha256"), joined.alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth is held out from learning."""
    docs = read_table(spark, folder, "documents")
    dictionaries = language.learn_dictionaries(docs.where(~held_out()))
    found = language.identify(docs, dictionaries)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def document_shards(spark: SparkSession, folder: str, shards: int = SHARDS, path: str | None = None) -> DataFrame:
    """Write all documents as random shards alike in row count; size, checksum, shard and slot of every written row.

    The shards go to ``path``, or to a new folder beside the session's checkpoints.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 8
    crc = F.crc32(F.coalesce(F.col("text"), F.lit("")))
    # Keys may be missing or repeated; the place in its file tells each row apart.
    docs = read_table(spark, folder, "documents")
    row = spare_name(docs, "_row")
    docs = docs.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias(row))
    rows = store(docs.select(row, "doc_id", size.alias("size"), crc.alias("text_crc32")), "sizes")
    mean = rows.agg(F.avg("size")).first()[0] or 1
    written = sharding.write_shards(docs, sharding.assign_shards(rows, shards, id=row), path or scratch_path(spark, "shards"), row,
                                    file_rows=max(1, int(SHARD_FILE_BYTES / mean)), keep_key=False)
    return written.select(
        "doc_id", size.alias("size"), crc.alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document under the 32k piece vocabulary."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"), TOKEN_LIMIT)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's encoding and decoding with the 49k word vocabulary."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return word_bpe.encode_texts(docs, vocabulary("word_bpe_49k.json"))


def vector_code_errors(spark: SparkSession, folder: str) -> DataFrame:
    """A four-byte code for every vector, its error, that of all vectors with the same label, and the codebooks' digest."""
    codes, books = vector_codes.compress(read_table(spark, folder, "embeddings"), keep=("label",))
    codes = store(codes, "vector-codes")
    entries = [] if books is None else [str(v) for p in range(len(books.history)) for v in books.entries(p).ravel().tolist()]
    labels = bounded_broadcast(codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "l"))
    code = F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return codes.join(labels, F.col("label").eqNullSafe(F.col("l"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.sha2(F.lit(",".join(entries)), 256).alias("codebooks_sha256"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight and score of every document by its likeness to the benchmark texts; the tenth that is drawn has ranks."""
    return importance.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document under a language model; a seventh is held out from learning."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
    model = language_model.learn(docs.where(~F.col("held_out")))
    found = language_model.score(docs, model, ("doc_id", "held_out"))
    return found.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
