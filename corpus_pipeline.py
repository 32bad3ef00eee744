"""From raw documents to an encoded training mix, stage by stage.

Every stage takes (spark, docs, folder) and returns the documents that the next
one gets; ``run`` writes each result as Parquet in the session's shared folder
and reads it again, so a later stage never repeats the work of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlog.llm import mixing, quality_rules, secret_scan, simhash, word_bpe
from flightlog.llm.queries import vocabulary
from flightlog.llm.tables import spare_name
from flightlog.session import scratch_path
from flightlog.sources.tables import read_table


def pass_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return quality_rules.keep_passing(docs, "v1")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_first(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and n_chars brought up to date."""
    found = secret_scan.scan(docs, scratch_path(spark, "secret-ledger"))
    blob = spare_name(docs, "_blob")  # also marks the rows with a secret
    flagged = found.where(F.size("spans") > 0).select(F.col("blob").alias(blob)).distinct()
    rows = docs.join(flagged, secret_scan.content_address(F.col("text")) == F.col(blob), "left")
    length = F.when(F.col(blob).isNotNull(), F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    rows = secret_scan.redact(rows, F.col(blob).isNotNull()).withColumn("n_chars", length)
    return rows.select(*[F.col(f"`{c}`") for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in mixed order, sources near their target shares; a document taken twice has two rows."""
    return mixing.mix(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids, their count and digests for every document, without the text."""
    return word_bpe.encode_texts(docs, vocabulary("word_bpe_49k.json"), ids=True)


STAGES = [
    ("quality rules", pass_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", redact_secrets),
    ("source mix", mix_sources),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
