"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, folder): the documents that the stage before it
kept, and the folder of the input tables. All stages but the last return the
columns of the documents. ``run`` applies them in order and writes each
stage's result as Parquet below the session's ``spark.checkpoint.dir``, so a
lost executor costs no more than its part of one stage.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcheck.llm import corpus_jobs, jaccard_join, mixing, packing, quality_rules, secret_scan, tokens
from rowcheck.sources.workspace import checkpoint_root


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    trusted = corpus_jobs.trusted_texts(docs, corpus_jobs.table(spark, folder, "labels"))
    return quality_rules.passing(docs, quality_rules.log_ratios(docs, trusted))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents linked by at least 80 % shared 5-word shingles, keep the one with the least id."""
    return jaccard_join.without_near_copies(docs, n=5, percent=80)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    clean = secret_scan.redacted(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in an order that interleaves sources by the square root of their size."""
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens.

    Documents are packed with those they share words with. The sequences of
    documents that Spark wrote to files are numbered in the order of their first
    documents there, so they follow the mix.
    """
    files = docs.inputFiles()
    numbers = {int(m[1]) for f in files if (m := re.search(r"/part-(\d+)[^/]*$", f))}
    if not files or len(numbers) < len(files):  # the files have no order
        return packing.pack(docs, tokens.default_path()).withColumnRenamed("id", "doc_id")
    file = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    place = F.shiftleft(file, 26) + F.col("_metadata.row_index")
    return packing.pack(docs.withColumn("_place", place), tokens.default_path(), place="_place").withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("secret scans", redact_secrets),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; the packed pieces."""
    root = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = corpus_jobs.table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
