"""The corpus operators as jobs over a folder of Parquet tables; each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcheck.llm import (
    fingerprints,
    importance_resampling,
    jaccard_join,
    language_id,
    lexical_search,
    mixing,
    packing,
    quality_classifier,
    quality_rules,
    secret_scan,
    suffix_dedup,
    suffix_tree,
    tokens,
    toxicity,
)


MARKS = 1 << 26  # 8 MB when all parts of the table are in use


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(parts: int) -> Column:
    """Which of ``parts`` equal parts a document belongs to, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: how many of each known form, a digest of those, and all spans."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    base = secret_scan.KINDS[:3]
    return secret_scan.with_secrets(docs).select(
        "doc_id",
        *(secret_scan.count_of("secrets", kind).alias(f"n_{kind}") for kind in base),
        F.sha2(secret_scan.span_text("secrets", base), 256).alias("base_sha256"),
        secret_scan.span_text("secrets").alias("spans"),
        secret_scan.count_of("secrets", "entropy").alias("n_entropy"),
    )


def _without_held_out(df: DataFrame) -> DataFrame:
    return df.where(~F.coalesce(fold(3) == 1, F.lit(False)))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from labelled ones outside the held-out third."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = quality_classifier.train(_without_held_out(docs), _without_held_out(table(spark, folder, "labels")))
    scored = quality_classifier.with_quality(docs, model)
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from confirmed toxic and unlabelled ones outside the held-out third."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(_without_held_out(docs), _without_held_out(table(spark, folder, "labels")))
    scored = toxicity.with_toxicity(docs, model)
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def trusted_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All documents that labels call good.

    Labels grow with the documents, so they are joined by a shuffle at every
    size. Most other documents are left out before that by a table of
    ``MARKS`` bits, one of which each good id sets."""
    good = labels.where("quality = 1").select("doc_id").distinct()
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))
    part, place = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    marks = good.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(place).alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    likely = docs.join(F.broadcast(marks), part == F.col("_part")).where(F.getbit(byte, (place % 8).cast("int")) == 1)
    return likely.select(*docs.columns).join(good.hint("merge"), "doc_id").select(*docs.columns)  # a semi join would be moved below the filter


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's rule counts and verdict; trusted text is all that labels call good."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    ratios = quality_rules.log_ratios(docs, trusted_texts(docs, table(spark, folder, "labels")))
    return quality_rules.with_rules(docs, ratios).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "target_score"
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint beside that of an edit, whose second half comes from the next document."""
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = fingerprints.with_fingerprint(docs, "text", "own")
    docs = fingerprints.with_next_text(docs.withColumn("body", F.struct("text", "own")), "doc_id", "body", "next").drop("body")
    size = F.length("text")
    kept = F.substring(F.col("text"), F.lit(1), size - F.floor(size / 2).cast("int"))
    docs = docs.withColumn("edited", F.concat(kept, F.substring(F.col("next.text"), F.lit(1), F.floor(size / 2).cast("int"))))
    docs = fingerprints.with_fingerprint(docs, "edited", "changed")
    return docs.select(
        "doc_id",
        size.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("own")).alias("fingerprint"),
        fingerprints.as_text(F.col("changed")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        fingerprints.likeness(F.col("own"), F.col("next.own")).alias("near_next"),
    )


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by links of at least 85 % shared 4-word shingles."""
    return jaccard_join.alike(table(spark, folder, "documents"), n=4, percent=85).withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a mix that weighs sources by the square root of their size."""
    return mixing.mix_plan(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in sequences of at most 1024 tokens."""
    pieces = packing.pack(table(spark, folder, "documents"), tokens.default_path())
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document, learnt from nine tenths of them."""
    held_out = F.coalesce(fold(10) == 0, F.lit(False))
    docs = table(spark, folder, "documents").select("doc_id", "text", (~held_out).alias("training"))
    scores = suffix_tree.scored(docs).withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", (fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document less the passages of 100 bytes or more that occur earlier in the corpus."""
    cut = suffix_dedup.without_repeats(table(spark, folder, "documents"))
    return cut.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the longer documents, drawn by how much they look like the benchmark."""
    return importance_resampling.resampled(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from those outside the held-out quarter."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold(4) == 2
    model = language_id.train(docs.where(~F.coalesce(held_out, F.lit(False))))
    told = language_id.with_language(docs.drop("lang"), model)
    return told.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score", "language.accepted")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """For every benchmark item the ten documents that its words rank highest."""
    return lexical_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
