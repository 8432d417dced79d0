"""The quality rules against a plain Python version, and the pipeline's stages on odd rows."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rowcheck.llm import corpus_jobs, mixing, quality_rules

CLASHING = "doc_id long, text string, n_words string, _words string, _slot string, slot string, kept string, source string, lang string, n_chars long"


def made_up(seed: int, n: int, letters: str = "abcdefg") -> str:
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(list(letters), 3)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: null, empty, repeated lines and words, marks, one very long text; columns named like the operators' own."""
    repeated = made_up(3, 9)
    texts = [None, "", " \n\t\n", "one two", "x " * 40, f"{repeated} tail {repeated}", "a b\n\na b\n c \n c \n", "# é* $% && <a|b>\n" * 3 + made_up(4, 12),
             made_up(5, 60_000), *(made_up(k, 40) for k in range(20, 60)), *(made_up(k, 40, "tuvwxyz") for k in range(60, 80))]
    rows = [(i, t, "1", "2", "3", "4", "5", ["a", "b", None][i % 3], "en", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, CLASHING).repartition(3).cache()


def test_counts_score_and_verdict_equal_plain_python(spark, docs):
    ratios = quality_rules.log_ratios(docs, docs.where("doc_id between 20 and 45"))
    got = {r.doc_id: r for r in quality_rules.with_rules(docs, ratios).collect()}
    pool = sorted({w for r in docs.collect() for w in re.findall(r"[^\x20\x09-\x0D]+", r.text or "")})
    hashed = spark.createDataFrame([(w,) for w in pool], "w string").select("w", F.xxhash64("w")).collect()
    hashes = {r[0]: r[1] for r in hashed}
    small = [r for r in docs.collect() if len(r.text or "") < 10_000]
    pairs = sorted({(a, b) for r in small for ws in [re.findall(r"[^\x20\x09-\x0D]+", r.text or "")] for a, b in zip(ws, ws[1:], strict=False)})
    paired = spark.createDataFrame([(a, b, hashes[a], hashes[b]) for a, b in pairs], "a string, b string, x long, y long").select("a", "b", F.xxhash64("x", "y")).collect()
    pair_hash = {(r[0], r[1]): r[2] for r in paired}
    for r in small:
        text, own = r.text or "", got[r.doc_id]
        ws = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(ws[i : i + 5]) for i in range(len(ws) - 4)]
        again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        buckets = [hashes[w] % len(ratios) for w in ws] + [pair_hash[p] % len(ratios) for p in zip(ws, ws[1:], strict=False)]
        score = sum(ratios[b] for b in buckets) / max(1, len(buckets))
        failed = len(ws) < 10 or 100 * len(again) > 20 * len(ws)
        assert (own.n_words, own.word_chars, own.n_symbols) == (len(ws), sum(map(len, ws)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (own.n_dup_lines, own.n_repeat_words, own.base_failed) == (len(lines) - len(set(lines)), len(again), failed)
        assert own.target_score == pytest.approx(score) and own.kept == (not failed and own.target_score >= quality_rules.THRESHOLD)
    assert got[8].n_words == 60_000 and {r.kept for r in got.values()} == {True, False}


def test_stages_return_the_columns_of_their_input(docs):
    rows = {r.doc_id: r for r in docs.collect()}
    ratios = quality_rules.log_ratios(docs, docs.where("doc_id between 20 and 45"))
    kept = quality_rules.passing(docs, ratios)
    want = {r.doc_id for r in quality_rules.with_rules(docs, ratios).collect() if r.kept is True}
    assert kept.columns == docs.columns and {r.doc_id: r for r in kept.collect()} == {i: rows[i] for i in want}
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns and {r.doc_id: r for r in mixed.collect()} == rows and mixed.count() == len(rows)


def test_trusted_texts_are_those_labelled_good(spark, docs):
    labels = spark.createDataFrame([(3, 1), (4, 0), (5, None), (6, 1), (6, 1), (None, 1), (999, 1)], "doc_id long, quality int")
    assert sorted(r.doc_id for r in corpus_jobs.trusted_texts(docs, labels).collect()) == [3, 6]
    assert corpus_jobs.trusted_texts(docs, labels.limit(0)).count() == 0


def test_pipeline_on_odd_rows(spark, docs, tmp_path):
    """Copies leave one document; every kept document is packed whole; a key is masked. The key is made up for this test."""
    key = "q7Xp2LmZ9vRt4KsW8nBd3YhF"
    long = made_up(1, 80)
    extra = [(1000, long), (1001, long), (1002, long + " end"), (1003, made_up(2, 50) + f" {key} " + made_up(7, 10))]
    rows = docs.unionByName(spark.createDataFrame([(i, t, *"12345", "a", "en", len(t)) for i, t in extra], CLASHING))
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    good = rows.where("doc_id between 20 and 45 or doc_id >= 1000").select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    good.write.parquet(f"{tmp_path}/labels.parquet")
    stage, names = rows, rows.columns
    for name, apply in corpus_pipeline.STAGES[:3]:
        stage = apply(spark, stage, str(tmp_path))
        assert stage.columns == names, name
    ids = {r.doc_id: r.text for r in stage.collect()}
    assert {1000, 1003} <= set(ids) and not {0, 1, 2, 3, 1001, 1002} & set(ids)
    assert key not in ids[1003] and "[secret]" in ids[1003]
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(packed.doc_id) == set(ids) and (packed.groupby("doc_id").length.sum() == packed.groupby("doc_id").doc_tokens.first()).all()


def test_pipeline_without_documents(spark, docs, tmp_path):
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
