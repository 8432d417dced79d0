"""The corpus operators on small invented rows, against plain Python versions of what they compute."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowcheck.llm import corpus_jobs, fingerprints, jaccard_join, mixing, packing, quality_classifier, quality_rules, secret_scan, suffix_dedup, suffix_tree, tokens, toxicity
from rowcheck.llm.features import TRAINING_FEATURES, sample_features, style_ngrams, word_stems

SCHEMA = "doc_id long, text string, source string, secrets string"


def made_up(seed: int, n: int) -> str:
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(list("abcdefg"), 4)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: null, empty, short, long, copies, near copies and repeated words; a column with a clashing name."""
    long = made_up(1, 400)
    texts = [None, "", " \t\n", "one", "one", long, long, long.replace("a", "A"), long + " tail", made_up(2, 300) + " " + long[:500],
             "same " * 120, made_up(3, 3000), "Grüße 𝒳 aus Köln\nGrüße 𝒳 aus Köln", *(made_up(k, 60) for k in range(10, 40))]
    rows = [(i, t, ["a", "b", None][i % 3], "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def words(text: str) -> list[str]:
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]


def test_secret_spans(spark):
    # all credentials are made up for this test
    unknown = "q7Xp2LmZ9vRt4KsW8nBd3YhF"
    rows = [(1, f"api_key = '{unknown}' end"), (2, f"see {unknown} there"), (3, "token=abc"), (4, None), (5, "id 123e4567-e89b-12d3-a456-426614174000"), (6, "AKIA" + "B7" * 8),
            (7, f"example_db_key={unknown}"), (8, f"example_{unknown}")]
    found = secret_scan.with_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = {r.doc_id: r.s for r in found.select("doc_id", secret_scan.span_text("secrets").alias("s")).collect()}
    assert spans == {1: "assign:0:35", 2: "entropy:4:28", 3: "", 4: "", 5: "", 6: "access:0:20", 7: "entropy:15:39", 8: ""}
    assert {r.doc_id: r.text for r in secret_scan.redacted(found).collect()}[2] == "see [secret] there"


def test_repeated_passages(docs, texts):
    out = {r.id: r for r in suffix_dedup.without_repeats(docs).collect()}
    seen = set()
    for i, text in sorted(texts.items()):
        raw = text.encode()
        gone = np.zeros(len(raw), bool)
        for s in range(len(raw) - 99):
            gone[s : s + 100] |= raw[s : s + 100] in seen
            seen.add(raw[s : s + 100])
        kept = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        assert (bytes(out[i].kept), out[i].n_removed) == (kept, int(gone.sum())), i


def test_near_copies(docs, texts):
    out = {r.id: r for r in jaccard_join.alike(docs, n=4, percent=85).collect()}
    sets = {}
    for i, text in texts.items():
        w = words(text.lower())
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    name = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    name[a] = name[b] = min(name[a], name[b])
    assert {i: (r.n_shingles, r.component_id) for i, r in out.items()} == {i: (len(sets[i]), name[i]) for i in sets}
    kept = jaccard_join.without_near_copies(docs, n=4, percent=85)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(name.values())


def test_rule_counts(docs, texts):
    ratios = quality_rules.log_ratios(docs, docs.where("doc_id > 12"))
    judged = {r.doc_id: r for r in quality_rules.with_rules(docs, ratios).collect()}
    for i, text in texts.items():
        w = words(text)
        windows = [tuple(w[k : k + 5]) for k in range(len(w) - 4)]
        often = Counter(windows)
        again = {p for k, x in enumerate(windows) if often[x] > 1 for p in range(k, k + 5)}
        assert (judged[i].n_words, judged[i].n_repeat_words) == (len(w), len(again))
    passing = quality_rules.passing(docs, ratios)
    assert {r.doc_id for r in passing.collect()} == {i for i, r in judged.items() if r.kept}


def test_all_good_texts_are_trusted(spark):
    ids = spark.range(30_000).select(F.col("id").alias("doc_id"))
    labels = ids.withColumn("quality", (F.col("doc_id") % 10 != 0).cast("int"))
    assert corpus_jobs.trusted_texts(ids, labels.unionAll(labels)).count() == 27_000


def test_fingerprints(docs, texts):
    order = sorted(texts, reverse=True)
    after = {r.doc_id: r["next"] for r in fingerprints.with_next_text(docs, "doc_id", "text", "next").collect()}
    assert {i: t or "" for i, t in after.items()} == {a: texts[b] for a, b in zip(order, order[1:] + order[:1], strict=True)}
    prints = {r.doc_id: r.p for r in fingerprints.with_fingerprint(docs, "text", "p").collect()}
    assert prints[5] == prints[6] and not prints[0] and len(prints[3]) == 1
    assert len({e >> 26 for e in prints[5]} & {e >> 26 for e in prints[8]}) > 0.9 * len(prints[5])


def test_mix_keeps_to_the_weights(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 7, "big").when(F.col("id") % 10 < 9, "mid").alias("source"))
    weights = {"big": 0.5, "mid": 0.3, None: 0.2}
    plan = mixing.mix_plan(rows, weights, block_rows=10).toPandas().sort_values(["slot", "number"])
    assert len(plan) == 6000 and (plan.release <= plan.slot).all() and (plan.slot < plan.deadline).all()
    for upto in range(1, 100):  # before any source has run out
        have = plan[plan.slot < upto].groupby(plan.source.fillna("none")).block.nunique()
        assert all(abs(have.get(s or "none", 0) - upto * w) < 1 for s, w in weights.items())


@pytest.mark.parametrize("sources", [3, 20, 250])
def test_long_mixes_of_many_sources_keep_to_the_given_weights(sources):
    weights = {"big": 0.5} | {f"s{k}": 0.5 * (k + 1) ** 0.5 / sum((j + 1) ** 0.5 for j in range(sources - 1)) for k in range(sources - 1)}
    blocks = {s: 1 + int(20_000 * w * (1 + k % 3)) for k, (s, w) in enumerate(weights.items())}
    order = mixing.block_order(blocks, weights).to_pandas()
    assert order.slot.tolist() == list(range(sum(blocks.values()))) and order.groupby("_source")._block.nunique().to_dict() == blocks
    assert (order.release <= order.slot).all() and (order.slot < order.deadline).all()
    steps = np.arange(1, 20_000)  # before any source has run out
    for s, w in weights.items():
        have = np.cumsum(order._source == s)[: len(steps)]
        assert np.abs(have - steps * w / sum(weights.values())).max() < 1


def test_sources_without_weight_come_last():
    order = mixing.block_order({"a": 3, None: 2, "b": 2}, {"a": 1, None: 0.5, "b": 0})
    assert order["_source"].to_pylist()[-2:] == ["b", "b"] and order["slot"].to_pylist() == list(range(7))
    assert mixing.block_order({}, {}).num_rows == 0


def test_packing_is_an_exact_round_trip(docs, texts):
    pieces = packing.pack(docs, tokens.default_path()).toPandas().sort_values(["id", "start"])
    encode = tokens.tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).encode_ordinary
    for i, own in pieces.groupby("id"):
        assert np.frombuffer(b"".join(own.tokens), "<u4").tolist() == [*encode(texts[i]), 0]
    filled = pieces.groupby("sequence_id").length.sum()
    assert pieces.id.nunique() == len(texts) and filled.max() <= 1024 and (filled < 1024).sum() <= 1


def test_sequences_hold_documents_on_one_subject(spark, monkeypatch):
    """Made-up texts on 40 subjects, many more than a shard holds."""
    monkeypatch.setattr(packing, "SHARD_DOCUMENTS", 100)
    encoding, draw = tokens.tokenizer(tokens.default_path()), np.random.default_rng(5)
    words = [w for w in (encoding.decode([t]) for t in range(2000, 20_000)) if re.fullmatch(" [a-z]{4,}", w)]
    subjects, common = [words[30 * k : 30 * k + 30] for k in range(1, 41)], words[:30]
    rows = [(i, "".join([*draw.choice(subjects[i % 40], 40), *draw.choice(common, 20)]), 5000 - i) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place long")
    pieces = packing.pack(docs, tokens.default_path(), place="place").toPandas()
    assert pieces.id.nunique() == 2000 and (pieces.groupby("id").length.sum() == pieces.groupby("id").doc_tokens.first()).all()
    together = pieces.groupby("sequence_id").id.agg(lambda ids: (ids % 40).value_counts(normalize=True).iloc[0])
    assert together.mean() > 0.6
    first = pieces[pieces.offset == 0]
    assert first.sequence_id.is_unique and (first.sequence_id // 2**20 == 5000 - first.id).all()


def test_long_documents_are_compared_as_a_whole():
    subject, other, end = np.arange(100, 108), np.arange(200, 208), np.array([1, 2])
    texts = [np.append(subject, end), np.append(other, end), np.append(other, end + 2), np.append(subject, end + 4), *(np.arange(k, k + 10) for k in (300, 400, 500))]
    opened = packing.fill_sequences(texts, [8] * 7, 4)[0]
    assert opened == [(0, 8, 2), (3, 8, 2)]


def test_likelihoods_add_up(spark):
    rows = [(1, "a b", True), (2, "a c", True), (3, "a zz", False), (4, None, False)]
    out = {r.id: r for r in suffix_tree.scored(spark.createDataFrame(rows, "doc_id long, text string, training boolean")).collect()}
    base = {w: np.log10((c + 0.1) / (6 + 0.1 * 5)) for w, c in {"a": 2, "b": 1, "end": 2, "zz": 0}.items()}
    assert out[1].base_score == pytest.approx(base["a"] + base["b"] + base["end"])
    assert (out[3].n_tokens, out[3].n_known, out[3].train_tokens) == (3, 2, 6)
    assert out[3].base_score == pytest.approx(base["a"] + base["zz"] + base["end"]) and out[3].score < out[1].score < 0


def features_of(extract, texts: list[str]):
    raw = [t.encode() for t in texts]
    return extract(np.frombuffer(b"".join(raw), np.uint8), np.append(0, np.cumsum([len(r) for r in raw])))


def test_quality_model_tells_held_out_texts_apart(spark):
    good = [made_up(k, 50) + "." for k in range(120)]
    bad = [made_up(500 + k, 50).upper().replace(" ", "!! ") for k in range(120)]
    model = quality_classifier.fit(features_of(style_ngrams, good[:80] + bad[:80]), np.repeat([1.0, 0.0], 80))
    rows = spark.createDataFrame([(t, y) for y, part in ((1, good[80:]), (0, bad[80:])) for t in part] + [(None, None)], "text string, y int")
    scores = quality_classifier.with_quality(rows, model).collect()
    assert all((r.score >= 0.5) == (r.y == 1) for r in scores if r.y is not None) and all(0 <= r.score <= 1 for r in scores)


def test_training_samples_are_bounded_in_features(spark):
    """One made-up text has more different words than a training text may give."""
    rows = spark.createDataFrame([(" ".join(f"w{k}" for k in range(20_000)), 1), ("one two", 0), (None, 0)], "text string, label int")
    found, labels = sample_features(rows, word_stems)
    assert sorted(zip(map(len, found), labels, strict=True)) == [(0, 0), (2, 0), (TRAINING_FEATURES, 1)]
    assert all((np.diff(x) > 0).all() for x in found)


def test_toxicity_is_learnt_from_toxic_and_unlabelled_texts():
    clean = [made_up(k, 40) for k in range(400)]
    toxic = [made_up(1000 + k, 40) + " zzrude " + made_up(2000 + k, 10) for k in range(120)]
    rows = features_of(word_stems, toxic[:80] + clean[:300] + toxic[80:100])  # the unlabelled part holds toxic texts too
    model = toxicity.fit(rows, np.array([1.0] * 80 + [0.0] * 320), prior=20 / 320)
    score = [1 / (1 + np.exp(-(model.weights[x].sum() + model.bias))) for x in features_of(word_stems, toxic[100:] + clean[300:])]
    assert min(score[:20]) >= 0.7 > max(score[20:])


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert secret_scan.with_secrets(none).count() == jaccard_join.alike(none).count() == suffix_dedup.without_repeats(none).count() == 0
    assert packing.pack(none, tokens.default_path()).count() == mixing.mix_plan(none).count() == 0
    assert suffix_tree.scored(none.withColumn("training", F.lit(True))).count() == 0
    assert fingerprints.with_next_text(none, "doc_id", "text", "next").count() == 0


@pytest.mark.parametrize("together", [20_000, 5])
def test_a_passage_in_many_texts_is_removed_from_all_but_the_first(spark, monkeypatch, together):
    """A made-up passage in a third of all texts, each time with other text beside it; also when no task may hold its pieces."""
    monkeypatch.setattr(suffix_dedup, "PIECES_TOGETHER", together)
    passage = made_up(77, 60)
    texts = {i: made_up(100 + i, 20) + (f" x{i % 5} {passage[i % 4:]} {i % 7}y " if i % 3 == 0 else " ") + made_up(500 + i, 20) for i in range(90)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    seen, want = set(), {}
    for i, text in texts.items():
        raw, gone = text.encode(), np.zeros(len(text.encode()), bool)
        for s in range(len(raw) - 99):
            gone[s : s + 100] |= raw[s : s + 100] in seen
            seen.add(raw[s : s + 100])
        want[i] = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
    assert {r.id: bytes(r.kept) for r in suffix_dedup.without_repeats(rows).collect()} == want
