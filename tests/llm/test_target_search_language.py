"""Importance resampling, ranked search and language identification, against plain Python versions of what they compute."""

import hashlib
import re
from collections import Counter
from math import floor, log
from zlib import crc32

import numpy as np
import pytest

from rowcheck.llm import corpus_jobs, importance_resampling, language_id, lexical_search
from rowcheck.llm.importance_resampling import WordDictionary, pair_crcs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, weight string, score string, language string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up(seed: int, n: int, letters: str = "abcdé") -> str:
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(list(letters), draw.integers(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: null, empty, without words, copies, very long words and texts, marks inside words, and many short ones."""
    odd = [None, "", " .,;\n", "Ab", "Ab", "ÄÖ é-é x_y 12", "z" * 100_000 + " a b", made_up(1, 30_000), "a\x00b\x7fc d"]
    return dict(enumerate(odd + [made_up(k, 5 + k % 40) for k in range(10, 200)] + [made_up(9, 30)] * 30))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators use for their own results."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in texts.items()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def items(spark):
    rows = [(1, "Ab é, d"), (2, None), (3, "never-seen"), (4, made_up(11, 8)), (4, "also abc"), (None, "a b"), (5, "...")]
    return spark.createDataFrame(rows, "item_id long, text string")


def buckets(text):
    words = WORD.findall(lower(text))
    return [crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2) for i in range(len(words) - n + 1)]


def test_pair_crcs_compose_for_any_length():
    words = ["a", "bc", "é" * 5, "x" * 1000, "y", "z" * 70_001, "0"]
    raw = [w.encode() for w in words]
    got = pair_crcs(np.array([crc32(w) for w in raw], np.uint32), np.array([len(w) for w in raw]))
    assert got.tolist() == [crc32(a + b" " + b) for a, b in zip(raw, raw[1:], strict=False)]


@pytest.mark.parametrize("limit", [0, 3, 1000])
def test_dictionary_of_any_size_gives_the_same_crcs(texts, limit):
    import pyarrow as pa

    from rowcheck.llm.term_scan import term_blocks

    words = WordDictionary(limit)
    for _ in range(3):
        for _, block in term_blocks(pa.RecordBatch.from_arrays([pa.array(list(texts.values()), pa.string())], ["text"]), "text"):
            crc, length = words.scan(block)
            raw = [w.encode("latin-1") for w in block.words(np.arange(len(block)))]
            assert crc.tolist() == [crc32(w) for w in raw] and length.tolist() == [len(w) for w in raw]
    assert len(words.payloads) <= limit


def test_resampled_documents_equal_brute_force(docs, texts, items):
    source, target = Counter(), Counter()
    for t in texts.values():
        source.update(buckets(t))
    for row in items.collect():
        target.update(buckets(row.text))
    s_all, t_all = source.total() + 10_000, target.total() + 10_000
    gain = [floor(1000 * log((target[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in range(10_000)]
    want, able = {}, []
    for i, t in texts.items():
        found = buckets(t)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + floor(-1000 * log(-log((h + 0.5) / 4294967296)))
        want[i] = [len(found), weight, score, None]
        if len(WORD.findall(lower(t))) >= 20:
            able.append((-score, i))
    for rank, (_, i) in enumerate(sorted(able)[: 25 * len(able) // 100], 1):
        want[i][3] = rank
    got = importance_resampling.resampled(docs, items).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in got} == want
    assert len(got) == len(texts)


def test_equal_scores_are_drawn_by_id(spark):
    """Rows that repeat an id have equal scores; each is drawn or not on its own."""
    rows = [(1, made_up(1, 30)), (1, made_up(1, 30)), (1, made_up(1, 30)), (1, made_up(1, 30)), (None, made_up(2, 5))]
    got = importance_resampling.resampled(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([], "text string"))
    assert sorted((r.doc_id or 0, r.rank or 0) for r in got.collect()) == [(0, 0), (1, 0), (1, 0), (1, 0), (1, 1)]


def test_ranked_search_equals_brute_force(docs, texts, items, monkeypatch):
    terms = {i: WORD.findall(lower(t)) for i, t in texts.items()}
    n_docs, n_terms = sum(bool(t) for t in terms.values()), sum(map(len, terms.values()))
    df = Counter(w for t in terms.values() for w in set(t))
    wanted = {}
    for row in items.where("item_id is not null").collect():
        wanted.setdefault(row.item_id, set()).update(WORD.findall(lower(row.text)))
    want = []
    for item, words in wanted.items():
        scores = []
        for i, found in terms.items():
            m, tf = 10 + 90 * len(found) * n_docs // n_terms, Counter(found)
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * df[w] + 1))) * (1_000_000_000 * tf[w] // (1000 * tf[w] + 8 * m)) for w in words)
            scores += [(-score, i)] if score > 0 else []
        want += [(item, k, i, -score) for k, (score, i) in enumerate(sorted(scores)[:10], 1)]
    assert len(want) == 20
    assert sorted(map(tuple, lexical_search.search(docs, items).collect())) == want
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 10)  # many blocks of items
    assert sorted(map(tuple, lexical_search.search(docs, items).collect())) == want


def test_best_documents_hold_over_many_small_steps():
    """Tied scores that arrive in any order leave the smallest ids."""
    draw = np.random.default_rng(1)
    scores, ids = draw.integers(0, 5, (300, 3)), draw.permutation(300)
    kept = lexical_search.BestDocuments(3, 10)
    for a in range(0, 300, 7):
        kept.add(ids[a : a + 7], scores[a : a + 7])
    for item in range(3):
        best = sorted((-s, i) for s, i in zip(scores[:, item].tolist(), ids.tolist(), strict=True) if s > 0)[:10]
        assert [(-s, i) for k, i, s in kept.rows.T.tolist() if k == item] == best


LETTERS = {"first": "abcdeé", "second": "klmnoö", "third": "adgkmz"}


def test_languages_are_told_apart(spark):
    """Invented languages with letters of their own; half of the rows are kept from training."""
    rows = [(i, made_up(i, 1 + i % 60, LETTERS[lang]).upper() if i % 7 == 0 else made_up(i, 1 + i % 60, LETTERS[lang]), lang)
            for i, lang in enumerate(list(LETTERS) * 300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(df.where("doc_id % 2 = 0"))
    got = language_id.with_language(df.where("doc_id % 2 = 1"), model).select("lang", "language", "text").collect()
    assert model.languages == sorted(LETTERS)
    assert np.mean([r.lang == r.language.lang for r in got]) > 0.97
    assert np.mean([r.lang == r.language.lang for r in got if r.language.accepted]) > 0.98
    assert all(1 / 3 <= r.language.score <= 1 for r in got)


def test_texts_without_letters_have_no_language(spark, docs, texts):
    train = spark.createDataFrame([(made_up(1, 50), "one"), (None, "one"), ("", "one"), ("x", None)], "text string, lang string")
    got = {r.doc_id: r.language for r in language_id.with_language(docs, language_id.train(train)).collect()}
    for i, text in texts.items():
        has_letter = any(c.isalpha() for c in text or "")
        assert (got[i].lang, got[i].score) == (("one", 1.0) if has_letter else ("und", 0.0))
    untrained = language_id.with_language(docs, language_id.train(train.limit(0)))
    assert {tuple(r.language) for r in untrained.collect()} == {("und", 0.0, False)}


def test_empty_tables(spark, docs, items):
    none = docs.limit(0)
    assert importance_resampling.resampled(none, items).count() == 0
    assert lexical_search.search(none, items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
    assert language_id.with_language(none, language_id.train(none.withColumn("lang", none.text))).count() == 0


def test_jobs_over_a_folder(spark, root):
    folder = f"{root}/sf0.001"
    n = corpus_jobs.table(spark, folder, "documents").count()
    drawn = corpus_jobs.resampled_documents(spark, folder)
    assert drawn.columns == ["doc_id", "n_features", "weight", "score", "rank"] and drawn.count() == n
    told = corpus_jobs.document_languages(spark, folder)
    truth = corpus_jobs.table(spark, folder, "documents").select("doc_id", "lang")
    held_out = told.where("held_out").join(truth, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in held_out]) > 0.9 and told.count() == n
    found = corpus_jobs.benchmark_neighbours(spark, folder)
    assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.where("rank = 1").count() > 0
