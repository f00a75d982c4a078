"""Ranked search, word-level encoding and hard negatives against brute force. All rows are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from layercake.llm import hard_negatives, ranked_search, word_bpe

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranking(docs: list[tuple], query: str, k: int) -> list[tuple[int, int]]:
    """(doc_id, score) of the best documents, by the formula over all of them."""
    held = [(doc_id, terms(text)) for doc_id, text, *_ in docs]
    held = [(doc_id, len(own), Counter(own)) for doc_id, own in held if own]
    n, total = len(held), sum(size for _, size, _ in held)
    df = Counter(t for _, _, own in held for t in own)
    scores = []
    for doc_id, size, own in held:
        m = 25 + 75 * size * n // total
        weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
        score = sum(weight(t) * (10**9 * own[t] // (1000 * own[t] + 8 * m)) for t in terms(query) if t in own)
        scores.append((-score, doc_id))
    return [(doc_id, -score) for score, doc_id in sorted(scores)[:k] if score < 0]


def test_search_equals_the_formula_over_all_documents(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "DOCS_PER_SHARD", 70)
    monkeypatch.setattr(ranked_search, "QUERIES_PER_BLOCK", 3)
    monkeypatch.setattr(ranked_search, "FIRST_READ", 2)
    rng = random.Random(1)
    vocabulary = [f"w{k}" for k in range(60)] + ["Éa", "éa", "日本"]
    weights = [1 / (k + 1) for k in range(len(vocabulary))]
    text = lambda n: " ".join(rng.choices(vocabulary, weights, k=n))
    docs = [(k, text(rng.randint(1, 40)).upper() if k % 7 == 0 else text(rng.randint(1, 40)), "clash") for k in range(300)]
    docs += [(300 + k, "w0 w1; w2 w40", "clash") for k in range(40)] + [(400, None, "clash"), (401, " ,.", "clash"), (402, "w0 " * 20_000 + "w41", "clash")]
    queries = [(k, text(6)) for k in range(8)] + [(8, "w40 w40 w0"), (9, None), (10, "absent"), (8, "w40 w40 w0"), (11, "!")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, score string")
    asked = spark.createDataFrame(queries, "item_id long, text string")
    found: dict[int, list] = {}
    for r in sorted(ranked_search.search(frame, asked).collect()):
        found.setdefault(r["item_id"], []).append((r["rank"], r["doc_id"], r["score"]))
    expected = {k: [(n + 1, *x) for n, x in enumerate(ranking(docs, q or "", 10))] for k, q in queries}
    assert found == {k: v for k, v in expected.items() if v}
    assert ranked_search.search(frame.where("false"), asked).count() == 0
    assert ranked_search.search(frame, asked.where("false")).count() == 0


def test_reads_end_with_final_scores():
    """All documents that can be among the best are returned, ties included."""
    rng = np.random.default_rng(2)
    for _ in range(50):
        parts = rng.integers(1, 6, (4, 200)) * (rng.random((4, 200)) < [[0.9], [0.5], [0.1], [0.02]])
        lists = []
        for own in parts:
            held = np.flatnonzero(own)
            order = held[np.argsort(-own[held], kind="stable")]
            lists.append((order, own[order]))
        total = parts.sum(axis=0)
        top, score = ranked_search.best_of([x for x in lists if len(x[0])], 200, 5)
        kth = np.sort(total)[-5]
        assert sorted(top) == np.flatnonzero(total >= kth).tolist() and (score == total[top]).all()


ODD_TEXTS = [
    None, "", " \n\t ", "Don't stop, they're 42.5% done...it's OK!?", "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|>", "é ́x café,́  wide space　",
    "ΣΑΣ İstanbul ẞ ﬁn", "x" * 40_000, "今日は良い天気ですね。" * 50, "\U0001f600\U0001f600!\U0001f468‍\U0001f469", "a.b,c;d:e!f?g 'S 'll ''t", "\x00\x01 \x85\x1c", "word " * 30_000, "end.\r\nNew",
]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_give_the_ids_and_text_of_whole_texts(spark, vocabulary, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(word_bpe, "BLOCK_BYTES", 5000)
    rng = random.Random(3)
    mixed = ["".join(rng.choices("aB é'.,;:!?<|>3́\n~ßtsl", k=rng.randint(1, 300))) for _ in range(300)]
    rows = [(k, t, "clash") for k, t in enumerate(ODD_TEXTS + mixed)] + [(3, ODD_TEXTS[3], "clash")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    tokenizer = Tokenizer.from_file(vocabulary)
    found = word_bpe.decode(word_bpe.encode(frame, vocabulary), vocabulary).collect()
    expected = Counter()
    for doc_id, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected[doc_id, tuple(ids), tokenizer.decode(ids, skip_special_tokens=False)] += 1
    assert Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist()), r["text"]) for r in found) == expected
    assert word_bpe.decode(word_bpe.encode(frame.where("false"), vocabulary), vocabulary).count() == 0


def test_ids_outside_the_vocabulary_leave_nothing(spark, vocabulary):
    ids = np.array([320, 4_000_000, 320], "<u4").tobytes()
    found = word_bpe.decode(spark.createDataFrame([(1, bytearray(ids)), (2, None)], "doc_id long, ids binary"), vocabulary).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {1: "a</w> a</w>", 2: ""}


def hard(rows: list[tuple], of, positives: int = 5, negatives: int = 3) -> list[tuple]:
    """All scores of every anchor, in order."""
    held = {r[0]: (r[2], [math.floor(256 * x) for x in r[1]]) for r in rows if r[2] is not None and r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])}
    out = []
    for a, (label, vector) in held.items():
        if of(a):
            scores = sorted((-sum(x * y for x, y in zip(vector, v, strict=False)), k) for k, (_, v) in held.items() if k != a)
            for s, p in [(-s, k) for s, k in scores if held[k][0] == label][:positives]:
                between = [(k, -t) for t, k in scores if held[k][0] != label and 50 * s <= -100 * t <= 95 * s][:negatives]
                out += [(a, p, rank + 1, k, s, t) for rank, (k, t) in enumerate(between)]
    return sorted(out)


def test_hard_negatives_equal_all_scores(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", 150)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_GROUP", 20)
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 1, (6, 12))
    vectors = [(centres[k % 6] * rng.uniform(0.2, 3) + rng.normal(0, 0.3, 12)).round(2).tolist() for k in range(500)]
    rows = [(k, v, int(k * 7 % 4 if k % 3 else 1)) for k, v in enumerate(vectors)]
    rows += [(500 + k, vectors[10], k % 3) for k in range(60)]  # ties
    rows += [(600, None, 1), (610, vectors[1], None), (620, [None, 1.0], 1), (630, [math.nan], 1), (640, [math.inf, 1.0], 1), (650, [], 1), (660, [2.0, 1.0], 1), (670, [0.0] * 12, 2), (10, vectors[10], rows[10][2])]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, label int, norm string")
    found = sorted(map(tuple, hard_negatives.mine(frame, F.col("vec_id") % 10 == 0).collect()))
    assert found == hard(rows, lambda k: k % 10 == 0) and len(found) > 300
    assert hard_negatives.mine(frame.where("false"), F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives.mine(frame, F.lit(False)).count() == 0


def test_bounds_hold_and_leave_rows_out():
    """Near a reference direction the bounds are close, and no score is ever outside them."""
    rng = np.random.default_rng(5)
    directions = np.linalg.qr(rng.normal(size=(12, 12)))[0][:5]
    rows = np.floor(256 * (directions[rng.integers(0, 5, 400)] * rng.uniform(0.1, 9, (400, 1)) + rng.normal(0, 0.05, (400, 12))))
    norms = np.linalg.norm(rows, axis=1)
    angles = np.arccos(np.clip(rows @ directions.T / norms[:, None], -1, 1))
    wide = 0
    for n in range(50):
        low, high = hard_negatives.score_bounds(norms[n], angles[n], norms, angles)
        score = rows @ rows[n]
        assert (low <= score).all() and (score <= high).all()
        wide += (high >= 0.5 * norms[n] * norms).sum()
    assert wide < 0.5 * 50 * 400
