"""Language, quality and toxicity models on held-out texts that the test makes up, and vector search by recall."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus import ODD, documents  # the fixture is found by its name
from motionlens.llm import language, neighbours, quality, toxicity

SYLLABLES = {"xx": ["tha", "ing", "er", "on", "sh"], "yy": ["cio", "nes", "ar", "do", "ña"]}


def sentence(rng, kind, n=30):
    return " ".join("".join(rng.choices(SYLLABLES[kind], k=rng.randint(1, 4))) for _ in range(n))


def bits(train, text):
    """Code length by dictionaries, one byte after the other."""
    seen = defaultdict(Counter)
    for t in train:
        t = b"\n" * language.ORDER + t
        for i in range(language.ORDER, len(t)):
            for o in range(language.ORDER + 1):
                seen[t[i - o : i]][t[i]] += 1
    text, total = b"\n" * language.ORDER + text, 0.0
    for i in range(language.ORDER, len(text)):
        for o in range(language.ORDER, -2, -1):
            if o < 0:
                total += 8
                break
            if found := seen.get(text[i - o : i]):
                n, kinds = sum(found.values()), len(found)
                if text[i] in found:
                    total -= math.log2(found[text[i]] / (n + kinds))
                    break
                total -= math.log2(kinds / (n + kinds))
    return total


def test_code_lengths_are_exact():
    train = {"a": [b"hello there the theme", b"x", b""], "b": ["où est la fenêtre".encode()]}
    texts = [b"hello le zebra", b"", b"the\xc3\xaa", b"\xff"]
    got = language.Model(train).code_lengths(texts)
    assert np.allclose(got, [[bits(train[k], t) for k in "ab"] for t in texts], rtol=1e-5)


def test_languages_of_unseen_texts(documents):
    rng = random.Random(1)
    rows = [(100 + i, sentence(rng, "xx" if i % 2 else "yy")) for i in range(80)]
    docs = documents(rows + ODD)
    labels = docs.where("doc_id BETWEEN 100 AND 139").select("doc_id", F.when(F.col("doc_id") % 2 == 1, "xx").otherwise("yy").alias("label"))
    got = {r.doc_id: (r.lang, r.score) for r in language.identify(docs, labels).collect()}
    assert all(got[i][0] == ("xx" if i % 2 else "yy") and 0 <= got[i][1] <= 1 for i, _ in rows)
    assert all(got[i] == ("und", 0.0) for i in (1, 2, 3)) and got[5][0] != "und"
    nothing = language.identify(docs, labels.limit(0)).select("lang").distinct().collect()
    assert [r.lang for r in nothing] == ["und"]


@pytest.mark.parametrize("scored", [quality.score_quality, toxicity.score_toxicity])
def test_classifiers_on_unseen_texts(documents, scored):
    rng = random.Random(2)
    rows, good = [], {}
    for i in range(400):
        text = sentence(rng, "xx", 60)
        marked = i % 4 == 0
        if marked and scored is quality.score_quality:
            text = " | ".join(text.split())
        elif marked:
            text = text.replace(" ", f" blorg{rng.choice(SYLLABLES['xx'])} ", 1)  # an invented insult with many endings
        good[1000 + i] = marked == (scored is toxicity.score_toxicity)
        rows.append((1000 + i, text))
    docs = documents(rows + ODD)
    labels = docs.where("doc_id BETWEEN 1000 AND 1299").select("doc_id", F.col("doc_id").isin([k for k, v in good.items() if v]).cast("int").alias("label"))
    got = scored(docs, labels).collect()
    assert len(got) == len(rows) + len(ODD) and all(0 <= r.score <= 1 for r in got)
    held = [(r.score >= 0.5) == good[r.doc_id] for r in got if (r.doc_id or 0) >= 1300]
    assert np.mean(held) >= 0.97
    assert {r.score for r in scored(docs, labels.limit(0)).collect()} == {0.5}


def plain_nearest(rows, k):
    ids, x = np.asarray([i for i, _ in rows]), np.asarray([v for _, v in rows], np.float32).astype(float)
    out = {}
    for i, v in rows:
        if i % 20 == 0:
            s = (x * np.asarray(v, np.float32).astype(float)).sum(axis=1)
            order = [j for j in np.lexsort((ids, -s)) if ids[j] != i][:k]
            out[i] = [(int(ids[j]), float(s[j])) for j in order]
    return out


def found_nearest(spark, rows, k=20):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("key", F.lit("x")).repartition(3)
    out = defaultdict(list)
    for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0, k).orderBy("query_id", "rank").collect():
        out[r.query_id].append((r.vec_id, r.score))
    return out


def test_small_tables_are_searched_exactly(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(60)] + [(i, [1.0] * 8) for i in range(60, 140)]
    odd = [(1000, None), (1020, [0.0] * 8), (1040, [float("nan")] * 8), (1060, [None] + [1.0] * 7), (1080, [float("inf")] + [1.0] * 7), (1100, [1.0])]
    got, want = found_nearest(spark, rows + odd + rows[:3]), plain_nearest(rows, 20)
    assert {q: [i for i, _ in v] for q, v in got.items()} == {q: [i for i, _ in v] for q, v in want.items()}
    assert all(np.allclose([s for _, s in got[q]], [s for _, s in want[q]], rtol=1e-12) for q in want)
    assert {q: len(v) for q, v in found_nearest(spark, rows[:5]).items()} == {0: 4}
    assert not found_nearest(spark, odd[:2])


def test_recall_over_many_parts(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_ROWS", 200)
    monkeypatch.setattr(neighbours, "CELL_ROWS", 500)
    monkeypatch.setattr(neighbours, "CELL_VISITS", 100)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(25, 16))
    rows = [(i, (centres[i % 25] + 0.4 * rng.normal(size=16)).tolist()) for i in range(3000)]
    got, want = found_nearest(spark, rows), plain_nearest(rows, 20)
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * 20 * len(want) and all(len(v) == 20 for v in got.values())


def test_cells_hold_every_part_once():
    layout = neighbours.cells([(0, 10, 5), (1, 40_000, 70_000), (2, 30_000, 7), (3, 5_000, 9)])
    assert sorted((p, i) for p, i, *_ in layout) == [(0, 0), (1, 0), (1, 1), (2, 0), (3, 0)]
    assert len({(c) for p, _, _, c, _ in layout if p == 1}) == 2 and {n for p, _, _, _, n in layout if p == 1} == {2}


def test_learning_partitions_holds_small_matrices_only(monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_CELLS", 50_000)
    x = np.random.default_rng(4).normal(size=(4_000, 8)).astype(np.float32)
    tracemalloc.start()
    router, visits = neighbours.learn(x, 500, 10)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 12_000_000  # a matrix of all rows by all parts has 14 MB, one of all rows by all rows 98 MB
    assert 1 <= visits <= 500 and np.bincount(router.ranked(x, 1)[:, 0], minlength=500).max() < 400
