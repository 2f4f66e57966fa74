"""Benchmark passages in documents, against a look at every window."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from corpus import ODD, documents  # the fixture is found by its name
from motionlens.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(contamination.UPPER, contamination.LOWER)


def plain(docs, items, span=13):
    windows = {}
    for item, text in items:
        w = WORD.findall((text or "").translate(LOWER))
        for i in range(max(1, len(w) - span + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + span]), set()).add(item)
    out = []
    for doc_id, text in docs:
        w = WORD.findall((text or "").translate(LOWER))
        hit, found = set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if items_here := windows.get(tuple(w[i : i + n])):
                    hit |= set(range(i, i + n))
                    found |= items_here
        out.append((doc_id, len(w), len(hit), sorted(str(i) for i in found if i is not None)))
    return sorted(out, key=str)


def check(spark, documents, docs, items):
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = contamination.contaminated(documents(docs), bench).collect()
    assert sorted([(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got], key=str) == plain(docs, items)


def test_every_window_is_found(spark, documents):
    rng = random.Random(5)
    few = ["a", "b", "É", "é", "c3"]  # few words, so that grams repeat and windows overlap
    line = lambda n: " ".join(rng.choices(few, k=n))
    items = [(i, line(rng.randint(13, 30))) for i in range(12)] + [(50, "short Item"), (51, "one"), (52, ""), (53, None), (None, line(14))]
    docs = []
    for i in range(60):
        parts = [line(rng.randint(0, 30)) for _ in range(3)]
        if i % 2:
            words = (rng.choice(items[:12])[1]).split()
            cut = rng.randint(0, 4)
            parts.insert(rng.randint(0, 3), "-".join(words[cut : cut + rng.randint(11, 20)]).upper().replace("É", "é"))
        docs.append((i, " ".join(parts)))
    docs += [(100, "A SHORT item!"), (101, "one"), *((k and k + 200, t) for k, t in ODD)]
    check(spark, documents, docs, items)


def test_empty_tables(spark, documents):
    check(spark, documents, [(1, "some words"), (2, None)], [])
    check(spark, documents, [], [(1, "some words")])


def test_places_of_the_longest_texts_are_read_back(spark):
    places = [0, (1 << 24) - 1, 1 << 24, (1 << 24) + 5, (1 << 31) - 20]
    rows = spark.createDataFrame([(p, h) for p in places for h in (-(1 << 62) - 1, 1 << 61)], "place int, hash long")
    gram = contamination.marked(F.col("hash"), F.col("place"))
    there = contamination.around(gram, 13, F.array(F.lit("a")))
    got = rows.select("place", "hash", there["place"].alias("read"), there["hash"].alias("kept")).collect()
    assert all(r.read == r.place and r.kept == r.hash >> contamination.PLACE_BITS for r in got)
