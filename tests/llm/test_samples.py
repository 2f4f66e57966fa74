"""Samples of labelled texts, and long texts worked through in pieces."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from corpus import documents  # the fixture is found by its name
from motionlens.llm import language, quality, samples, text, toxicity


def test_samples_hold_every_label_and_long_texts(documents):
    long = "".join(f"{i:07d} " for i in range(20_000))
    docs = documents([(i, f"text {i}") for i in range(500)] + [(900, long), (901, None), (None, "no id")])
    labels = docs.selectExpr("doc_id", "CASE WHEN doc_id = 900 THEN 'long' WHEN doc_id = 7 THEN null ELSE string(doc_id % 2) END AS label")
    got = samples.labelled_texts(docs, labels, 40).to_pylist()
    assert Counter(r["label"] for r in got) == {"0": 40, "1": 40, "long": 1}
    assert got == samples.labelled_texts(docs.repartition(5), labels, 40).to_pylist()
    [taken] = [r["text"] for r in got if r["label"] == "long"]
    parts = taken.split("\n")
    assert len(parts) == samples.EXCERPTS and all(p in long for p in parts)
    assert long.startswith(parts[0]) and long.endswith(parts[-1])
    assert samples.labelled_texts(docs, labels.limit(0), 40).num_rows == 0


def test_pieces_of_a_long_text_give_the_same_scores(monkeypatch):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices(["tha", "ING", "é漢", "7", "--", "on"], k=rng.randint(1, 4)))
    train = pa.table({"text": [" ".join(word() for _ in range(50)) for _ in range(60)], "label": [i % 2 for i in range(60)]})
    good, toxic = quality.fit(train), toxicity.fit(train)
    spoken = language.Model({"a": [b"the thing on"], "b": ["où est la".encode()]})
    texts = [" ".join(word() for _ in range(3_000)), " ".join(["same"] * 3_000), "x" * 9_000, " " * 9_000, "é" * 9_000]

    def scores():
        blocks = [text.Block(pa.array([1]), pa.array([t])) for t in texts]
        return [(quality.score_block(b, *good)[0], toxicity.score_block(b, *toxic)[0], *spoken.code_lengths(list(b.raw()))[0]) for b in blocks]

    whole = scores()
    monkeypatch.setattr(text, "BLOCK_BYTES", 700)
    monkeypatch.setattr(language, "STEP", 700)
    assert np.allclose(scores(), whole, rtol=1e-9)
