"""Text quality by logistic regression over hashed word one- and two-grams.

The weights are learned with follow-the-regularised-leader updates (per-coordinate steps, sparse weights) and
applied as sparse dot products. Words are read as symbols: a word repeated within three places, a word in
capitals and each run of one punctuation sign have symbols of their own, so junk made of unseen words is
recognised by its shape.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from motionlens.llm.samples import labelled_texts, sigmoid
from motionlens.llm.text import Block, is_long, map_texts, mix, pieces, runs, span_hashes, table_blocks

BITS = 18
SAMPLE_PER_LABEL = 3_000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 0.1, 0.002, 0.01
REPEATED, CAPITALS = np.uint64(1), np.uint64(2)

#: Byte classes: 0 white space, 1 letters (ASCII and beyond), 2 digits, else the punctuation sign itself.
CLASSES = np.asarray([0 if b <= 32 else 2 if 48 <= b <= 57 else 1 if b > 127 or chr(b).isalpha() else b for b in range(256)], np.uint8)
IS_UPPER = np.asarray([65 <= b <= 90 for b in range(256)])


def features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Feature indices of all documents back to back, and each document's end among them."""
    starts, stops = runs(CLASSES[block.data], block.ends)
    symbol = span_hashes(block.data, starts, stops)
    upper = np.concatenate([[0], np.cumsum(IS_UPPER[block.data])])
    bounds = block.per_document(starts)
    document = np.repeat(np.arange(len(block)), np.diff(bounds))
    plain = symbol.copy()
    length = stops - starts
    symbol[(length > 1) & (upper[stops] - upper[starts] == length)] = CAPITALS
    for back in (1, 2, 3):
        same = (plain[back:] == plain[:-back]) & (document[back:] == document[:-back]) & (length[back:] > 1)
        symbol[back:][same] = REPEATED
    pair = mix(symbol[:-1] * np.uint64(3) + symbol[1:])[document[:-1] == document[1:]] if len(symbol) else symbol
    both = np.concatenate([document, document[:-1][document[:-1] == document[1:]]])
    order = np.argsort(both, kind="stable")
    index = (np.concatenate([mix(symbol), pair]) >> np.uint64(64 - BITS)).astype(np.int64)[order]
    return index, np.searchsorted(both[order], np.arange(len(block)), side="right")


def fit(texts: pa.Table, seed: int = 7) -> tuple[np.ndarray, float]:
    """Weights and bias from (text, label 0/1), in one follow-the-regularised-leader run over shuffled rows."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    bias, bias_n = 0.0, 0.0
    if not texts.num_rows:
        return z, bias
    rows, labels = [], []
    for block in table_blocks(texts.select(["label", "text"])):
        index, ends = features(block)
        labels += block.ids.to_pylist()
        for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()):
            at, count = np.unique(index[a:b], return_counts=True)
            rows.append((at.astype(np.int32), (count / max(1, b - a)).astype(np.float32)))
    rng = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(rows)):
            at, x = rows[i]
            w = _weights(z[at], n[at])
            error = float(sigmoid(np.asarray(SCALE * (w @ x) + bias))) - labels[i]
            g = error * x * SCALE
            more = n[at] + g * g
            z[at] += g - (np.sqrt(more) - np.sqrt(n[at])) / ALPHA * w
            n[at] = more
            bias_n += error * error
            bias -= 0.1 * error / (1 + np.sqrt(bias_n))
    return _weights(z, n), bias


SCALE = 30.0  # shares of a document's grams are small; this brings their sum to the size of a logit


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.where(np.abs(z) <= L1, 0.0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))


CONTEXT = 4  # a word's symbol looks three places back, and its pair holds the symbol before it


def _totals(block: Block, weights: np.ndarray) -> np.ndarray:
    """The summed weight and the number of each document's features."""
    if is_long(block):
        return sum(_totals_at_once(both, weights) - _totals_at_once(before, weights) for before, both in pieces(block, CLASSES, CONTEXT))
    return _totals_at_once(block, weights)


def _totals_at_once(block: Block, weights: np.ndarray) -> np.ndarray:
    index, ends = features(block)
    sums = np.concatenate([[0.0], np.cumsum(weights[index])])
    starts = np.concatenate([[0], ends[:-1]])
    return np.stack([sums[ends] - sums[starts], ends - starts])


def score_block(block: Block, weights: np.ndarray, bias: float) -> np.ndarray:
    total, count = _totals(block, weights)
    return sigmoid(SCALE * total / np.maximum(1, count) + bias)


def score_quality(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> DataFrame:
    """(doc_id, score) of every whole text; 1 is good.

    `labels` (doc_id, label 0/1) names the documents to learn from; at most `per_label` of each label are used.
    Null, empty and wordless texts get the bias alone; without labels every score is 0.5; repeated rows each get
    the same score. Texts of many megabytes are worked through in pieces, with the same result.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(labelled_texts(docs, labels, per_label)))

    def run(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            yield pa.RecordBatch.from_arrays([block.ids.cast(pa.int64()), pa.array(score_block(block, *model.value))], ["doc_id", "score"])

    return map_texts(docs, run, "doc_id long, score double")
