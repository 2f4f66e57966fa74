"""Toxic documents by subword-bag embeddings.

A word is the bag of its character n-grams. Their embeddings are averaged and fed to a linear softmax; both are
trained together, so a misspelt or inflected insult that was never seen lies near those that share its
n-grams. A document is judged by the averaged embeddings of its most toxic hundredth of words: a toxic passage is not
hidden by clean text around it, and one odd word in a long clean text does not condemn it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from motionlens.llm.samples import labelled_texts, sigmoid
from motionlens.llm.text import MULTIPLIER, Block, _powers, is_long, map_texts, pieces, runs, span_hashes, table_blocks

BITS = 18
SIZES = (3, 4, 5, 6)
DIMENSIONS = 4
SAMPLE_PER_LABEL = 2_000
STEPS = 40
RATE = 0.1
SLOW = 1.0  # keeps n-grams with little evidence near their start
SHARE = 0.01  # a document is judged by this part of its words, at least by one

#: Word bytes as they are (ASCII letters in lower case), all others as one boundary byte.
FOLD = np.asarray([b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


class Words:
    """The words of a block, and the table slots of their n-grams, boundaries included."""

    def __init__(self, block: Block):
        # One boundary byte after every document keeps n-grams inside it.
        lengths = np.diff(block.ends)
        moved = np.arange(len(block.data)) + np.repeat(np.arange(len(block)), lengths) + 1
        self.data = np.full(len(block.data) + len(block) + 1, 32, np.uint8)
        self.data[moved] = FOLD[block.data]
        self.ends = block.ends + np.arange(len(block) + 1)
        self.starts, self.stops = runs((self.data != 32).astype(np.uint8), np.asarray([0, len(self.data)]))
        self.bounds = np.searchsorted(self.starts, self.ends)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.stops)

    def slots(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram size: the start of every n-gram inside a word with its boundaries, and its slot."""
        up, down = _powers(1 << max(16, (len(self.data) + 1).bit_length()))
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * up[: len(self.data)], out=sums[1:])
        edge = np.zeros(len(self.data), np.int64)  # where the n-grams that start here must end
        edge[self.starts - 1] = self.stops + 1
        np.maximum.accumulate(edge, out=edge)
        for size in SIZES:
            at = np.flatnonzero(np.arange(len(self.data)) + size <= edge)
            key = (sums[at + size] - sums[at]) * down[at] + np.uint64(size)
            yield at, ((key * np.uint64(MULTIPLIER)) >> np.uint64(64 - BITS)).astype(np.int32)

    def means(self, table: np.ndarray) -> np.ndarray:
        """Each word's mean of `table` over its n-grams."""
        total, count = np.zeros(len(self.data) + 1), np.zeros(len(self.data) + 1)
        for at, slot in self.slots():
            total[at + 1] += table[slot]
            count[at + 1] += 1
        total, count = np.cumsum(total), np.cumsum(count)
        first, last = self.starts - 1, self.stops
        return (total[last] - total[first]) / np.maximum(1, count[last] - count[first])


def fit(texts: pa.Table, seed: int = 7) -> tuple[np.ndarray, float, float]:
    """From (text, label 0/1): the toxic log-odds that each n-gram slot adds to a word, and the scale and shift that
    turn a document's top words into its log-odds."""
    if not texts.num_rows:
        return np.zeros(1 << BITS, np.float32), 0.0, 0.0
    texts = texts.select(["label", "text"])
    labels = np.asarray(texts["label"], float)

    # Documents that each distinct word occurs in, by label; words of a single document teach nothing.
    seen, toxic = [np.zeros(0, np.uint64)], [np.zeros(0)]
    for block in table_blocks(texts):
        words = Words(block)
        document = np.repeat(np.arange(len(block)), np.diff(words.bounds))
        once = np.unique(np.stack([document.astype(np.uint64), words.hashes()], axis=1), axis=0)
        seen.append(once[:, 1])
        toxic.append(np.asarray(block.ids, float)[once[:, 0].astype(np.int64)])
    known, which = np.unique(np.concatenate(seen), return_inverse=True)
    bad = np.bincount(which, np.concatenate(toxic), len(known))
    good = np.bincount(which, 1 - np.concatenate(toxic), len(known))
    known, bad, good = (v[bad + good > 1] for v in (known, bad, good))
    kinds = len(known)
    if not kinds:
        return np.zeros(1 << BITS, np.float32), 0.0, 0.0

    # Their n-grams, as pairs of a word and a table slot.
    missing, pairs = np.ones(kinds, bool), []
    for block in table_blocks(texts):
        words = Words(block)
        hashes, first = np.unique(words.hashes(), return_index=True)
        place = np.minimum(np.searchsorted(known, hashes), kinds - 1)
        new = (known[place] == hashes) & missing[place]
        first, place = first[new], place[new]
        missing[place] = False
        owner = np.full(len(words.data), -1)
        length = words.stops[first] - words.starts[first] + 1
        span = np.repeat(words.starts[first] - 1 - (np.cumsum(length) - length), length) + np.arange(length.sum())
        owner[span] = np.repeat(place, length)
        pairs += [(owner[at][owner[at] >= 0], slot[owner[at] >= 0]) for at, slot in words.slots()]
    word = np.concatenate([w for w, _ in pairs])
    used, slot = np.unique(np.concatenate([s for _, s in pairs]), return_inverse=True)
    share = 1 / np.maximum(1, np.bincount(word, minlength=kinds))

    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.1, (DIMENSIONS, len(used)))
    softmax = rng.normal(0, 0.5, (2, DIMENSIONS))
    bias = np.zeros(2)
    squares = [np.full(p.shape, 1e-8) for p in (embedding, softmax, bias)]
    for _ in range(STEPS):
        mean = np.stack([np.bincount(word, e[slot], kinds) for e in embedding]) * share
        logit = softmax @ mean + bias[:, None]
        p = sigmoid(logit[1] - logit[0])
        error = (bad + good) * p - bad
        both = np.stack([-error, error])
        back = (softmax.T @ both) * share
        grads = [np.stack([np.bincount(slot, b[word], len(used)) for b in back]) + 0.01 * embedding, both @ mean.T, both.sum(axis=1)]
        for value, g, s in zip((embedding, softmax, bias), grads, squares):
            s *= 0.9
            s += 0.1 * g * g
            value -= RATE * g / (np.sqrt(s) + SLOW)
    table = np.zeros(1 << BITS, np.float32)
    table[used] = (softmax[1] - softmax[0]) @ embedding

    top = np.concatenate([_top_words(block, table) for block in table_blocks(texts)])
    scale, shift = 1.0, 0.0
    centre, width = top.mean(), top.std() + 1e-9
    x = (top - centre) / width
    for _ in range(500):
        error = sigmoid(scale * x + shift) - labels
        scale -= 2.0 * float((error * x).mean())
        shift -= 2.0 * float(error.mean())
    return table, scale / width, shift - scale * centre / width


def _word_values(block: Block, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The log-odds of all words back to back, and their number per document."""
    if is_long(block):
        value = np.concatenate([Words(piece).means(table) for _, piece in pieces(block, (FOLD != 32).astype(np.uint8))])
        return value, np.asarray([len(value)])
    words = Words(block)
    return words.means(table), np.diff(words.bounds)


def _top_words(block: Block, table: np.ndarray) -> np.ndarray:
    """The mean log-odds of each document's most toxic words; 0 without words. As the softmax is linear, this is its
    verdict on their averaged embeddings."""
    value, count = _word_values(block, table)
    document = np.repeat(np.arange(len(count)), count)
    order = np.lexsort((-value, document))
    rank = np.arange(len(value)) - (np.cumsum(count) - count)[document]
    wanted = np.ceil(SHARE * count)
    kept = rank < wanted[document]
    return np.bincount(document[kept], value[order][kept], len(count)) / np.maximum(1, wanted)


def score_block(block: Block, table: np.ndarray, scale: float, shift: float) -> np.ndarray:
    return sigmoid(scale * _top_words(block, table) + shift)


def score_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> DataFrame:
    """(doc_id, score) of every whole text; 1 is toxic.

    `labels` (doc_id, label 0/1) names the documents to learn from; at most `per_label` of each label are used.
    Null, empty and wordless texts are scored as having no toxic word; without labels every score is 0.5; repeated
    rows each get the same score. Texts of many megabytes are worked through in pieces, with the same result.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(labelled_texts(docs, labels, per_label)))

    def run(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            yield pa.RecordBatch.from_arrays([block.ids.cast(pa.int64()), pa.array(score_block(block, *model.value))], ["doc_id", "score"])

    return map_texts(docs, run, "doc_id long, score double")
