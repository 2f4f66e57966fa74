"""Language identification by prediction by partial matching.

For every language a tree of byte contexts, up to ORDER bytes deep, holds how often each byte followed. A text's
code length under a language is the sum over its bytes of the bits that the longest known context needs for
the byte; a context that never saw the byte pays its escape and hands over to the next shorter one. The
statistics are frozen after training, so the lengths are exact and additive. The language with the shortest
code wins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from motionlens.llm.samples import labelled_texts
from motionlens.llm.text import Block, map_texts

ORDER = 3
SAMPLE_PER_LANGUAGE = 400
UNDETERMINED = "und"
STEP = 1 << 21  # bytes whose code lengths are looked up at once
IS_LETTER = np.asarray([b < 128 and chr(b).isalpha() for b in range(256)])


class Index:
    """Positions of 32-bit keys in a hash table with open addressing, looked up for whole arrays."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys.astype(np.uint32)
        self.shift = np.uint32(max(4, 32 - max(8, int(8 * len(keys)).bit_length())))
        self.slots = np.full(1 << (32 - int(self.shift)), -1, np.int32)
        left, slot = np.arange(len(keys), dtype=np.int32), self._slot(self.keys)
        while len(left):
            free = self.slots[slot] < 0
            self.slots[slot[free]] = left[free]
            missed = self.slots[slot] != left
            left, slot = left[missed], (slot[missed] + 1) % len(self.slots)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint32(2654435761)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, or -1."""
        slot = self._slot(keys)
        out = self.slots[slot]
        if not len(self.keys):
            return out
        open_ = np.flatnonzero((out >= 0) & (self.keys[out] != keys))
        while len(open_):
            slot[open_] = (slot[open_] + 1) % len(self.slots)
            out[open_] = self.slots[slot[open_]]
            at = out[open_]
            open_ = open_[(at >= 0) & (self.keys[at] != keys[open_])]
        return out


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts with the ORDER bytes before it, as one number, and each text's end. A text
    starts as if after line breaks."""
    start = b"\n" * ORDER
    data = np.frombuffer(b"".join(start + t for t in texts), np.uint8).astype(np.uint32)
    lengths = np.asarray([len(t) for t in texts], np.int64)
    gram = np.zeros(len(data), np.uint32)
    for back in range(ORDER + 1):
        gram[back:] |= data[: len(data) - back] << np.uint32(8 * back)
    inside = np.ones(len(data), bool)
    firsts = np.cumsum(lengths + ORDER) - lengths - ORDER
    for i in range(ORDER):
        inside[firsts + i] = False
    return gram[inside], np.cumsum(lengths)


class Model:
    """Frozen code lengths, in bits, of every context and byte seen in any language.

    `byte[o]` gives the languages' costs of a byte after o known bytes; `escape[o]` those of leaving a context of o
    bytes for the next shorter one (nothing where a language never saw the context).
    """

    def __init__(self, texts: dict[str, list[bytes]]):
        self.languages = sorted(texts)
        n = len(self.languages)
        grams = [_grams(texts[name])[0] for name in self.languages]
        self.byte: list[tuple[Index, np.ndarray]] = []
        self.escape: list[tuple[Index, np.ndarray]] = []
        for order in range(ORDER + 1):
            mask = np.uint32((1 << 8 * (order + 1)) - 1)
            own = [np.unique(g & mask, return_counts=True) for g in grams]
            keys = np.unique(np.concatenate([k for k, _ in own])) if own else np.zeros(0, np.uint32)
            count = np.zeros((len(keys), n))
            for i, (k, c) in enumerate(own):
                count[np.searchsorted(keys, k), i] = c
            contexts, of = np.unique(keys >> np.uint32(8), return_inverse=True)
            total, kinds = np.zeros((len(contexts), n)), np.zeros((len(contexts), n))
            np.add.at(total, of, count)
            np.add.at(kinds, of, count > 0)
            leave = np.where(total > 0, -np.log2(np.maximum(kinds, 1) / np.maximum(total + kinds, 1)), 0)
            shorter = self.costs(keys, order - 1)
            known = -np.log2(np.maximum(count, 1) / np.maximum(total + kinds, 1)[of])
            self.byte.append((Index(keys), np.where(count > 0, known, leave[of] + shorter).astype(np.float32)))
            self.escape.append((Index(contexts), leave.astype(np.float32)))

    def costs(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Bits that each language needs for the last byte of each gram, from contexts of `order` bytes down."""
        if order < 0:
            return np.full((len(grams), len(self.languages)), 8.0, np.float32)
        key = grams & np.uint32((1 << 8 * (order + 1)) - 1)
        index, bits = self.byte[order]
        at = index.find(key)
        out = bits[at] if len(bits) else np.zeros((len(grams), len(self.languages)), np.float32)
        new = np.flatnonzero(at < 0)
        if len(new):
            index, leave = self.escape[order]
            context = index.find(key[new] >> np.uint32(8))
            paid = np.where(context[:, None] >= 0, leave[context], 0) if len(leave) else 0
            out[new] = paid + self.costs(grams[new], order - 1)
        return out

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits per text and language."""
        grams, ends = _grams(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(grams), STEP):  # lengths add up, so a long text needs no more memory than a step
            part = self.costs(grams[at : at + STEP])
            sums = np.zeros((len(part) + 1, len(self.languages)))
            np.cumsum(part, axis=0, out=sums[1:])
            total += np.diff(sums[np.clip(ends - at, 0, len(part))], axis=0, prepend=0)
        return total


def has_letter(block: Block) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    ascii_letters = np.concatenate([[0], np.cumsum(IS_LETTER[block.data])])
    out = np.diff(ascii_letters[block.ends]) > 0
    for i in np.flatnonzero(~out & (np.diff(block.ends) > 0)).tolist():
        out[i] = any(map(str.isalpha, block.texts[i].as_py()))
    return out


def identify(docs: DataFrame, labels: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, over: Callable = map_texts) -> DataFrame:
    """(doc_id, lang, score) of every whole text: the language with the shortest code, and its probability among the
    learned ones if all were as likely beforehand.

    `labels` (doc_id, label) names the documents to learn from, at most `per_language` of each language. Null texts and
    texts without a letter are `und` with score 0, as is everything when nothing was learned; equal codes go to the
    first language by name; repeated rows each get the same result. With `over=map_rows` the rows come along.
    """
    sample = labelled_texts(docs, labels, per_language).to_pydict()
    texts: dict[str, list[bytes]] = {}
    for text, label in zip(sample["text"], sample["label"]):
        texts.setdefault(label, []).append(text.encode())
    model = docs.sparkSession.sparkContext.broadcast(Model(texts))

    def run(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        names = np.asarray([*model.value.languages, UNDETERMINED], object)
        for block in blocks:
            best, score = np.full(len(block), len(names) - 1), np.zeros(len(block))
            known = has_letter(block)
            if len(names) > 1 and known.any():
                bits = model.value.code_lengths(list(block.raw()))[known]
                best[known] = bits.argmin(axis=1)
                score[known] = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
            yield pa.RecordBatch.from_arrays([block.ids.cast(pa.int64()), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang", "score"])

    return over(docs, run, "doc_id long, lang string, score double")


