"""Whole texts inside tasks: blocks of raw UTF-8 bytes from Arrow batches, and word and gram hashes on them.

The helpers work on many documents at once with numpy, so no Python code runs per word or per byte.
A block holds about `BLOCK_BYTES` of text (more when a single document is longer), which bounds a
task's memory whatever the size of its partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64


class Block:
    """Consecutive documents: their ids, raw bytes back to back, and `ends` (byte offsets, from 0)."""

    def __init__(self, ids: pa.Array, texts: pa.Array):
        texts = texts.cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        self.ids = ids
        self.is_null = np.asarray(texts.is_null())
        self.data = whole[offsets[0] : offsets[-1]]
        self.ends = offsets - offsets[0]
        self.texts = texts

    def __len__(self) -> int:
        return len(self.ids)

    def per_document(self, positions: np.ndarray) -> np.ndarray:
        """Bounds such that document d owns the sorted byte `positions[b[d]:b[d + 1]]`."""
        return np.searchsorted(positions, self.ends)

    def raw(self) -> Iterator[bytes]:
        """Each document's UTF-8 bytes; null gives empty bytes."""
        whole = self.data.tobytes()
        ends = self.ends.tolist()
        return (whole[a:b] for a, b in zip(ends, ends[1:]))


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Cut Arrow batches of (id, text) into blocks of bounded text size; empty batches are skipped."""
    for batch in batches:
        for start, stop in cuts(batch.column(1)):
            yield Block(batch.column(0).slice(start, stop - start), batch.column(1).slice(start, stop - start))


def cuts(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about BLOCK_BYTES together."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, side="right")))
        yield start, stop
        start = stop


def pieces(block: Block, classes: np.ndarray, back: int = 0) -> Iterator[tuple[Block, Block]]:
    """A block of one long text in pieces of about BLOCK_BYTES, so that work on it needs little memory.

    Texts are cut only between runs of one byte class. Each piece comes twice: its `back` last runs before it alone,
    and these with the piece itself. What the second gives beyond the first is the piece's own part of a sum over
    the text. Bytes beyond ASCII must share one class, so that no character is cut.
    """
    kinds = classes[block.data]
    edges = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
    wanted = np.searchsorted(edges, np.arange(BLOCK_BYTES, len(kinds), BLOCK_BYTES))
    stops = np.unique([*edges[wanted[wanted < len(edges)]], len(kinds)])
    part = lambda a, b: Block(block.ids, pa.array([block.data[a:b].tobytes()], pa.large_binary()))
    first = start = 0
    for stop in stops.tolist():
        yield part(first, start), part(first, stop)
        words, _ = runs(kinds[first:stop], np.asarray([0, stop - first]))
        first += int(words[-back]) if 0 < back <= len(words) else 0 if back else stop - first
        start = stop


def is_long(block: Block) -> bool:
    """Whether the block is a single text beyond the usual size of a block."""
    return len(block) == 1 and len(block.data) > BLOCK_BYTES


def table_blocks(table: pa.Table) -> Iterator[Block]:
    """The same for a small table on the driver; the first column takes the place of the ids."""
    return blocks(iter(table.combine_chunks().to_batches()))


def map_texts(docs: DataFrame, fn: Callable[[Iterator[Block]], Iterator[pa.RecordBatch]], schema: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Run `fn` over blocks of every document. Other columns of `docs` are neither read nor kept."""
    pairs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return pairs.mapInArrow(lambda batches: fn(blocks(batches)), schema)


def map_rows(docs: DataFrame, fn: Callable[[Iterator[Block]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Like `map_texts` for an `fn` that returns one row per document, with the whole document row beside its
    result, as the struct column `row`, so that no name can clash and no join is needed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0)
            ids, texts = pc.struct_field(rows, "doc_id").cast(pa.int64()), pc.struct_field(rows, "text").cast(pa.string())
            for start, stop in cuts(texts):
                n = stop - start
                for out in fn(iter([Block(ids.slice(start, n), texts.slice(start, n))])):
                    yield pa.RecordBatch.from_arrays([rows.slice(start, n), *out.columns], ["row", *out.schema.names])

    whole = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    return whole.mapInArrow(run, StructType([whole.schema["row"], *StructType.fromDDL(schema)]))


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of MULTIPLIER and of its inverse, modulo 2^64."""
    out = []
    for base in (MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64)):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span [start, stop): equal bytes give equal hashes wherever they stand.

    The hash is a polynomial over the bytes, read off one running sum for all spans.
    """
    size = 1 << max(16, int(len(data) + 1).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * down[starts])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any of them can index a table."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def runs(classes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and stops of maximal runs of one non-zero class that cross no document end."""
    if not len(classes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = np.empty(len(classes) + 1, bool)
    cut[0] = cut[-1] = True
    np.not_equal(classes[1:], classes[:-1], out=cut[1:-1])
    cut[ends] = True
    at = np.flatnonzero(cut)
    keep = classes[at[:-1]] != 0
    return at[:-1][keep], at[1:][keep]
