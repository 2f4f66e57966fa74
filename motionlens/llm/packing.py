"""Packing documents into training sequences by power-of-two decomposition.

A document of n tokens is cut into pieces whose lengths are the powers of two that sum to n (as many of
the largest allowed length as fit, then one per remaining bit of n). Every piece is a sequence of its
own: sequences of one length form a bucket and are batched together, so nothing is padded and no
sequence mixes documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionlens.llm.text import Block, map_texts
from motionlens.llm.tokens import END_ID, encoder, vocabulary_path

MAX_LENGTH = 4096
PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


def piece_lengths(n: int, longest: int = MAX_LENGTH) -> list[int]:
    """The lengths, longest first, into which a document of n tokens is cut."""
    whole, rest = divmod(n, longest)
    return [longest] * whole + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack(docs: DataFrame, vocabulary: str | None = None, longest: int = MAX_LENGTH, end_id: int = END_ID) -> DataFrame:
    """One row per piece: doc_id, start, length, doc_tokens, ids (unsigned 32-bit, little-endian),
    sequence_id, offset.

    `end_id` closes every document, so null and empty texts give one piece of one token. Repeated rows
    are packed as often as they occur; an empty table gives no rows; a null doc_id stays null. `longest`
    must be a power of two. The low four bits of sequence_id are the bucket (log2 of the length), the
    others number the pieces. One pass over the texts, no shuffle.
    """
    if longest & (longest - 1) or not 0 < longest < 1 << 16:
        raise ValueError("the longest sequence must be a power of two below 65,536")
    path = vocabulary_path(vocabulary)
    close = np.asarray([end_id], "<u4").tobytes()

    def cut(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        for block in blocks:
            rows: list[tuple] = []
            for doc_id, ids in zip(block.ids.to_pylist(), encode(block.texts.to_pylist())):
                ids += close
                n, start = len(ids) // 4, 0
                for length in piece_lengths(n, longest):
                    rows.append((doc_id, start, length, n, ids[4 * start : 4 * (start + length)]))
                    start += length
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    bucket = F.log2("length").cast("long")
    return (
        map_texts(docs, cut, PIECES)
        .withColumn("sequence_id", F.shiftleft(F.monotonically_increasing_id(), 4) + bucket)
        .withColumn("offset", F.lit(0).cast("long"))
    )


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write the sequences as Parquet, one folder per length, ready for batches of equal length."""
    pieces.write.partitionBy("length").mode("errorifexists").parquet(path)
