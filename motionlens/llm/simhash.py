"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Links are found with deletion-variant signatures. For d allowed bits the 64-bit fingerprint is cut into
d // 2 + 1 segments, so two linked fingerprints have a segment that differs in at most one bit. Each
fingerprint is indexed under every segment with one bit wiped out; linked fingerprints meet under an
equal key and are verified on all 64 bits. Equal fingerprints count as one from the start, so exact copies
cost nothing here.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionlens.llm.components import components
from motionlens.llm.stages import Scratch
from motionlens.llm.text import Block, map_texts

SEED = 42
GROUP_ROWS = 200_000  # index entries that one task call compares
HOT_VALUES = 20_000  # fingerprints sharing a segment beyond which their keys are refined
FEW = 24  # groups up to this size are compared pair by pair, all groups at once


def fingerprint(text: bytes, words_per_shingle: int = 3) -> int:
    """The SimHash of a UTF-8 text: ASCII letters in lower case, words cut at ASCII white space."""
    words = text.lower().split()
    n = max(1, len(words) - words_per_shingle + 1)
    if len(words) > words_per_shingle:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle))))
    elif words:
        shingles = iter([b" ".join(words)])
    else:
        return 0
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    hashes = np.fromiter((digest(s, SEED) for s in shingles), ">u8", n)
    for i in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit number) of every whole text; null and wordless texts have 0."""

    def run(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            found = np.asarray([fingerprint(t, words_per_shingle) for t in block.raw()], np.uint64)
            yield pa.RecordBatch.from_arrays([block.ids.cast(pa.int64()), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return map_texts(docs, run, "doc_id long, fingerprint long")


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def segment_masks(bits: int, max_bits: int) -> list[int]:
    """Masks that cut the set bits of `bits` into max_bits // 2 + 1 segments."""
    at, parts = [b for b in range(64) if bits >> b & 1], max_bits // 2 + 1
    return [sum(1 << b for b in at[len(at) * i // parts : len(at) * (i + 1) // parts]) for i in range(parts)]


def wiped_masks(bits: int, max_bits: int) -> list[int]:
    """Each segment of `bits` without one of its bits, for every such bit, as signed numbers."""
    return [_signed(s & ~(1 << b)) for s in segment_masks(bits, max_bits) for b in range(64) if s >> b & 1]


def links(prints: DataFrame, max_bits: int, hot: int = HOT_VALUES) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect exactly those within `max_bits` of each other,
    directly or through other links. `prints` has one column, fingerprint, without repeats."""
    segments = segment_masks(-1, max_bits)
    masks = wiped_masks(-1, max_bits)
    keyed = prints.select("fingerprint", F.explode(F.array(*map(F.lit, masks))).alias("mask"))
    value = F.col("fingerprint").bitwiseAND(F.col("mask"))
    keyed = keyed.withColumn("value", value).withColumn("fine", F.lit(0).cast("long"))
    crowded = _crowded(prints, segments, hot)
    if not crowded.isEmpty():
        # Many fingerprints share this key: cut the other bits into segments too and wipe one bit out there.
        finer = F.create_map(*(x for s in segments for m in masks if not m & ~_signed(s) for x in (F.lit(m), F.array(*map(F.lit, wiped_masks(~s, max_bits))))))
        marked = keyed.drop("fine").join(crowded.withColumn("crowded", F.lit(True)), ["mask", "value"], "left")
        keyed = marked.select("fingerprint", "mask", "value", F.explode(F.when(F.col("crowded"), finer[F.col("mask")]).otherwise(F.array(F.lit(0).cast("long")))).alias("fine"))
    bins = max(1, prints.count() * len(masks) // GROUP_ROWS)
    place = F.pmod(F.xxhash64("mask", "value", "fine", F.col("fingerprint").bitwiseAND(F.col("fine"))), F.lit(bins))

    def verify(rows: pa.Table) -> pa.Table:
        a, b = linked(*(rows[c].to_numpy().view(np.uint64) for c in ("fingerprint", "mask", "fine")), max_bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return keyed.select(place.alias("bin"), "fingerprint", "mask", "fine").groupBy("bin").applyInArrow(verify, "a long, b long")


def _crowded(prints: DataFrame, segments: list[int], hot: int) -> DataFrame:
    """Keys (mask, value) of segments that more than `hot` distinct fingerprints share."""
    parts = prints.select("fingerprint", F.explode(F.array(*(F.lit(_signed(s)) for s in segments))).alias("segment"))
    many = parts.groupBy("segment", F.col("fingerprint").bitwiseAND(F.col("segment")).alias("v")).count().where(F.col("count") > hot)
    bit = F.explode(F.array(*(F.lit(_signed(1 << b)) for b in range(64)))).alias("bit")
    wiped = many.select("segment", "v", bit).where(F.col("segment").bitwiseAND(F.col("bit")) != 0)
    mask = F.col("segment").bitwiseXOR(F.col("bit"))
    return wiped.select(mask.alias("mask"), F.col("v").bitwiseAND(mask).alias("value")).distinct()


def linked(prints: np.ndarray, masks: np.ndarray, fine: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Verified links within groups of an equal key (all rows of a key are given)."""
    fixed = prints & (masks | fine)
    order = np.lexsort((prints, fine, masks, fixed))
    prints, masks, fine, fixed = prints[order], masks[order], fine[order], fixed[order]
    fresh = np.ones(len(prints), bool)
    fresh[1:] = (fixed[1:] != fixed[:-1]) | (masks[1:] != masks[:-1]) | (fine[1:] != fine[:-1])
    starts = np.flatnonzero(fresh)
    sizes = np.diff(starts, append=len(prints))
    left, right = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    for d in range(1, FEW):
        groups = (sizes > d) & (sizes <= FEW)
        if not groups.any():
            break
        n = sizes[groups] - d
        i = np.repeat(starts[groups] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        i = i[np.bitwise_count(prints[i] ^ prints[i + d]) <= max_bits]
        left.append(prints[i])
        right.append(prints[i + d])
    for start, size in zip(starts[sizes > FEW].tolist(), sizes[sizes > FEW].tolist()):
        a, b = spanning_links(prints[start : start + size], max_bits)
        left.append(a)
        right.append(b)
    pairs = np.unique(np.stack([np.concatenate(left), np.concatenate(right)], axis=1), axis=0)
    return np.ascontiguousarray(pairs[:, 0]), np.ascontiguousarray(pairs[:, 1])


def spanning_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """At most n - 1 links that connect all of n fingerprints that short steps connect."""
    rest, left, right = prints, [], []
    while len(rest):
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            x = front.pop()
            near = np.bitwise_count(rest ^ x) <= max_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                front.extend(found)
                left.append(found)
                right.append(np.full(len(found), x))
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id): documents linked by fingerprints at most `max_bits` apart share the
    smallest doc_id among them.

    Null, empty and wordless texts have fingerprint 0, linked like any other. Repeated rows are returned as
    often as they occur; a null doc_id never names a component unless all its members lack one.
    """
    scratch = Scratch(docs, "near-duplicates")
    prints = scratch.store(fingerprints(docs, words_per_shingle))
    distinct = scratch.store(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = components(links(distinct.select("fingerprint"), max_bits), scratch)
    members = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    members = scratch.store(members.select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    named = members.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(members.join(named, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")
