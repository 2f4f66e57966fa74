"""A compressed archive of token ids: Re-Pair grammars per shard, stored in ascending document order.

A shard is a run of documents of about `SHARD_TOKENS` tokens. Frequent neighbouring ids are replaced by
a new symbol (a rule), again and again; the shard keeps the shortened symbol sequence, the rules, and how
many tokens each rule expands to. With these lengths a reader finds any token without decoding what
stands before it. Spark writes and reads the shards as rows of a Parquet table, so the archive can lie
on any storage that Spark reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlens.llm.text import blocks
from motionlens.llm.tokens import END_ID, encoder, vocabulary_path

SHARD_TOKENS = 1 << 20
BASE = 1 << 16  # rules are numbered from here; ids must be smaller
MIN_USES = 32  # a rule must replace so many pairs in its round
MIN_GAIN = 0.04  # rounds go on while they shorten the sequence by this share
SLOTS = 20  # bits of the table that counts pairs before they are told apart

SHARDS = (
    "part int, shard int, first_token long, doc_ids array<long>, doc_tokens array<int>, doc_symbols array<int>, "
    "symbols binary, rules binary, rule_tokens binary"
)


def compress(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, rules (pairs of symbols) and the new document ends of `ids`, cut at `ends`.

    Each round counts all neighbouring pairs inside documents and replaces every pair that is more
    frequent than the pairs it overlaps. No rule crosses a document end.
    """
    seq = ids.astype(np.uint32)
    rules: list[np.ndarray] = []
    made = 0
    while len(seq) > 1:
        # Pairs are counted by slots of a hash table, which differ from round to round.
        left, right = np.uint32(0x9E3779B1 + 2 * made), np.uint32(0x85EBCA77)
        slot = (((seq[:-1] * left + seq[1:]) * right) >> np.uint32(32 - SLOTS)).astype(np.int64)
        slot[ends[:-1] - 1] = 0  # no pair reaches over a document's end
        n = np.bincount(slot, minlength=1 << SLOTS).astype(np.int32)
        n[0] = 0
        uses = n[slot]
        best = uses >= MIN_USES
        best[:-1] &= uses[:-1] > uses[1:]
        best[1:] &= uses[1:] >= uses[:-1]
        at = np.flatnonzero(best)
        # One pair per slot gets a rule now; others that fell into its slot wait for a later round.
        key, slot = (seq[at].astype(np.uint64) << np.uint64(32)) | seq[at + 1], slot[at]
        pair = np.zeros(1 << SLOTS, np.uint64)
        pair[slot] = key
        own = pair[slot] == key
        at, slot = at[own], slot[own]
        good = np.bincount(slot, minlength=1 << SLOTS) >= MIN_USES
        at, slot = at[good[slot]], slot[good[slot]]
        if len(at) < MIN_GAIN * len(seq):
            break
        number = np.cumsum(good) - 1 + BASE + made
        seq[at] = number[slot]
        keep = np.ones(len(seq), bool)
        keep[at + 1] = False
        seq, ends = seq[keep], ends - np.searchsorted(at + 1, ends)
        rules.append(pair[good])
        made += int(good.sum())
    flat = np.concatenate(rules) if rules else np.zeros(0, np.uint64)
    both = np.stack([flat >> np.uint64(32), flat & np.uint64(0xFFFFFFFF)], axis=1).astype("<u4")
    return seq, both, ends


def rule_lengths(rules: np.ndarray) -> np.ndarray:
    """How many tokens each rule expands to. Rules only use earlier ones."""
    out: list[int] = []
    for a, b in rules.tolist():
        out.append((out[a - BASE] if a >= BASE else 1) + (out[b - BASE] if b >= BASE else 1))
    return np.asarray(out, "<u4")


class Shard:
    """One stored shard, opened for reading."""

    def __init__(self, symbols: bytes, rules: bytes, rule_tokens: bytes):
        self.symbols = np.frombuffer(symbols, "<u4")
        pairs = np.frombuffer(rules, "<u4").reshape(-1, 2).tolist()
        lengths = np.frombuffer(rule_tokens, "<u4").astype(np.int64)
        grown: list[list[int]] = []
        for a, b in pairs:
            grown.append((grown[a - BASE] if a >= BASE else [a]) + (grown[b - BASE] if b >= BASE else [b]))
        self.flat = np.concatenate([np.arange(BASE), np.asarray([x for g in grown for x in g], np.int64)]).astype("<u4")
        self.lengths = np.concatenate([np.ones(BASE, np.int64), lengths])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def tokens(self, first: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids that symbols[first:stop] stand for."""
        s = self.symbols[first:stop]
        n = self.lengths[s]
        ends = np.cumsum(n)
        return self.flat[np.repeat(self.starts[s] - (ends - n), n) + np.arange(ends[-1] if len(n) else 0)]

    def token_range(self, first: int, stop: int, start: int, length: int) -> np.ndarray:
        """`length` ids from `start` on, within symbols[first:stop], decoding only the symbols they touch."""
        ends = np.cumsum(self.lengths[self.symbols[first:stop]])
        a, b = np.searchsorted(ends, [start, start + length - 1], side="right")
        skipped = start - (int(ends[a - 1]) if a else 0)
        return self.tokens(first + int(a), first + int(b) + 1)[skipped : skipped + length]


def write_archive(docs: DataFrame, path: str, vocabulary: str | None = None, end_id: int = END_ID) -> None:
    """Encode every whole text, close it with `end_id`, and write the shards in ascending doc_id order.

    Null and empty texts hold the end id alone; null doc_ids come first; repeated rows are stored as often
    as they occur; an empty table gives an archive without documents. Texts are shuffled once, by ranges of
    doc_id; each range becomes one file.
    """
    file = vocabulary_path(vocabulary)
    close = np.asarray([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode_texts = encoder(file).encode
        part, shard, first = TaskContext.get().partitionId(), 0, 0
        ids: list = []
        raw: list[bytes] = []
        held = 0
        for block in blocks(batches):
            for doc_id, tokens in zip(block.ids.to_pylist(), encode_texts(block.texts.to_pylist())):
                ids.append(doc_id)
                raw.append(tokens + close)
                held += len(raw[-1]) // 4
                if held >= SHARD_TOKENS:
                    yield _stored(part, shard, first, ids, raw)
                    shard, first, ids, raw, held = shard + 1, first + held, [], [], 0
        if ids:
            yield _stored(part, shard, first, ids, raw)

    (
        docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
        .mapInArrow(encode, SHARDS)
        .write.parquet(path)
    )


def _stored(part: int, shard: int, first: int, ids: list, raw: list[bytes]) -> pa.RecordBatch:
    tokens = np.asarray([len(r) // 4 for r in raw], np.int32)
    joined = np.frombuffer(b"".join(raw), "<u4")
    if joined.max(initial=0) >= BASE:
        raise ValueError(f"token ids must be below {BASE}")
    symbols, rules, ends = compress(joined, np.cumsum(tokens))
    kept = np.diff(ends, prepend=0).astype(np.int32)
    row = [part, shard, first, ids, tokens, kept, symbols.astype("<u4").tobytes(), rules.tobytes(), rule_lengths(rules).tobytes()]
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32())] + [pa.binary()] * 3
    names = ["part", "shard", "first_token", "doc_ids", "doc_tokens", "doc_symbols", "symbols", "rules", "rule_tokens"]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: doc_id, start (tokens of all documents before it), n_tokens, ids.

    Shards are decoded independently. Only the token totals of the files, one short row each, are put in order and sent to
    every task.
    """
    shards = spark.read.parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                r = {n: batch.column(n)[i] for n in batch.schema.names}
                shard = Shard(*(r[n].as_py() for n in ("symbols", "rules", "rule_tokens")))
                raw = shard.tokens().tobytes()
                counts = np.asarray(r["doc_tokens"].values, np.int64)
                ends = np.cumsum(counts)
                starts = ends - counts
                ids = [raw[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
                out = [np.full(len(ids), r["part"].as_py(), np.int32), r["doc_ids"].values, starts + r["first_token"].as_py(), counts]
                yield pa.RecordBatch.from_arrays([*(pa.array(x) for x in out), pa.array(ids, pa.binary())], ["part", "doc_id", "start", "n_tokens", "ids"])

    files = shards.groupBy("part").agg(F.max(F.col("first_token") + F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("tokens"))
    before = files.select("part", F.coalesce(F.expr("sum(tokens) over (order by part rows between unbounded preceding and 1 preceding)"), F.lit(0)).alias("before"))
    documents = shards.mapInArrow(decode, "part int, doc_id long, start long, n_tokens long, ids binary")
    return documents.join(F.broadcast(before), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")
