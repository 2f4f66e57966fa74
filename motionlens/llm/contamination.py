"""Benchmark passages inside training documents, found by winnowing.

From every run of `span - GRAM + 1` neighbouring word grams the one with the smallest hash is kept. Two
texts that share `span` consecutive words share such a run, hence keep the same gram at the same place, so
a join of the kept grams misses no shared span. Matches are then extended word by word. All of it is column
expressions: one pass over the documents, whose grams are first held against a bitmap of the benchmark's,
so that only likely matches leave the scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionlens.llm.stages import Scratch

SPAN = 13
GRAM = 5
PLACE_BITS = 31  # low bits of a kept gram: its place, up to the longest array there can be; the others: its hash
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BITMAP_WORDS = 1 << 14
BROADCAST_GRAMS = 50_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Words of a text: runs of ASCII letters and digits and of everything beyond ASCII."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def marked(hashed: Column, place: Column) -> Column:
    """A gram: its hash above PLACE_BITS, its place below."""
    return F.shiftleft(F.shiftright(hashed, PLACE_BITS), PLACE_BITS).bitwiseOR(place.cast("long"))


def with_grams(df: DataFrame, span: int, to: str) -> DataFrame:
    """Add the kept grams of the array column `folded`, hash above and place below PLACE_BITS, as array `to`."""
    gram = min(GRAM, span)
    run = span - gram + 1
    w = F.col("folded")

    def hashed(x: Column, i: Column) -> Column:
        return marked(F.xxhash64(F.lit(span), x, *(F.get(w, i + j) for j in range(1, gram))), i)

    grams = F.slice(F.transform(w, hashed), 1, F.greatest(F.size(w) - gram + 1, F.lit(0)))
    df = df.withColumn("_grams", grams)
    g = F.col("_grams")
    least = F.transform(F.slice(g, 1, F.greatest(F.size(g) - run + 1, F.lit(0))), lambda x, i: F.array_min(F.slice(g, i + 1, run)))
    return df.withColumn(to, F.array_distinct(least)).drop("_grams")


def around(gram: Column, span: int, to_words: Column) -> Column:
    """A kept gram with its place, and the words within reach of a shared span that holds it."""
    reach = span - min(GRAM, span)
    place = gram.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")
    first = F.greatest(place - reach, F.lit(0))
    near = F.slice(to_words, first + 1, place - first + min(GRAM, span) + reach)
    return F.struct(
        F.lit(span).alias("span"), F.shiftright(gram, PLACE_BITS).alias("hash"), place.alias("place"), first.alias("first"),
        F.transform(near, lambda x: F.translate(x, UPPER, LOWER)).alias("near"),
    )


def _surroundings(span: int) -> Callable[[Column], Column]:
    return lambda gram: around(gram, span, F.col("plain"))


def _slot(gram: Column) -> Column:
    return F.shiftright(gram, PLACE_BITS).bitwiseAND(F.lit(64 * BITMAP_WORDS - 1))


def bitmap(grams: DataFrame) -> DataFrame:
    """One row: an array of BITMAP_WORDS longs with a bit for every gram, of a fixed size."""
    slot = _slot(F.col("gram"))
    bits = grams.select(F.shiftright(slot, 6).alias("id"), F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int")).alias("bit"))
    empty = grams.sparkSession.range(BITMAP_WORDS).withColumn("bit", F.lit(0).cast("long"))
    merged = bits.unionByName(empty).groupBy("id").agg(F.bit_or("bit").alias("bit"))
    return merged.agg(F.array_sort(F.collect_list(F.struct("id", "bit")))["bit"].alias("bits"))


def contaminated(docs: DataFrame, benchmark: DataFrame, span: int = SPAN) -> DataFrame:
    """One row per document: doc_id, n_words, hits (the word ranges that stand in the benchmark, merged in
    none), n_hit (words inside them), items (sorted ids, as text, of the benchmark items they come from).

    A shared window is `span` consecutive words of an item; a shorter item is one window as a whole. Letters
    A-Z count as a-z. Null and wordless texts have no words and no hits; an item without an id marks words but
    is not listed; repeated rows each get their own result; an empty benchmark gives no hits.
    """
    scratch = Scratch(docs, "contamination")
    folded = lambda df: df.withColumn("folded", words(F.lower("text")))
    items = folded(benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text"))).where(F.size("folded") > 0)
    items = scratch.store(items.withColumn("span", F.least(F.size("folded"), F.lit(span))))
    spans = sorted(r[0] for r in items.select("span").distinct().collect())  # at most `span` values

    kept = None
    for n in spans:
        own = with_grams(items.where(F.col("span") == n), n, "gram").select("item", "text", F.explode("gram").alias("gram"))
        own = own.select("item", "gram", around(F.col("gram"), n, words(F.col("text"))).alias("there"))
        kept = own if kept is None else kept.unionByName(own)
    found = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    found = folded(found).withColumn("n_words", F.size("folded").cast("long"))
    likely = []
    if spans:
        kept = scratch.store(kept)
        found = found.withColumn("bits", bitmap(kept).scalar())
        for n in spans:
            found = with_grams(found, n, f"kept{n}")
            found = found.withColumn(f"kept{n}", F.filter(f"kept{n}", _in_bitmap))
        found = found.withColumn("plain", F.when(F.size(F.concat(*(f"kept{n}" for n in spans))) > 0, words(F.col("text"))))
        likely = [F.transform(f"kept{n}", _surroundings(n)) for n in spans]
    likely = F.concat(*likely) if likely else F.array().cast("array<struct<span:int,hash:long,place:int,first:int,near:array<string>>>")
    found = scratch.store(found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_words", likely.alias("likely")))
    if not spans:
        return found.select("doc_id", "n_words", F.array().cast("array<struct<start:int,stop:int>>").alias("hits"), F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))

    there = kept.select("item", "there.*").toDF("item", "span", "hash", "item_place", "item_first", "item_near")
    if kept.count() <= BROADCAST_GRAMS:
        there = F.broadcast(there)
    met = found.select("row", F.explode("likely").alias("l")).select("row", "l.*").join(there, ["span", "hash"])
    hits = met.select("row", "item", F.explode(_shared_windows()).alias("start"), "span")
    hits = hits.groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("span")).alias("stop")))).alias("hits"),
        F.array_sort(F.collect_set("item")).alias("items"),
    )
    return found.drop("likely").join(hits, "row", "left").select(
        "doc_id", "n_words",
        F.coalesce("hits", F.array().cast("array<struct<start:int,stop:int>>")).alias("hits"),
        F.coalesce(covered(F.col("hits")), F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def _in_bitmap(gram: Column) -> Column:
    slot = _slot(gram)
    word = F.get(F.col("bits"), F.shiftright(slot, 6).cast("int"))
    return F.lit(1).bitwiseAND(F.call_function("shiftrightunsigned", word, slot.bitwiseAND(F.lit(63)).cast("int"))) == 1


def _shared_windows() -> Column:
    """Starts, in the document, of the windows around a joined gram whose words all agree."""
    reach = F.least(F.col("place") - F.col("first"), F.col("item_place") - F.col("item_first"))
    window = lambda near, first, place, back: F.slice(F.col(near), F.col(place) - F.col(first) - back + 1, F.col("span"))

    def agrees(back: Column) -> Column:
        here = window("near", "first", "place", back)
        return (F.size(here) == F.col("span")) & (here == window("item_near", "item_first", "item_place", back))

    return F.transform(F.filter(F.sequence(F.lit(0), reach), agrees), lambda back: F.col("place") - back)


def covered(ranges: Column) -> Column:
    """How many words sorted (start, stop) ranges cover together."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    step = lambda a, r: F.struct(
        F.greatest(a["end"], r["stop"]).alias("end"), (a["n"] + F.greatest(r["stop"] - F.greatest(r["start"], a["end"]), F.lit(0))).alias("n")
    )
    return F.aggregate(ranges, zero, step, lambda a: a["n"])


def is_contaminated() -> Column:
    """Whether benchmark words make up a twentieth of a document or more."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
