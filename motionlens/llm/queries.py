"""Jobs over a folder of tables: each function takes (spark, folder) and returns one digest row per item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlens.llm import addresses, contamination, grammar, language, licences, neighbours, packing, quality, secrets, simhash, toxicity
from motionlens.llm.samples import id_remainder
from motionlens.sources.tables import new_run_dir, read_table


# Sites that a crawl takes or leaves: (verdict, host, path).
PAGE_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of at most 4,096 tokens; one row per piece."""
    return packing.pack(read_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def archived_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to a compressed archive and read all of them back."""
    path = f"{new_run_dir(spark, 'token-archive')}/shards"
    grammar.write_archive(read_table(spark, folder, "documents"), path)
    return grammar.read_archive(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the smallest doc_id among its near copies."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of its words that stand in benchmark items, and the judgement on it."""
    found = contamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contamination.is_contaminated().alias("contaminated"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every 20th vector."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices per document: the exact phrases' places and labels, and all labels with near spellings."""
    found = licences.find_notices(read_table(spark, folder, "documents"))
    found = found.withColumn("base", F.filter("notices", licences.is_base))
    labels = lambda c: F.array_join(F.array_sort(F.array_distinct(F.transform(c, lambda n: n["label"]))), ",")
    starts = F.transform("base", lambda n: n["word"])
    likeness = F.array_max(F.transform("notices", lambda n: 1 - n["edits"] / n["length"]))
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels("base").alias("base_labels"), labels("notices").alias("labels"), F.coalesce(likeness, F.lit(0.0)).alias("score"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts and a digest of the known forms, and all spans."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))
    known = F.filter("spans", lambda s: s["kind"] < secrets.KINDS.index("random"))
    names = F.array(*map(F.lit, secrets.KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        place = secrets.KINDS.index(kind)
        return F.size(F.filter("spans", lambda s: s["kind"] == place)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(known), 256).alias("base_sha256"), listed("spans").alias("spans"))


def _judged(found: DataFrame, parts: int, held_out: int) -> DataFrame:
    """Scores with the document's side of the split and the decision at 0.3."""
    return found.select("doc_id", (id_remainder(parts) == held_out).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from labelled ones outside the held-out fifth."""
    labels = read_table(spark, folder, "labels").where(id_remainder(5) != 0).select("doc_id", F.col("quality").alias("label"))
    return _judged(quality.score_quality(read_table(spark, folder, "documents"), labels), 5, 0)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from labelled ones outside the held-out quarter."""
    labels = read_table(spark, folder, "labels").where(id_remainder(4) != 2).select("doc_id", F.col("toxic").alias("label"))
    return _judged(toxicity.score_toxicity(read_table(spark, folder, "documents"), labels), 4, 2)


def known_languages(docs: DataFrame) -> DataFrame:
    """(doc_id, label) of the documents to learn languages from."""
    return docs.where(id_remainder(5) != 0).select("doc_id", F.col("lang").alias("label"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from documents outside the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    found = language.identify(docs, known_languages(docs))
    return found.select("doc_id", (id_remainder(5) == 0).alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be taken, by the crawl's rules and by its aliases."""
    return addresses.judge_pages(read_table(spark, folder, "pages"), PAGE_RULES)
