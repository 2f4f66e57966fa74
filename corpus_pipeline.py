"""From raw documents to training sequences: a chain of stages, each stored before the next one reads it.

Every stage is a function of (spark, docs, folder) and works on all rows that its predecessor kept. All but the
last return the columns of `docs`. `folder` holds the tables the corpus came with, such as the benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlens.llm import contamination, language, packing, secrets, simhash
from motionlens.llm.queries import known_languages
from motionlens.llm.stages import Scratch
from motionlens.llm.text import map_rows
from motionlens.sources.tables import read_table


def readable(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told: null texts and texts without a letter."""
    found = language.identify(docs, known_languages(docs), over=map_rows)
    return found.where(F.col("lang") != language.UNDETERMINED).select("row.*")


def numbered(docs: DataFrame, job: str) -> DataFrame:
    """(row, doc): every document with a number of its own, stored, so that each later read sees the same numbers.
    Ids cannot tell rows apart: they may be missing or repeated."""
    return Scratch(docs, job).store(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")))


def distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of every group of near copies: that with the smallest id, or any one where no row has an id."""
    rows = numbered(docs, "distinct")
    found = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    found = found.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc.doc_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = found.groupBy("component_id").agg(first.alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark, each row by its own text."""
    rows = numbered(docs, "uncontaminated")
    found = contamination.contaminated(rows.select(F.col("row").alias("doc_id"), "doc.text"), read_table(spark, folder, "benchmark"))
    return rows.join(found.where(contamination.is_contaminated()).select(F.col("doc_id").alias("row")), "row", "left_anti").select("doc.*")


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret in the texts by a mark; no document is dropped."""
    found = secrets.find_secrets(docs, over=map_rows).select("row", secrets.redacted(F.col("row.text"), F.col("spans")).alias("text"))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return found.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in sequences of power-of-two lengths, with a checksum of each piece."""
    return packing.pack(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language", readable),
    ("near-duplicates", distinct),
    ("decontamination", uncontaminated),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`; each result is written to the shared folder and read back."""
    docs = read_table(spark, folder, "documents")
    scratch = Scratch(docs, "corpus")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, folder))
    return docs
