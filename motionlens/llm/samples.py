"""Bounded samples of labelled documents, for fitting small models on the driver."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXCERPTS = 8  # a longer text is learned from by so many excerpts, evenly spread from its start to its end
EXCERPT_CHARS = 4_096
GROUPS = 1_024  # ids are ranked in so many groups per label first, so that no task ranks all ids of a label


def id_remainder(parts: int, id_col: str = "doc_id") -> Column:
    """The CRC-32 of an id, written as text, modulo `parts`: a stable split of documents."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts


def excerpted(text: Column) -> Column:
    """The text, or evenly spread excerpts of a long one, which bound what a fit has to hold."""
    spread = F.transform(
        F.sequence(F.lit(0), F.lit(EXCERPTS - 1)),
        lambda i: F.substring(text, (i * ((F.length(text) - EXCERPT_CHARS) / (EXCERPTS - 1))).cast("int") + 1, F.lit(EXCERPT_CHARS)),
    )
    return F.when(F.length(text) <= EXCERPTS * EXCERPT_CHARS, text).otherwise(F.array_join(spread, "\n"))


def labelled_texts(docs: DataFrame, labels: DataFrame, per_label: int) -> pa.Table:
    """Up to `per_label` documents of each label: (text, label), chosen by a hash of the id.

    `labels` has the columns doc_id and label; rows with a null in either are left out, as are null texts. Long texts
    give excerpts. Only ids are ranked; the texts of the chosen ones are then fetched.
    """
    chosen = labels.select("doc_id", "label").dropna().withColumn("order", F.xxhash64("doc_id", F.lit(7)))
    for group in (["label", F.pmod("order", F.lit(GROUPS))], ["label"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("order", "doc_id"))
        chosen = chosen.withColumn("n", place).where(F.col("n") <= per_label).drop("n")
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    found = texts.join(F.broadcast(chosen.drop("order")), "doc_id").select(excerpted(F.col("text")).alias("text"), "label", F.xxhash64("doc_id").alias("o"))
    return found.orderBy("o", "text").drop("o").toArrow()


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))
