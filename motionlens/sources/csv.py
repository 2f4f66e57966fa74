"""CSV exports of readings: read with their header, every value as text, typing left to the
reading sources (so an unparsable value becomes null instead of failing the read)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Values keep their spaces and quotes.
_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def read_csv(spark: SparkSession, path: str, infer_types: bool = False, multi_line: bool = True) -> DataFrame:
    """A CSV file or folder with a header row; all columns as text unless `infer_types`.

    Quoted fields may span lines (free-text notes), for which each file is read by one task; with
    `multi_line=False` large files are split among tasks.
    """
    reader = spark.read.options(**_OPTIONS, multiLine=multi_line)
    if infer_types:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` as CSV with a header, overwriting `path`, with the options `read_csv` expects."""
    opts = {k: v for k, v in _OPTIONS.items() if k not in ("inferSchema", "mode")}
    df.write.mode("overwrite").options(**opts).csv(path)
