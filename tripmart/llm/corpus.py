"""Table readers and shared column helpers for a text corpus."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.sources.tables import table_location

DOCUMENT_KEY_TYPE = "struct<id_hash bigint, text_hash bigint>"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `pages` or `embeddings` table from `data_dir`."""
    return spark.read.parquet(table_location(data_dir, table_name))


def tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def valid_utf8_text() -> Column:
    """Return `text` with invalid UTF-8 replaced by U+FFFD. Spark tolerates invalid bytes, but Python doesn't."""
    return F.make_valid_utf8("text")


def document_key() -> Column:
    """Build a join key that identifies a document across scans, even if ids are null or shared by different texts."""
    return F.struct(
        F.xxhash64("doc_id").alias("id_hash"), F.xxhash64("text").alias("text_hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
