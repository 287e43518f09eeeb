"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(c: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(c, UPPER, UPPER.lower())


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def text_key() -> Column:
    """Hash of the text; with the id it names a row (see the package docstring)."""
    return F.xxhash64(text_or_empty())


def slim(docs: DataFrame) -> DataFrame:
    """Id, text hash and text (null: empty) of every document."""
    return docs.select("doc_id", text_key().alias("text_key"), text_or_empty().alias("text"))


def packed(docs: DataFrame) -> DataFrame:
    """Id, text hash and the whole row as ``row``, so that no column name can clash."""
    return docs.select("doc_id", text_key().alias("text_key"), F.struct("*").alias("row"))

