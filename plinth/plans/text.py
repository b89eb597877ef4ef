"""Concatenation queries over ``text_parts(id, str1, str2, amount)``.

They show how NULL handling changes a concatenation: the strict form is
NULL as soon as one part is, the skipping form leaves NULL parts out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.text import concat_skip_nulls, concat_strict
from plinth.session import read_table

PARTS = ["id", "str1", "str2", "amount"]


def text_parts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_parts")


def concat_strict_parts(spark: SparkSession, folder: str) -> DataFrame:
    """id, str1, str2 and amount run together as text; NULL when any part is NULL."""
    return text_parts(spark, folder).select("id", concat_strict(*PARTS).alias("joined"))


CONCAT_STRICT_SQL = """
SELECT id, CAST(id AS VARCHAR) || str1 || str2 || CAST(amount AS VARCHAR) AS joined FROM text_parts
"""


def concat_skip_nulls_parts(spark: SparkSession, folder: str, sep: str = "") -> DataFrame:
    """id, str1, str2 and amount joined by ``sep``, NULL parts skipped; never NULL."""
    return text_parts(spark, folder).select("id", concat_skip_nulls(*PARTS, sep=sep).alias("joined"))


CONCAT_SKIP_NULLS_SQL = """
SELECT id, concat_ws('', CAST(id AS VARCHAR), str1, str2, CAST(amount AS VARCHAR)) AS joined FROM text_parts
"""


def concat_null_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Strict and NULL-skipping concatenation side by side, flagging where they differ."""
    strict = concat_strict(*PARTS)
    skipping = concat_skip_nulls(*PARTS)
    return text_parts(spark, folder).select(
        "id", strict.alias("strict"), skipping.alias("skipping"), strict.isNull().alias("differs")
    )


CONCAT_NULL_COMPARISON_SQL = """
SELECT id, CAST(id AS VARCHAR) || str1 || str2 || CAST(amount AS VARCHAR) AS strict,
       concat_ws('', CAST(id AS VARCHAR), str1, str2, CAST(amount AS VARCHAR)) AS skipping,
       (CAST(id AS VARCHAR) || str1 || str2 || CAST(amount AS VARCHAR)) IS NULL AS differs
FROM text_parts
"""
