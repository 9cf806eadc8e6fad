"""Column expressions over texts, and written intermediate tables."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.config import run_dir

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = "[ \\t-\\r]+"


def lower_ascii(c: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    letters = F.translate(c, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(c) == F.char_length(c), F.lower(c)).otherwise(letters)


def split_words(c: Column, separators: str = BLANK_RUN) -> Column:
    """The words between runs of separators (a regular expression), none for a null text."""
    return F.array_remove(F.split(F.coalesce(c, F.lit("")), separators), "")


def written(df: DataFrame, job: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage.

    Executors that are lost later cost no recomputation of what the table holds.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hashed_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` of the rows, chosen by a hash of the key; all of them if there are no more."""
    share = min(1.0, limit / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 20)) < int(share * (1 << 20)))
