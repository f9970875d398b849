"""Column helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letralake.session import stored as stored


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often
    ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased; every other character unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def packed(rows: DataFrame) -> DataFrame:
    """``rows`` as the one column ``row``, whose fields can't clash with the names
    that an operator gives to its own columns."""
    return rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"))


def unpacked(names: list[str], **changed: Column) -> list[Column]:
    """The fields of ``row`` as columns again, some with another value."""
    return [changed.get(c, F.col("row")[c]).alias(c) for c in names]


def bit(position: Column) -> Column:
    """The 64-bit number with only this bit set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))


def drop_stored(table: DataFrame) -> None:
    """Delete a table that :func:`stored` wrote, once no later step reads it."""
    sc = table.sparkSession.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(table.stored_in)
    path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


# Rows of a few numbers that may be sent to every executor: some 50 MB.
MAX_BROADCAST_ROWS = 1_000_000


def sent_if_small(rows: DataFrame) -> DataFrame:
    """These stored rows, marked to be sent to every executor if they are few
    enough; else both sides of a join are shuffled."""
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows
