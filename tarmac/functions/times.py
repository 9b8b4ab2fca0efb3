"""Parsing of sale and departure times held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.text import col_of

TIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"


def parse_time(c: str | Column, strict: bool = False) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text -> ``timestamp_ntz`` (wall clock, no zone).

    Text of another shape or with impossible fields gives NULL; with
    ``strict=True`` it fails the job instead.  NULL stays NULL.
    """
    text = col_of(c)
    parsed = F.when(text.rlike(TIME_TEXT), text.try_cast("timestamp_ntz"))
    if not strict:
        return parsed
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("malformed time: "), text)),
    ).otherwise(parsed).cast("timestamp_ntz")


def parse_date(c: str | Column, strict: bool = False) -> Column:
    """``yyyy-MM-dd`` text -> ``date``; other text gives NULL unless strict."""
    text = col_of(c)
    parsed = F.when(text.rlike(DATE_TEXT), text.try_cast("date"))
    if not strict:
        return parsed
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("malformed date: "), text)),
    ).otherwise(parsed).cast("date")
