"""Gapless row numbers within groups, without one task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Hidden columns; their names must not meet those of the input.
_PART, _BEFORE, _ROWS = "_numbering_part", "_numbering_before", "_numbering_rows"


def number_within(rows: DataFrame, group: str, order: list[str], name: str, parts: int = 256) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group``.

    Rows of a group are dealt into ``parts`` parts by a hash of ``order``;
    each part is numbered by itself and starts after the parts before it, so
    a group with a third of all rows is numbered by many tasks.  ``order``
    must tell the rows apart for numbers to be the same in every run; equal
    rows get different numbers in any order.  ``rows`` is read twice and
    should be a stored table.
    """
    dealt = rows.withColumn(_PART, F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    before = Window.partitionBy(group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(group, _PART).agg(F.count("*").alias(_ROWS))
        .withColumn(_BEFORE, F.coalesce(F.sum(_ROWS).over(before), F.lit(0)))
        .drop(_ROWS)
    )
    within = Window.partitionBy(group, _PART).orderBy(*order)
    return (
        dealt.join(starts, [group, _PART])
        .withColumn(name, F.col(_BEFORE) + F.row_number().over(within) - 1)
        .drop(_PART, _BEFORE)
    )
