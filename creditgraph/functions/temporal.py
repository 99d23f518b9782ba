"""Years, intervals and activity spells of the dynamic graph.

A spell is the five time attributes a dynamic-graph viewer reads:
`start` and `end` as integer years, `onset = start + 0.0`,
`terminus = end + 0.9` and `duration = end - start + 0.9`, the last three as
DECIMAL(5,1) so they print with exactly one digit after the point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPELL_TYPE = "decimal(5,1)"


def year_of(date: Column) -> Column:
    """The first four characters of a date as INT when they are ASCII digits, else null."""
    return F.when(date.rlike(r"^[0-9]{4}"), F.substring(date, 1, 4).cast("int"))


def interval_text(start: Column, end: Column) -> Column:
    """`<[start, end]>`, null when the start year is unknown."""
    return F.when(start.isNotNull(), F.format_string("<[%d, %d]>", start, end))


def activity_spell(start: Column, end: Column) -> list[Column]:
    """onset, terminus and duration columns for a [start, end] span."""
    known = start.isNotNull() & end.isNotNull()
    return [
        F.when(known, start.cast(SPELL_TYPE)).alias("onset"),
        F.when(known, (end + F.lit(0.9).cast("decimal(2,1)")).cast(SPELL_TYPE)).alias("terminus"),
        F.when(known, (end - start + F.lit(0.9).cast("decimal(2,1)")).cast(SPELL_TYPE)).alias(
            "duration"
        ),
    ]
