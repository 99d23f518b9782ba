"""Name building and cleaning.

A credited name becomes a graph node only after a fixed sequence of repairs
that undo the artefacts of the catalogue's XML export (stray leading or
trailing commas, a comma left behind by an empty family or given name) and
then sanitises the characters that would break GML quoting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000-U+0020 at either end of a string: spaces, tabs, line breaks
# and other control characters.  Spark's trim() only removes spaces.
_EDGE_CONTROLS = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# Characters that are replaced by '_' in node names and GML strings.
UNSAFE_CHARS = '[]"'


def trim_controls(col: Column) -> Column:
    """Remove characters U+0000-U+0020 from both ends."""
    return F.regexp_replace(col, _EDGE_CONTROLS, "")


def person_name(family: Column, given: Column) -> Column:
    """`family, given` with a missing part as '' (the comma always stays)."""
    return F.concat(F.coalesce(family, F.lit("")), F.lit(", "), F.coalesce(given, F.lit("")))


def sanitize(col: Column) -> Column:
    """Replace each `[`, `]` and `"` with `_`."""
    return F.translate(col, UNSAFE_CHARS, "___")


def clean_name(raw: Column) -> Column:
    """Repair a raw credited name into its node name.

    Steps, each followed by a trim of U+0000-U+0020: drop a leading `, `;
    collapse `,<white space>, ` into `, `; drop one trailing `,`.  Finally
    `[`, `]` and `"` become `_`.  A result of '' means the credit is blank.
    """
    s = trim_controls(raw)
    s = trim_controls(F.regexp_replace(s, r"^, ", ""))
    s = trim_controls(F.regexp_replace(s, r"(?U),\s+, ", ", "))
    s = trim_controls(F.regexp_replace(s, r",\z", ""))
    return sanitize(s)
