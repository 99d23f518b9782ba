"""Record keys and publication labels.

Mentions are grouped by a record key: the record id and publication title
joined by `|`, cut to a fixed width and always followed by `...`.  Records
loaded twice, older versions and any ids whose keys coincide therefore form
one group.  The publication label shown on edges is recovered from the key,
so a long title is cut the same way in both places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_WIDTH = 35


def record_key(record_id: Column, publication: Column, width: int | None = KEY_WIDTH) -> Column:
    """`id|publication` (null publication as ''), cut to `width` characters plus `...`.

    With `width=None` the whole text is the key and no `...` is added.
    """
    full = F.concat(record_id, F.lit("|"), F.coalesce(publication, F.lit("")))
    if width is None:
        return full
    return F.concat(F.substring(full, 1, width), F.lit("..."))


def publication_label(key: Column) -> Column:
    """The key's text after its first `|`, up to the next `...`."""
    return F.substring_index(F.substr(key, F.instr(key, "|") + 1), "...", 1)
