"""Column expressions shared by the operators.

Every function here takes and returns `pyspark.sql.Column` objects built from
Spark built-ins, so they stay inside whole-stage code generation.
"""

from creditgraph.functions.names import (
    clean_name,
    person_name,
    sanitize,
    trim_controls,
)
from creditgraph.functions.temporal import (
    activity_spell,
    interval_text,
    year_of,
)
from creditgraph.functions.keys import publication_label, record_key

__all__ = [
    "activity_spell",
    "clean_name",
    "interval_text",
    "person_name",
    "publication_label",
    "record_key",
    "sanitize",
    "trim_controls",
    "year_of",
]
