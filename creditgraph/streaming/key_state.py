"""The names of each record key, kept in Spark's state store while exports stream in.

A batch loads and updates only the keys that it touches.  A key is one record with its versions, so its
state is about as large as a record's list of credits.  With the RocksDB provider, which `build_session` sets,
the state need not fit in the executors' memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState

COUNTED_SCHEMA = (
    "record_key STRING, label STRING, name STRING, m BIGINT, start INT, `end` INT, first_seen TIMESTAMP_NTZ"
)
MEMBER_SCHEMA = (
    "record_key STRING, label STRING, name STRING, m BIGINT, m_before BIGINT, changed BOOLEAN, d BIGINT, "
    "start INT, `end` INT, first_seen TIMESTAMP_NTZ"
)
KEY_SCHEMA = "start INT, `end` INT, names ARRAY<STRING>, m ARRAY<BIGINT>, first_seen ARRAY<BIGINT>"
UNKNOWN_TIME = np.datetime64("NaT").astype("int64").item()  # below every known time


def touched_members(mentions: DataFrame) -> DataFrame:
    """All names of every key that a batch of the stream `mentions` touches, one row for each.

    `m` and `m_before` are the name's mentions after and before the batch, `first_seen` is its earliest
    `exported_at`.  `d` is the key's number of names, `start` and `end` are its first and last known year.
    `changed` tells whether anything in the row is new.
    """
    columns = ["record_key", "label", "name", "year", "exported_at"]
    counted = mentions.select(*columns).mapInPandas(_count_names, COUNTED_SCHEMA)
    return counted.groupBy("record_key", "label").applyInPandasWithState(
        _update_key, MEMBER_SCHEMA, KEY_SCHEMA, "append", "NoTimeout"
    )


def _count_names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count before the shuffle, so that a record exported very often sends few rows to its task."""
    for rows in batches:
        found = rows.groupby(["record_key", "label", "name"], sort=False)
        counted = found.agg(start=("year", "min"), end=("year", "max"), first_seen=("exported_at", "min"))
        yield counted.assign(m=found.size()).reset_index()


def _update_key(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    start, end, *held = state.get if state.exists else (None, None, [], [], [])
    before = {name: (m, seen) for name, m, seen in zip(*held)}
    now, years = dict(before), {start, end} - {None}
    for rows in batches:
        years.update(int(y) for column in ("start", "end") for y in rows[column].dropna())
        times = rows["first_seen"].to_numpy("datetime64[us]").astype("int64")
        for name, count, seen in zip(rows["name"], rows["m"].tolist(), times.tolist()):
            m, earliest = now.get(name, (0, UNKNOWN_TIME))
            known = UNKNOWN_TIME not in (earliest, seen)
            now[name] = m + count, min(earliest, seen) if known else max(earliest, seen)
    span = min(years, default=None), max(years, default=None)
    counts, times = [m for m, _ in now.values()], [seen for _, seen in now.values()]
    state.update((*span, list(now), counts, times))
    yield pd.DataFrame(
        {
            "record_key": key[0],
            "label": key[1],
            "name": list(now),
            "m": counts,
            "m_before": [before.get(name, (0,))[0] for name in now],
            "changed": [span != (start, end) or before.get(name) != now[name] for name in now],
            "d": len(now),
            "start": pd.array([span[0]] * len(now), "Int32"),
            "end": pd.array([span[1]] * len(now), "Int32"),
            "first_seen": np.array(times, "datetime64[us]"),
        }
    )
