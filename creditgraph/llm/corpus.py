"""Reading the documents table and small shared helpers."""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_KEYS = 1000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_path(name: str) -> str:
    """`name` in the folder that TOKENIZER_DIR gives."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_bytes(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def join_counted(rows: DataFrame, counted: DataFrame, keys: list[str], n: str, total: int) -> DataFrame:
    """Inner join with `counted`, which has one row for each key and in `n` the key's number of `rows`.

    `total` is the number of all rows.  Keys that hold over a thousandth of them, so fewer than HOT_KEYS, go to
    every task; no task gathers all rows of such a key.
    """
    hot = F.col(n) > total / HOT_KEYS
    often = F.broadcast(counted.where(hot))
    seldom = rows.join(often.select(*keys), keys, "left_anti").join(counted.where(~hot), keys)
    return rows.join(often, keys).unionByName(seldom)


_kept: dict[str, Any] = {}


def once_per_worker(key: str, build: Callable[[], Any]) -> Any:
    """What `build` makes, kept for later tasks of the same Python worker; only the latest key's."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = build()
    return _kept[key]
