"""Token ids of whole texts from a `tokenizers` file.

A plain byte-level BPE file is run by `tiktoken` with the file's own vocabulary, which gives the
same ids about four times as fast.  Any other file is run by `tokenizers` itself.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable

import numpy as np
from pyspark.sql import SparkSession

from creditgraph.llm.corpus import once_per_worker, read_bytes

#: How byte-level pre-tokenizers split text into pieces.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: printable bytes are themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_ranks(rules: dict) -> dict[bytes, int] | None:
    """Token bytes -> id, if the file is plain byte-level BPE whose merges stand in the order of ids."""
    split, model = rules.get("pre_tokenizer") or {}, rules["model"]
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    loose = any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in rules["added_tokens"])
    if not plain or loose or rules.get("normalizer") or model.get("type", "BPE") != "BPE" or model.get("dropout"):
        return None
    merged = [m.replace(" ", "") if isinstance(m, str) else "".join(m) for m in model["merges"]]
    order = [model["vocab"][m] for m in merged]
    if order != sorted(order):
        return None
    byte, special = byte_alphabet(), {t["content"] for t in rules["added_tokens"]}
    return {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if token not in special}


class TextEncoder:
    """Text -> ids as little-endian unsigned 32-bit integers, equal to those of `tokenizers`."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        rules = json.loads(tokenizer_json)
        ranks = byte_ranks(rules)
        special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.fast = ranks and Encoding("bytes", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def library_ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def encode(self, text: str) -> np.ndarray:
        if not self.fast:
            return self.library_ids(text)
        return self.fast.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)


def encoder_source(spark: SparkSession, tokenizer_file: str) -> Callable[[], TextEncoder]:
    """Gives tasks the encoder of a file that the driver reads; each Python worker builds it once."""
    rules, key = spark.sparkContext.broadcast(read_bytes(tokenizer_file).decode()), uuid.uuid4().hex
    return lambda: once_per_worker(key, lambda: TextEncoder(rules.value))
