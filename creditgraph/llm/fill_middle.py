"""Turning documents into examples for filling in a missing middle.

Two cuts part a text into prefix, middle and suffix.  The example gives the known parts first and the middle
last, each behind its marker, so a model learns to write what is missing.  Texts are stored as
compressed frames (see `frames`): moving the parts decompresses only the frames that a cut goes
through, and digests read one frame at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditgraph.llm.corpus import read_documents
from creditgraph.llm.frames import FramedText
from creditgraph.session import staged

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
#: The order of the parts in an example of each form.
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
PLAIN = "plain"
SEED = "1"
CHANGED = 90  # of 100 texts, those that are cut at all
SUFFIX_FIRST = 20  # of 100 cut texts, those that start with the suffix

FRAMES = "frames array<binary>, ends array<long>"


def draws(seed: str, key: object) -> list[int]:
    """Four numbers below 2**32 that depend on nothing but the seed and the document's id."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def example(text: FramedText, marked: bool, numbers: list[int]) -> tuple[str, int | None, int | None, FramedText]:
    """Form, length of the prefix, length of the middle (both None for plain) and the example's text."""
    n = len(text)
    if n == 0 or marked or numbers[2] % 100 >= CHANGED:
        return PLAIN, None, None, text
    first, second = sorted(x % (n + 1) for x in numbers[:2])
    parts = {PREFIX: text.part(0, first), MIDDLE: text.part(first, second), SUFFIX: text.part(second, n)}
    form = "spm" if numbers[3] % 100 < SUFFIX_FIRST else "psm"
    out = FramedText()
    for marker in ORDERS[form]:
        out.append(marker)
        out.extend(parts[marker])
    return form, first, second - first, out


def restored(text: FramedText, form: str) -> Iterator[str]:
    """The original text, piece by piece, from an example and its form alone.

    Markers are frames of their own, and a text that holds one stays plain, so every frame that equals a
    marker is one.
    """
    if form == PLAIN:
        yield from text.texts()
        return
    sizes = [end - start for start, end in zip([0, *text.ends], text.ends)]
    starts = {}
    for i, size in enumerate(sizes):
        if size == len(PREFIX) and text.text(i) in MARKERS:
            starts[text.text(i)] = i
    for marker in (PREFIX, MIDDLE, SUFFIX):
        at = starts[marker] + 1
        while at < len(sizes) and at not in starts.values():
            yield text.text(at)
            at += 1


def digest(texts: Iterable[str]) -> str:
    found = hashlib.sha256()
    for text in texts:
        found.update(text.encode())
    return found.hexdigest()


def framed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id`, whether the text holds a marker (`marked`) and its `frames` and `ends`, written to shared storage."""

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                texts = [x.as_py() or "" for x in rows.column(1)]
                framed = [FramedText.of(x) for x in texts]
                columns = [
                    rows.column(0),
                    pa.array([any(m in x for m in MARKERS) for x in texts], pa.bool_()),
                    pa.array([x.frames for x in framed], pa.list_(pa.binary())),
                    pa.array([x.ends for x in framed], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "marked", "frames", "ends"])

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return staged(rows.mapInArrow(store, f"id {id_type}, marked boolean, {FRAMES}"), "framed-texts")


def fill_middle(docs: DataFrame, seed: str = SEED, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One example for each row: its id, `n` (characters of the text), `form`, `prefix_chars`,
    `middle_chars`, and the example's text as `frames` and `ends`.

    Cuts and form follow from seed and id, so rows that share an id are cut at the same shares of their
    texts and a repeated run gives the same examples.  A null text counts as empty; empty texts and those that hold
    a marker stay `plain`, as does a tenth of the rest.  Rows without an id are drawn like an empty
    id.  An empty table gives no examples; other columns are ignored.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for key, marked, frames, ends in zip(*(batch.column(i) for i in range(4))):
                text = FramedText(frames.as_py(), ends.as_py())
                form, prefix, middle, out = example(text, marked.as_py(), draws(seed, key.as_py()))
                found.append((len(text), form, prefix, middle, out.frames, out.ends))
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary()), pa.list_(pa.int64())]
            columns = [pa.array(x, kind) for x, kind in zip(zip(*found) if found else [()] * 6, kinds)]
            names = ["id", "n", "form", "prefix_chars", "middle_chars", "frames", "ends"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    id_type = docs.schema[id_col].dataType.simpleString()
    kinds = f"id {id_type}, n long, form string, prefix_chars long, middle_chars long, {FRAMES}"
    return framed_texts(docs, id_col, text_col).mapInArrow(build, kinds).withColumnRenamed("id", id_col)


def example_digests(form: pd.Series, frames: pd.Series, ends: pd.Series) -> pd.DataFrame:
    """Digests of the example as written and of the text that it gives back."""
    texts = [FramedText(list(f), list(e)) for f, e in zip(frames, ends)]
    whole = [digest(x.texts()) for x in texts]
    return pd.DataFrame({"output_sha256": whole, "restored_sha256": [digest(restored(x, f)) for x, f in zip(texts, form)]})


def document_fill_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of every document's example for filling in the middle."""
    found = fill_middle(read_documents(spark, data_dir))
    digested = F.pandas_udf(example_digests, "output_sha256 string, restored_sha256 string")
    digests = found.withColumn("digests", digested("form", "frames", "ends"))
    return digests.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "digests.*")
