"""Language identification by multinomial naive Bayes over hashed character n-grams.

The model is one matrix of log-probabilities, languages by buckets, of a fixed size; it is broadcast
and each text is scored from its own n-grams in numpy.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditgraph.llm.corpus import read_documents

BUCKETS = 1 << 16
SIZES = (1, 2, 3, 4)
#: About so many labelled texts at most are learned from, spread evenly over those of each language.
TRAINING_TEXTS = 40_000
HASHES = 1 << 40
UNKNOWN = "und"
PIECE = 1 << 20  # characters handled at once


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def hashed_ngrams(text: str) -> Iterator[np.ndarray]:
    """Buckets of the character n-grams of `text`, lower-cased, a long text in several pieces."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    overlap = max(SIZES) - 1
    for at in range(0, max(1, len(points) - overlap), PIECE):
        piece = points[at : at + PIECE + overlap]
        last = at + PIECE + overlap >= len(points)
        rolled, found = np.zeros(len(piece), np.uint32), []
        for n in range(1, max(SIZES) + 1):
            rolled = (rolled[: max(0, len(piece) - n + 1)] ^ piece[n - 1 :]) * np.uint32(0x9E3779B1)
            if n in SIZES:
                found.append(rolled if last else rolled[:PIECE])  # the next piece has the others
        yield (np.concatenate(found) >> np.uint32(16)) % np.uint32(BUCKETS)


def fit(labelled: DataFrame, text_col: str, label_col: str, most: int = TRAINING_TEXTS) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities, from about `most` of the labelled rows at most.

    Every language may give the same number of rows, so a rare one gives all of its own.  The driver gets
    one count for each language and bucket, however many rows there are.
    """
    rows = labelled.select(labelled[text_col].alias("text"), labelled[label_col].cast("string").alias("label"))
    rows = rows.where("text is not null and label is not null")
    sizes = rows.groupBy("label").count().collect()
    limits = [x for label, n in sizes for x in (F.lit(label), F.lit(math.ceil(min(1.0, most / len(sizes) / n) * HASHES)))]
    spread = F.pmod(F.xxhash64("text"), F.lit(HASHES)) < F.create_map(*limits)[F.col("label")] if sizes else F.lit(False)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1)):
                total = counts.setdefault(label.as_py(), np.zeros(BUCKETS, np.int64))
                if has_letter(text := text.as_py()):
                    for grams in hashed_ngrams(text):
                        total += np.bincount(grams, minlength=BUCKETS)
        for label, total in counts.items():
            used = np.flatnonzero(total)
            columns = [pa.array([label] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(total[used])]
            yield pa.RecordBatch.from_arrays(columns, ["label", "bucket", "n"])

    counts = rows.where(spread).mapInArrow(count, "label string, bucket int, n long")
    found = counts.groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas()
    labels = sorted(set(found["label"]))
    matrix = np.ones((len(labels), BUCKETS))  # one more than counted, so that nothing is impossible
    matrix[found["label"].map(labels.index).to_numpy(int), found["bucket"].to_numpy(int)] += found["n"].to_numpy(float)
    return labels, np.log(matrix / matrix.sum(axis=1, keepdims=True)).astype(np.float32)


def language_column(spark: SparkSession, labels: list[str], matrix: np.ndarray) -> Callable[[Column], Column]:
    """Gives for a column of texts the language (`lang_pred`) and its posterior probability (`score`).

    A text that is null or has no letter is `und` with score 0, as is every text when nothing was
    learned.  Languages count as equally likely beforehand; ties go to the first in order of name.
    """
    model = spark.sparkContext.broadcast(np.ascontiguousarray(matrix.T))

    def one(text: str | None) -> tuple[str, float]:
        if not labels or not has_letter(text):
            return UNKNOWN, 0.0
        counts = sum(np.bincount(grams, minlength=BUCKETS) for grams in hashed_ngrams(text))
        used = np.flatnonzero(counts)
        total = counts[used] @ model.value[used].astype(np.float64)
        best = int(total.argmax())
        return labels[best], float(1 / np.exp(total - total[best]).sum())

    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(one, texts), columns=["lang_pred", "score"])

    return F.pandas_udf(predict, "lang_pred string, score double")


def predict_language(
    docs: DataFrame, labels: list[str], matrix: np.ndarray, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row: its id and what `language_column` gives for its text.

    Rows with equal ids each give a row, other columns are ignored, and an empty table gives none.
    """
    language = language_column(docs.sparkSession, labels, matrix)
    return docs.select(docs[id_col], language(docs[text_col]).alias("found")).select(id_col, "found.*")


def held_out(id_col: str | Column = "doc_id") -> Column:
    """A fixed quarter of the documents, never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_documents(spark, data_dir)
    labels, matrix = fit(docs.where(~held_out()), "text", "lang")
    found = predict_language(docs, labels, matrix)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
