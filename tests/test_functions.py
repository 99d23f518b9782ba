"""Column functions on made-up edge values: keys, labels, years, spells, cleaning and tokens."""

from __future__ import annotations

from pyspark.sql import functions as F

from creditgraph.functions import (
    activity_spell,
    clean_name,
    interval_text,
    person_name,
    publication_label,
    record_key,
    year_of,
)
from creditgraph.operators.pairs import repeated


def one(spark, column, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(column(F.col("v")).alias("r")).first()["r"]


def test_record_key_and_label(spark):
    df = spark.createDataFrame(
        [("1042", "Signal"), ("9", None), ("01042", "Art... and More"), ("7", "T" * 40)], "id STRING, pub STRING"
    )
    rows = df.select(record_key(F.col("id"), F.col("pub")).alias("k")).select(
        "k", publication_label(F.col("k")).alias("label")
    ).collect()
    assert [(r.k, r.label) for r in rows] == [
        ("1042|Signal...", "Signal"),
        ("9|...", ""),
        ("01042|Art... and More...", "Art"),
        ("7|" + "T" * 33 + "...", "T" * 33),
    ]
    full = df.select(record_key(F.col("id"), F.col("pub"), width=None).alias("k")).collect()
    assert full[1].k == "9|"


def test_year_of(spark):
    values = ["1977", "1977-05-12", " 1977", "197?", "c. 1977", "n.d.", "", None, "２０１０"]
    got = [one(spark, year_of, v) for v in values]
    assert got == [1977, 1977, None, None, None, None, None, None, None]


def test_interval_and_spell(spark):
    df = spark.createDataFrame([(1977, 1980), (1983, 1983), (None, None)], "s INT, e INT")
    rows = df.select(interval_text(F.col("s"), F.col("e")).alias("i"), *activity_spell(F.col("s"), F.col("e"))).collect()
    assert [(r.i, str(r.onset), str(r.terminus), str(r.duration)) for r in rows] == [
        ("<[1977, 1980]>", "1977.0", "1980.9", "3.9"),
        ("<[1983, 1983]>", "1983.0", "1983.9", "0.9"),
        (None, "None", "None", "None"),
    ]


def test_clean_name(spark):
    cases = {
        "Adler, Ruth": "Adler, Ruth",
        ", X": "X",
        "X ,": "X",
        " \tX\n": "X",
        "Cole, ": "Cole",
        ",": "",
        "Kim,  \t, Lee": "Kim, Lee",
        'The "Q" [Duo]': "The _Q_ _Duo_",
        "a,,": "a,",
    }
    for raw, want in cases.items():
        assert one(spark, clean_name, raw) == want, raw
    assert one(spark, clean_name, None) is None


def test_person_name_keeps_the_comma(spark):
    df = spark.createDataFrame([("Cole", None), (None, "Kim"), (None, None)], "f STRING, g STRING")
    assert [r.n for r in df.select(person_name(F.col("f"), F.col("g")).alias("n")).collect()] == ["Cole, ", ", Kim", ", "]


def test_commas_beside_unusual_white_space(spark):
    names = [("Ann,\u0085",), ("Ann,\u00a0, Li",), ("Ann,",)]
    got = spark.createDataFrame(names, "raw STRING").select(clean_name(F.col("raw"))).collect()
    assert [r[0] for r in got] == ["Ann,\u0085", "Ann, Li", "Ann"]


def test_rows_repeat_beyond_one_block(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 10_000), ("c", 25_001)], "k STRING, n BIGINT")
    assert {r["k"]: r["count"] for r in repeated(rows, "n").groupBy("k").count().collect()} == {"a": 1, "b": 10_000, "c": 25_001}
