"""Every corpus operator against a plain version of itself, on small rows made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from creditgraph.llm import (
    exact_copies,
    language,
    mixing,
    near_copies,
    packing,
    quality,
    repeats,
    secrets,
    token_counts,
    wavelet,
)
from creditgraph.llm.corpus import read_bytes, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, id long, node string, part int, copies int, rate double"
BREAKS = r"[^\x20\x09-\x0D]+"


def invented(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeéß", k=rng.randint(2, 9))) for _ in range(n))


def changed(text: str, *places: int) -> str:
    words = text.split(" ")
    for i in places:
        words[i] = f"new{i}"
    return " ".join(words)


# The secrets are made up and open nothing.
SECRETS = (
    'x password = "hunter2hunter2" é token: short api_key=abc.DEF/12345 PASSWD:aaaaaaaaa '
    + "AKIA" + "Z9" * 8 + " AKIAshort " + "0123456789abcdef" * 3 + " secret: token: abcdefghij"
)
PASSAGE = invented(99, 90)
TEXTS = [
    None, "", " \n\t ", "one", "a b c d", "a b c d", invented(1, 200), invented(1, 200), changed(invented(1, 200), 3),
    changed(invented(1, 200), 150), invented(2, 60), f"{invented(3, 50)} {PASSAGE} {invented(4, 70)}",
    f"{PASSAGE} {invented(5, 30)}", "z" * 3000, "line of text here\n" * 60, SECRETS, "<|endoftext|> a  b \n c  <s>",
    "漢字 かな 🙂 é   x", "A$$$ b### " * 30, invented(6, 6000), "123 456 !?",
]


@pytest.fixture(scope="module")
def rows():
    found = [(i, t, ["en", "fr", None][i % 3], ["s1", "s1", "s2", None][i % 4], 7, "n", 1, 5, 0.5) for i, t in enumerate(TEXTS)]
    return [*found, found[6], found[0], (None, "no id", None, None, 7, "n", 1, 5, 0.5)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain(rows) -> list[tuple]:
    return [(r[0], r[1] or "") for r in rows]


def same_rows(found, expected) -> None:
    assert Counter(map(tuple, found)) == Counter(expected)


def test_token_counts_match_the_library(docs, rows, empty):
    from sentencepiece import SentencePieceProcessor

    model = tokenizer_path("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    expected = [(i, len(t.encode()), n := len(library.encode(t)), n > 4096) for i, t in plain(rows)]
    same_rows(token_counts.count_tokens(docs, model).collect(), expected)
    assert token_counts.count_tokens(empty, model).count() == 0


@pytest.fixture(scope="module")
def library_ids():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    return lambda text: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")


def test_packing_holds_every_id_once(docs, rows, empty, library_ids):
    path = tokenizer_path("byte_bpe_50k.json")
    pieces = packing.pack_documents(docs, path, length=64).collect()
    assert Counter(len(library_ids(t)) for _, t in plain(rows)) == Counter(p.doc_tokens for p in pieces if p.start == 0)
    sequences: dict[int, list] = {}
    for p in pieces:
        assert len(p.ids) == p.length and zlib.crc32(np.array(p.ids, "<u4").tobytes()) == p.ids_crc32
        sequences.setdefault(p.sequence_id, []).append(p)
    assert sorted(sequences) == list(range(len(sequences)))
    stream = []
    for k in sorted(sequences):
        ordered = sorted(sequences[k], key=lambda p: p.offset)
        assert [p.offset for p in ordered] == [sum(q.length for q in ordered[:i]) for i in range(len(ordered))]
        assert sum(p.length for p in ordered) == 64 or k == len(sequences) - 1
        stream += [x for p in ordered for x in p.ids]
    texts, at = [], 0
    for i in [i for i, x in enumerate(stream) if x == 0]:
        texts.append(tuple(stream[at : i + 1]))
        at = i + 1
    whole = Counter(tuple(library_ids(t).tolist()) for _, t in plain(rows) if "!" not in t)
    assert not whole - Counter(texts)  # id 0 is "!" as well, so texts with it fall apart here
    assert packing.pack_documents(empty, path).count() == 0


def test_token_files_give_back_all_ids(spark, docs, rows, empty, library_ids, scratch_dir):
    path = tokenizer_path("byte_bpe_50k.json")
    wavelet.write_token_files(docs, path, f"{scratch_dir}/files", shard_tokens=500)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    expected, at = [], 0
    for i, t in plain(ordered):
        ids = library_ids(t)
        expected.append((i, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    same_rows(wavelet.read_token_files(spark, f"{scratch_dir}/files").collect(), expected)
    wavelet.write_token_files(empty, path, f"{scratch_dir}/none")
    assert wavelet.read_token_files(spark, f"{scratch_dir}/none").count() == 0


@pytest.mark.parametrize(("size", "most"), [(0, 1), (1, 1), (1, 0), (70_000, 50), (3000, 50_257)])
def test_wavelet_shard_answers_from_bit_planes(size, most):
    ids = np.random.default_rng(size).integers(0, most + 1, size).astype("<u4")
    shard = wavelet.WaveletShard(wavelet.write_shard(ids, {"docs": []}) + b"\n")
    assert np.array_equal(shard.tokens(), ids)
    for i in range(0, size, max(1, size // 7)):
        token = int(ids[i])
        places = np.flatnonzero(ids == token)
        assert shard.token(i) == token
        assert shard.count(token) == len(places) and shard.count(token, i) == (places < i).sum()
        assert shard.find(token, len(places) - 1) == places[-1]
    assert shard.count(1 << 20) == 0


def shingle_set(text: str) -> frozenset:
    words = re.findall(BREAKS, re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def linked_components(texts: list[tuple]) -> dict:
    sets = {(i, t): shingle_set(t) for i, t in texts}
    component = {k: k[0] for k in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y) and component[b] is not None:
                    component[a] = min(component[a] if component[a] is not None else component[b], component[b])
    linked = lambda x: sum(100 * len(x & sets[k]) >= 80 * len(x | sets[k]) for k in texts) - 1 if x else 0
    return {k: (k[0], len(sets[k]), c, linked(sets[k])) for k, c in component.items()}


def test_near_copies_match_all_pairs(docs, rows, empty):
    texts = [r for r in plain(rows) if r[0] != 19]  # the long text is like no other
    found = [r for r in near_copies.near_copies(docs).collect() if r.doc_id != 19]
    expected = linked_components(texts)
    same_rows(found, [expected[r] for r in texts])
    assert near_copies.near_copies(empty).count() == 0
    kept = near_copies.without_near_copies(docs.where("doc_id between 5 and 10"))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {5, 6, 10}


def test_large_group_is_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 2000)
    base = invented(7, 120)
    texts = [(i, changed(base, *random.Random(i).sample(range(120), i % 5))) for i in range(60)]
    found = near_copies.near_copies(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    expected = linked_components(texts)
    same_rows(found, [expected[t] for t in texts])
    assert sum(r.n_links for r in found) > 10 * len(texts)  # far more links than connecting the group takes


def test_exact_copies_keep_the_largest_id(docs, rows, empty):
    texts = plain(rows)
    sizes, copies = Counter(t for _, t in texts), Counter(texts)
    stays = {t: max((i for i, x in texts if x == t and i is not None), default=None) for t in sizes}
    expected = [(i, stays[t], sizes[t], i == stays[t], hashlib.sha256(t.encode()).hexdigest(), copies[i, t]) for i, t in copies]
    same_rows(exact_copies.exact_copies(docs).collect(), expected)
    kept = exact_copies.without_copies(docs)
    assert kept.columns == docs.columns
    same_rows([(r.doc_id, r.text or "") for r in kept.collect()], [(stays[t], t) for t in sizes])
    assert exact_copies.exact_copies(empty).count() == exact_copies.without_copies(empty).count() == 0


def test_repeats_are_removed_to_the_byte(docs, rows, empty):
    texts = [(i, t.encode()) for i, t in plain(rows) if i is not None]
    strings = Counter(b[k : k + 400] for _, b in texts for k in range(len(b) - 399))
    expected = []
    for i, data in texts:
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 399):
            if strings[data[k : k + 400]] > 1:
                gone[k : k + 400] = True
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        expected.append((i, len(data), int(gone.sum()), spans, kept))
    assert sum(e[2] for e in expected) > 3000
    same_rows([(*r[:4], bytes(r[4])) for r in repeats.without_repeats(docs.where("doc_id is not null")).collect()], expected)
    assert repeats.without_repeats(empty).count() == 0


def test_merging_front_coded_runs_sorts_them():
    rng = random.Random(3)
    runs = [sorted(("".join(rng.choices("ab", k=rng.randint(0, 12))).encode(), i) for i in range(n)) for n in (40, 0, 1, 25, 33)]
    found = list(repeats.merged([repeats.front_coded(r) for r in runs]))
    assert [s for _, s, _ in found] == sorted(s for r in runs for s, _ in r)
    assert Counter((s, row) for _, s, row in found) == Counter((s, (k, i)) for k, r in enumerate(runs) for s, i in r)
    for (_, a, _), (shared, b, _) in zip(found, found[1:]):
        assert a[:shared] == b[:shared] and a[shared : shared + 1] != b[shared : shared + 1] or a == b


def test_quality_measures_and_verdict(docs, rows, empty):
    found = {(r.doc_id, r.n_words): r for r in quality.judge_quality(docs).collect()}
    for i, text in plain(rows):
        words = re.findall(BREAKS, text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        times, inside = Counter(windows), set()
        for k, w in enumerate(windows):
            inside |= set(range(k, k + 5)) if times[w] > 1 else set()
        lines = [x for x in text.split("\n") if re.search(BREAKS, x)]
        r = found[i, len(words)]
        expected = (sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert (r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 10 or 100 * len(inside) > 20 * len(words))
        assert not (r.base_failed and r.kept)
    assert quality.judge_quality(empty).count() == 0


def test_rare_votes_against_outweigh_the_rest():
    counts = {(1, 1, 1): 900, (1, 0, 1): 50, (1, -1, 1): 40, (-1, 1, 1): 10}
    p = quality.learn_posteriors(counts)
    assert p[1, 1, 1] > 0.9 and p[1, 0, 1] > 0.9 and p[1, -1, 1] < 0.5 and p[-1, 1, 1] < 0.5


def secret_spans(text: str) -> list[tuple]:
    word = "|".join("".join(f"[{c}{c.upper()}]" for c in w) for w in ("password", "passwd", "secret", "token", "apikey"))
    word += "|[aA][pP][iI]_[kK][eE][yY]"
    kinds = {
        "assign": (rf"({word})[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
        "access": ("AKIA[A-Z0-9]+", 0, 16),
        "hex": ("[0-9a-f]+", 0, 32),
    }
    return sorted(
        (m.start(), k, name, m.end())
        for k, (name, (pattern, group, least)) in enumerate(kinds.items())
        for m in re.finditer(pattern, text)
        if len(m[group]) >= least
    )


def test_secrets_are_scanned_once_for_each_blob(spark, docs, rows, empty, scratch_dir):
    ledger = f"{scratch_dir}/ledger"
    first = secrets.find_secrets(docs, ledger).collect()
    same_rows([(r.doc_id, tuple(map(tuple, r.found))) for r in first], [(i, tuple(secret_spans(t))) for i, t in plain(rows)])
    assert sum(len(r.found) for r in first) == 5
    scanned = spark.read.parquet(ledger).count()
    assert scanned == 3 * len({t for _, t in plain(rows)})
    again = secrets.find_secrets(docs.unionByName(spark.createDataFrame([(50, "new", *rows[0][2:])], SCHEMA)), ledger)
    assert again.count() == len(rows) + 1
    assert spark.read.schema(secrets.LEDGER).parquet(ledger).count() == scanned + 3
    assert secrets.find_secrets(empty, f"{scratch_dir}/none").count() == 0


def test_secrets_are_reported_at_every_path_and_version(spark, scratch_dir):
    leak = "token = abcdefgh12345678"  # made up for this test
    held = [(1, "a.cfg", 1, leak), (1, "a.cfg", 2, "clean"), (2, "b.cfg", 1, leak), (3, None, None, leak), (4, "c.cfg", 1, None)]
    files = spark.createDataFrame(held, "doc_id long, path string, blob int, text string")
    found = secrets.find_secrets(files, f"{scratch_dir}/ledger", places=("path", "blob"))
    assert found.columns == ["doc_id", "path", "blob", "found"]
    same_rows([(*r[:3], len(r.found)) for r in found.collect()], [(*r[:3], int(r[3] == leak)) for r in held])
    assert spark.read.parquet(f"{scratch_dir}/ledger").count() == 3 * 3


def test_a_second_run_with_the_same_ledger_scans_nothing(spark, docs, scratch_dir):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    ledger = f"{scratch_dir}/ledger"
    first = secrets.document_secrets(spark, scratch_dir, ledger).collect()
    scanned = spark.read.parquet(ledger).count()
    assert scanned > 0
    same_rows(secrets.document_secrets(spark, scratch_dir, ledger).collect(), first)
    assert spark.read.schema(secrets.LEDGER).parquet(ledger).count() == scanned


def test_language_is_told_on_texts_not_learned_from(spark, docs, empty):
    letters = {"aa": "abcdefgh", "bb": "efghijkl"}
    rows = [
        (i, " ".join("".join(random.Random(i * 50 + k).choices(letters[lang], k=6)) for k in range(12)), lang)
        for i, lang in enumerate(["aa", "bb"] * 60)
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels, matrix = language.fit(table.where("doc_id < 90"), "text", "lang")
    found = language.predict_language(table.where("doc_id >= 90"), labels, matrix).collect()
    truth = {i: lang for i, _, lang in rows}
    assert all(r.lang_pred == truth[r.doc_id] and 0 < r.score <= 1 for r in found) and len(found) == 30
    odd = {r.doc_id: r.lang_pred for r in language.predict_language(docs, labels, matrix).collect()}
    assert {i for i, lang in odd.items() if lang == "und"} == {0, 1, 2, 20}
    labels, matrix = language.fit(empty, "text", "lang")
    assert labels == [] and {r.lang_pred for r in language.predict_language(docs, labels, matrix).collect()} == {"und"}


def test_rare_languages_keep_their_texts_and_ties_go_by_name(spark):
    rows = [(f"abc {i}", "big") for i in range(2000)] + [(f"xyz {i}", "rare") for i in range(5)]
    labels, matrix = language.fit(spark.createDataFrame(rows, "text string, lang string"), "text", "lang", most=100)
    alone = language.fit(spark.createDataFrame(rows[2000:], "text string, lang string"), "text", "lang")[1]
    assert labels == ["big", "rare"] and np.array_equal(matrix[1], alone[0])
    table = spark.createDataFrame([(1, "same", "b"), (2, "same", "a"), (3, "same", None)], "doc_id int, text string, lang string")
    found = language.predict_language(table, *language.fit(table, "text", "lang")).collect()
    assert {(r.lang_pred, r.score) for r in found} == {("a", 0.5)}
    assert corpus_pipeline.known_language(spark, table, "").count() == 0


def test_texts_with_letters_stay_without_any_label(spark, docs, rows):
    for table in (docs, docs.withColumn("lang", F.lit(None).cast("string"))):
        kept = corpus_pipeline.known_language(spark, table, "")
        same_rows([(r.doc_id, r.text) for r in kept.collect()], [r[:2] for r in rows if language.has_letter(r[1])])


def test_long_texts_give_the_same_ngrams_in_pieces(monkeypatch):
    text = invented(8, 300)
    whole = np.sort(np.concatenate(list(language.hashed_ngrams(text))))
    for piece in (7, 64, len(text) - 1):
        monkeypatch.setattr(language, "PIECE", piece)
        assert np.array_equal(np.sort(np.concatenate(list(language.hashed_ngrams(text)))), whole)


def test_sources_come_to_their_target_weights(spark, docs, empty):
    rows = [(i, "x" * 99, "large" if i % 10 else "small") for i in range(6000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = Counter(r.source for r in mixing.mix_sources(table, {"large": 1.0, "small": 1.0}).collect())
    assert found["large"] == pytest.approx(3000, rel=0.06) and found["small"] == pytest.approx(3000, rel=0.1)
    copies = Counter(r.doc_id for r in mixing.mix_sources(table, {"small": 1.0}).collect())
    counts = np.array([copies[i] for i in range(0, 6000, 10)])
    assert counts.mean() == pytest.approx(10, rel=0.05) and counts.var() == pytest.approx(10, rel=0.25)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert Counter(map(tuple, mixed.collect())) == Counter(map(tuple, mixing.mix_sources(docs.repartition(5)).collect()))
    assert mixing.mix_sources(empty).count() == 0
