"""Fill-in-the-middle examples, tight packing and source divergence against plain versions of themselves."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from creditgraph.llm import fill_middle, frames, genetic_packing, source_divergence
from creditgraph.llm.corpus import tokenizer_path
from creditgraph.llm.transducer import Transducer

SCHEMA = "doc_id long, text string, lang string, source string, n long, form string, piece int, rank int, ends int"


def invented(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeéßAB", k=rng.randint(1, 3))) for _ in range(n))


TEXTS = [None, "", " ", "x", "é🙂", "has <P> in it", "<S>", *(invented(i % 23, 3 * i) for i in range(90)), "漢字 " * 9000, "z" * 40_000]


@pytest.fixture(scope="module")
def rows():
    odd = (7, "n", 1, 5, 2)
    found = [(i, t, ["en", "fr", None, "xx"][i % 4 if i % 9 else 3], ["s1", "s2", "s1", None, "s3"][i % 5], *odd) for i, t in enumerate(TEXTS)]
    return [*found, found[9], found[9], found[0], (None, "no id at all", None, None, *odd)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("frame_chars", [1, 7, 1000])
def test_parts_of_framed_texts(frame_chars):
    text = invented(1, 40)
    framed = frames.FramedText.of(text, frame_chars)
    assert len(framed) == len(text) and "".join(framed.texts()) == text
    for a, b in [(0, 0), (0, len(text)), (3, 21), (7, 14), (13, 14), (len(text), len(text))]:
        part = framed.part(a, b)
        assert "".join(part.texts()) == text[a:b] and len(part) == b - a


def plain_example(key, text: str) -> tuple:
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_hold_the_text_and_give_it_back(docs, rows, empty):
    found = fill_middle.fill_middle(docs).collect()
    written = []
    for r in found:
        text = frames.FramedText(list(r.frames), list(r.ends))
        written.append((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, "".join(text.texts()), "".join(fill_middle.restored(text, r.form))))
    expected = []
    for key, text in ((r[0], r[1] or "") for r in rows):
        form, prefix, middle, out = plain_example(key, text)
        expected.append((key, len(text), form, prefix, middle, out, text))
    assert Counter(written) == Counter(expected) and len({r.form for r in found}) == 3
    assert fill_middle.fill_middle(empty).count() == 0


def test_best_fit_prefers_the_fullest_bin():
    bins = [[5], [7], [3]]
    genetic_packing.best_fit(bins, [3, 4, 9], 10)
    assert sorted(map(sorted, bins)) == [[3], [3, 7], [4, 5], [9]]


def test_evolution_keeps_every_length_and_improves():
    rng = random.Random(5)
    supply = [0] * 101
    for _ in range(400):
        supply[rng.choice([26, 27, 34, 35, 39, 51, 12])] += 1
    population, guest = [], [[100], [51, 49], [39, 35, 26]]
    first = None
    for _ in range(6):
        population = genetic_packing.evolve(supply, population, guest, 100, rng)
        first = first or genetic_packing.fitness(population[-1])
        for bins in population:
            assert Counter(x for b in bins for x in b) == Counter({i: n for i, n in enumerate(supply) if n})
            assert max(map(sum, bins)) <= 100
            assert genetic_packing.unflat(np.array(genetic_packing.flat(bins))) == bins
    assert genetic_packing.fitness(population[0]) >= first


@pytest.mark.parametrize("island_docs", [20, 10_000])
def test_tight_packing_holds_every_id_once(docs, rows, empty, island_docs, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(genetic_packing, "ISLAND_DOCS", island_docs)
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = genetic_packing.pack_tightly(docs, path, length=64).collect()
    expected = Counter()
    for key, text in ((r[0], r[1] or "") for r in rows):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 2], "<u4")
        start, piece = 0, 0
        while start < len(ids):
            size = (len(ids) - start) % 64 or 64
            expected[key, piece, start, size, zlib.crc32(ids[start : start + size].tobytes())] += 1
            start, piece = start + size, piece + 1
    assert Counter(tuple(r[:5]) for r in found) == expected
    sequences = defaultdict(list)
    for r in found:
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [a for a, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 64
    fills: list[int] = []  # plain best fit, the longest first
    for r in sorted(found, key=lambda r: -r.length):
        best = max((fill for fill in fills if fill + r.length <= 64), default=None)
        if best is not None:
            fills.remove(best)
        fills.append((best or 0) + r.length)
    assert len(sequences) <= len(fills) + (len(rows) // island_docs) // 2
    assert genetic_packing.pack_tightly(empty, path).count() == 0


@pytest.mark.parametrize("n", [0, 1, 300])
def test_transducer_numbers_words_in_order(n):
    rng = random.Random(n)
    words = sorted({bytes(rng.choices(b"ab\xc3\x00", k=rng.randint(1, 7))) for _ in range(n)})
    t = Transducer.of(words)
    asked = [*words, b"", b"zz", *(w + b"a" for w in words)]
    assert t.ordinals(asked).tolist() == [words.index(w) if w in words else -1 for w in asked]


def test_transducer_shares_equal_endings():
    assert len(Transducer.of(sorted(a + b"ing" for a in (b"s", b"r", b"k", b"spr")))) < 9


def plain_divergence(rows, least: int) -> Counter:
    texts, docs = defaultdict(Counter), defaultdict(Counter)
    for r in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or ""))
        texts[r[2] or "", r[3] or ""].update(terms)
        docs[r[2] or ""].update(set(terms))
    found = Counter()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        groups = {source: n for (of, source), n in texts.items() if of == lang}

        def share(n):
            total = sum(n[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (n[t] + 2) // total for t in kept}

        p, q = {s: share(n) for s, n in groups.items()}, share(sum(groups.values(), Counter()))
        differ = lambda a, b: (a - b) ** 2 // (a + b)
        for s in groups:
            others = sorted((-sum(differ(p[s][t], p[o][t]) for t in kept), o.encode()) for o in groups if o != s)
            terms = sorted((-differ(p[s][t], q[t]), t.encode()) for t in kept if groups[s][t] and p[s][t] > q[t])
            for part, items in (("pair", others), ("term", terms[:10])):
                found.update((lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items))
    return found


@pytest.mark.parametrize("pass_bytes", [None, 3000, 1 << 20])
def test_divergence_of_sources(docs, rows, empty, pass_bytes, monkeypatch):
    if pass_bytes:  # many transducers, blocks and flushes
        monkeypatch.setattr(source_divergence, "PASS_BYTES", pass_bytes)
        monkeypatch.setattr(source_divergence, "SHARD_BYTES", 900)
        monkeypatch.setattr(source_divergence, "BLOCK_CELLS", 60)
        monkeypatch.setattr(source_divergence, "HELD_TERMS", 50)
    found = Counter(map(tuple, source_divergence.source_divergence(docs).collect()))
    assert found == plain_divergence(rows, 10) and len(found) > 50
    assert source_divergence.source_divergence(empty).count() == 0


def test_shares_are_exact_for_large_counts():
    counts, total = [0, 1, 10**13, 2 * 10**14], 2 * 10**14 + 10
    exact = [1 + 10**9 * (n + 2) // total for n in counts]
    assert source_divergence.shares(np.array(counts), np.array(total)).tolist() == exact
