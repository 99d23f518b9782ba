"""Packing documents into as few sequences as possible with a grouping genetic algorithm.

Only documents longer than a sequence are cut; what is left over of each is packed whole.  Packing needs no
more than the lengths, so documents are dealt to islands, and an island evolves packings of its
lengths.  A packing is a list of bins.  Its offspring takes whole well-filled bins from one parent,
keeps those of the other that don't claim the same documents, and gives the displaced ones to the
fullest bins with room.  Between rounds the best packing of each island moves to the next one,
where its bins join in as far as that island has documents of their lengths.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditgraph.llm.corpus import read_documents, tokenizer_path
from creditgraph.llm.encoding import encoder_source
from creditgraph.session import staged

SEQUENCE_LENGTH = 1024
END_ID = 2
ISLAND_DOCS = 16_384
POPULATION = 6
GENERATIONS = 10  # offspring of an island in each round
ROUNDS = 3  # the best packings migrate between them

Bins = list[list[int]]  # the lengths in each bin


def best_fit(bins: Bins, lengths: list[int], capacity: int) -> None:
    """Put each length, in the order given, into the fullest bin that has room for it, or into a new one."""
    by_room: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set where some bin has room for exactly r more
    for b in bins:
        room = capacity - sum(b)
        by_room[room].append(b)
        rooms |= 1 << room
    for length in lengths:
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, b = capacity, []
            bins.append(b)
        b.append(length)
        by_room[room - length].append(b)
        rooms |= 1 << room - length


def fitness(bins: Bins) -> tuple[int, int]:
    """Fewer bins are better, then fuller ones."""
    return -len(bins), sum(sum(b) ** 2 for b in bins)


def offspring(kept: Bins, donor: Bins, supply: list[int], capacity: int, rng: random.Random) -> Bins:
    """A packing of all lengths in `supply` (how often each one occurs) from bins of two packings.

    `donor` may come from other documents: its bins count as far as the supply reaches.
    """
    left, child = supply.copy(), []

    def take(bins: Bins) -> None:
        for b in bins:
            for i, length in enumerate(b):
                if not left[length]:  # its documents are in the child already
                    for other in b[:i]:
                        left[other] += 1
                    break
                left[length] -= 1
            else:
                child.append(b.copy())

    well_filled = sorted(donor, key=sum, reverse=True)[: len(donor) // 2 + 1]
    take([b for b in well_filled if rng.random() < 0.5])
    # a few of the other parent's bins are opened as well, the emptiest first
    fullest = sorted(kept, key=sum, reverse=True)
    take(fullest[: len(fullest) - rng.randint(0, 2 + len(fullest) // 20)])
    displaced = [length for length in range(capacity, 0, -1) for _ in range(left[length])]
    best_fit(child, displaced, capacity)
    return child


def evolve(supply: list[int], population: list[Bins], guest: Bins, capacity: int, rng: random.Random) -> list[Bins]:
    """The population after one round, best first; an empty one starts with best-fit packings."""
    lengths = [length for length in range(capacity, 0, -1) for _ in range(supply[length])]
    fewest = -(-sum(lengths) // capacity)
    while len(population) < POPULATION:
        bins: Bins = []
        best_fit(bins, sorted(lengths, key=lambda x: -x * rng.uniform(0.8, 1)) if population else lengths, capacity)
        population.append(bins)
        if len(bins) == fewest:
            return [bins]
    population.sort(key=fitness, reverse=True)
    for generation in range(GENERATIONS):
        if len(population[0]) == fewest:
            break
        kept, donor = rng.sample(population, 2)
        if generation == 0 and guest:
            kept, donor = population[0], guest
        population.append(offspring(kept, donor, supply, capacity, rng))
        population.sort(key=fitness, reverse=True)
        population.pop()
    return population


def flat(bins: Bins) -> list[int]:
    """Bins as one list, each closed by a 0."""
    return [x for b in bins for x in (*b, 0)]


def unflat(values: np.ndarray) -> Bins:
    closed = np.flatnonzero(values == 0)
    return [b.tolist() for b in (values[i:j] for i, j in zip([0, *(closed[:-1] + 1)], closed))]


STATE = "island int, supply array<int>, population array<array<int>>, guest array<int>"


def evolved_round(capacity: int, turn: int):
    def evolved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for island, supply, population, guest in batch[["island", "supply", "population", "guest"]].itertuples(index=False):
                rng = random.Random(island * ROUNDS + turn)
                bins = evolve(supply.tolist(), [unflat(p) for p in population], unflat(guest), capacity, rng)
                rows.append((island, supply, [flat(b) for b in bins], []))
            yield pd.DataFrame(rows, columns=["island", "supply", "population", "guest"])

    return evolved


def evolved_bins(counts: DataFrame, islands: int, capacity: int) -> DataFrame:
    """`island` and `bins` (see `flat`), its best packing, from `island`, `length` and `n`."""
    held = F.map_from_entries(F.collect_list(F.struct("length", "n")))
    supply = F.transform(F.sequence(F.lit(0), F.lit(capacity)), lambda i: F.coalesce(F.try_element_at("held", i), F.lit(0)))
    none = F.array().cast("array<int>")
    state = counts.groupBy("island").agg(held.alias("held")).select(
        "island", supply.alias("supply"), F.array().cast("array<array<int>>").alias("population"), none.alias("guest")
    )
    for turn in range(ROUNDS):
        # a task for each island, however few bytes they are
        spread = state.repartition(islands, "island")
        state = staged(spread.mapInPandas(evolved_round(capacity, turn), STATE), "islands")
        guests = state.select(((F.col("island") + 1) % islands).alias("island"), F.col("population")[0].alias("guest"))
        best = state.select("island", F.col("population")[0].alias("bins"))
        state = state.drop("guest").join(guests, "island", "left").withColumn("guest", F.coalesce("guest", none))
    return best


def places_in_bins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every place in the bins of each island: for the how-manieth of a length it is, and where it lies."""
    for batch in batches:
        for island, values in zip(batch["island"], batch["bins"]):
            closed = values == 0
            ahead = np.cumsum(values) - values  # lengths before each place, in all bins
            number = np.cumsum(closed) - closed
            opened = np.r_[0, ahead[closed]]
            found = pd.DataFrame({"length": values, "sequence_id": (island << 32) + number, "offset": ahead - opened[number]})
            found = found[~closed]
            yield found.assign(island=island, nth=found.groupby("length").cumcount() + 1)[
                ["island", "length", "nth", "sequence_id", "offset"]
            ]


def document_pieces(
    docs: DataFrame, tokenizer_file: str, length: int, end_id: int, id_col: str, text_col: str, with_ids: bool
) -> DataFrame:
    """Every document as pieces of at most `length` ids, of which only the first may be shorter.

    `part` and `row` tell documents apart that share an id.
    """
    encoder_here = encoder_source(docs.sparkSession, tokenizer_file)
    names = ["id", "part", "row", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, row = encoder_here(), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                found = []
                for i, text in enumerate(rows.column(1)):
                    ids = np.append(encoder.encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                    borders = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
                    for piece, (a, b) in enumerate(zip(borders, borders[1:])):
                        found.append((i, part, row + i, piece, a, b - a, zlib.crc32(ids[a:b].tobytes()), ids[a:b]))
                row += rows.num_rows
                of = list(zip(*found))
                kinds = [pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                columns = [pa.array(x, kind) for x, kind in zip(of[1:], kinds[: len(names) - 1])]
                yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(of[0])), *columns], names)

    id_type = docs.schema[id_col].dataType.simpleString()
    kinds = f"id {id_type}, part int, row long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return staged(rows.mapInArrow(cut, kinds), "pieces")


def pack_tightly(
    docs: DataFrame,
    tokenizer_file: str,
    length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = True,
) -> DataFrame:
    """One row for each piece of a document: the id, `piece`, `start` (ids of the document before it), `length`,
    `ids_crc32`, `sequence_id`, `offset` (place in the sequence) and, if `with_ids`, `ids`.

    Documents of at most `length` ids, the end id included, stay whole.  Longer ones are cut into full
    pieces, which are sequences of their own, and a shorter first one.  A null or empty text is its
    end id alone.  Rows with the same id are documents of their own; an empty table gives no pieces;
    other columns are ignored.
    """
    pieces = document_pieces(docs, tokenizer_file, length, end_id, id_col, text_col, with_ids)
    full, short = pieces.where(F.col("length") == length), pieces.where(F.col("length") < length)
    islands = max(1, -(-short.count() // ISLAND_DOCS))
    dealt = short.withColumn("island", F.pmod(F.xxhash64("part", "row"), F.lit(islands)).cast("int"))
    counts = dealt.groupBy("island", "length").agg(F.count(F.lit(1)).cast("int").alias("n"))
    places = evolved_bins(counts, islands, length).mapInPandas(
        places_in_bins, "island int, length long, nth int, sequence_id long, offset long"
    )
    # the nth place for a length goes to the nth document of that length
    nth = F.row_number().over(Window.partitionBy("island", "length").orderBy("part", "row"))
    packed = dealt.withColumn("nth", nth).join(places, ["island", "length", "nth"])
    alone = full.select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    columns = ["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *["ids"] * with_ids]
    return packed.select(*columns).unionByName(alone.select(*columns)).withColumnRenamed("id", id_col)


def tightly_packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in as few sequences of 1024 ids as the islands find."""
    return pack_tightly(read_documents(spark, data_dir), tokenizer_path("byte_bpe_50k.json"), with_ids=False)
