"""Packing whole documents into few sequences with a grouping genetic algorithm.

A solution is a grouping of pieces into sequences. Crossover takes whole
well-filled sequences of one solution into another, dissolves the sequences
that held the same pieces, and puts what they displaced where it fits best.

Pieces are dealt into problems of equal size. Several islands, each a task of
its own, breed solutions of the same problem; after every epoch the best
solution of each island moves on to the next one. Between epochs all solutions
lie in a table, so a lost executor costs no more than its last tasks.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import map_batches, read_table, slices, stored
from .tokens import Encoder, tokenizer_text

LENGTH = 2_048
#: Pieces of a problem.
PROBLEM = 4_096
ISLANDS = 3
EPOCHS = 2
#: Solutions on an island, and children bred there in an epoch.
POPULATION = 4
CHILDREN = 8

PIECES = (
    "doc_id long, piece int, start long, length long, ids_crc32 long,"
    " whole boolean, task int, place long, ids binary"
)
STATE = "problem long, island int, sizes array<int>, solutions array<array<int>>, best array<int>, score double"


def best_fit(sizes: list[int], free: list[int], length: int) -> list[int]:
    """Bin for each size in turn: the fullest with room for it, else a new one.

    ``free`` is the room left in each bin and is updated. Bins lie in lists by
    their room, and a bit for each list that is not empty finds the next.
    """
    lists: list[list[int]] = [[] for _ in range(length + 1)]
    held = 0
    for b, room in enumerate(free):
        lists[room].append(b)
        held |= 1 << room
    chosen = []
    for size in sizes:
        if fits := held >> size:
            room = size + (fits & -fits).bit_length() - 1
            b = lists[room].pop()
            if not lists[room]:
                held ^= 1 << room
        else:
            room, b = length, len(free)
            free.append(length)
        free[b] = room = room - size
        lists[room].append(b)
        held |= 1 << room
        chosen.append(b)
    return chosen


def fill(solution: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.bincount(solution, sizes).astype(np.int64)


def score(solution: np.ndarray, sizes: np.ndarray, length: int) -> float:
    """Mean square of the bins' fill: fewer bins, and full ones beside emptier ones."""
    return float(((fill(solution, sizes) / length) ** 2).mean())


def cross(one: np.ndarray, two: np.ndarray, sizes: np.ndarray, length: int, rng: np.random.Generator) -> np.ndarray:
    """A child of ``one`` that takes whole well-filled bins of ``two``."""
    full = fill(two, sizes)
    ranked = np.argsort(-full, kind="stable")[: max(1, len(full) // 2)]
    taken = np.zeros(len(full), bool)
    taken[ranked[rng.random(len(ranked)) < rng.uniform(0.1, 0.5)]] = True
    moved = taken[two]
    own = fill(one, sizes)
    gone = np.zeros(len(own), bool)
    gone[one[moved]] = True
    gone[np.argsort(own, kind="stable")[: 1 + len(own) // 50]] = True  # give the emptiest another try
    stays = ~gone[one] & ~moved
    child = np.full(len(one), -1)
    for members, origin, first in ((stays, one, 0), (moved, two, int((~gone).sum()))):
        if members.any():
            child[members] = first + np.unique(origin[members], return_inverse=True)[1]
    rest = np.flatnonzero(child < 0)
    rest = rest[np.argsort(-sizes[rest], kind="stable")]
    placed = child >= 0
    free = (length - fill(child[placed], sizes[placed])).tolist()
    child[rest] = best_fit(sizes[rest].tolist(), free, length)
    return child


def breed(sizes: np.ndarray, solutions: list[np.ndarray], length: int, rng: np.random.Generator) -> list[np.ndarray]:
    """The solutions after one epoch, best first.

    Starts with best fit of the pieces by falling size, and of shuffled ones.
    Ends early once no solution can have fewer bins.
    """
    while len(solutions) < POPULATION:
        order = np.argsort(-sizes * (rng.uniform(0.8, 1, len(sizes)) if solutions else 1), kind="stable")
        made = np.empty(len(sizes), np.int64)
        made[order] = best_fit(sizes[order].tolist(), [], length)
        solutions.append(made)
    ranked = sorted(((score(s, sizes, length), k, s) for k, s in enumerate(solutions)), reverse=True)
    least = -(-int(sizes.sum()) // length)
    for k in range(CHILDREN):
        if ranked[0][2].max(initial=-1) + 1 <= least:
            break
        one, two = rng.permutation(min(POPULATION, len(ranked)))[:2]
        child = cross(ranked[one][2], ranked[two][2], sizes, length, rng)
        ranked = sorted([*ranked, (score(child, sizes, length), len(solutions) + k, child)], reverse=True)[:POPULATION]
    return [s for _, _, s in ranked[:POPULATION]]


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int) -> DataFrame:
    """Pieces of all documents; only those longer than ``length`` are cut.

    ``place`` numbers the pieces of a task, those that fill a sequence (``whole``)
    apart from the others.
    """

    def run(batches):
        coder = Encoder(definition.value)
        task, places = TaskContext.get().partitionId(), [0, 0]
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), coder.encode(part.column("text").to_pylist())):
                    ids = np.append(ids, np.uint32(end_id))
                    for k, start in enumerate(range(0, len(ids), length)):
                        raw = ids[start : start + length].tobytes()
                        whole = len(raw) == 4 * length
                        rows.append((doc_id, k, start, len(raw) // 4, zlib.crc32(raw), whole, task, places[whole], raw))
                        places[whole] += 1
                kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.bool_(), pa.int32(), pa.int64(), pa.binary()]
                names = [x.split()[0] for x in PIECES.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=names)
        coder.close()

    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)
    narrow = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return stored(map_batches(narrow, run, PIECES), "pieces")


def evolve(state: DataFrame, epoch: int, length: int) -> DataFrame:
    """One epoch on every island, a row each."""

    def run(batches):
        for batch in batches:
            for r in batch.to_pylist():
                rng = np.random.default_rng((r["problem"], r["island"], epoch))
                sizes = np.array(r["sizes"], np.int64)
                found = breed(sizes, [np.array(s, np.int64) for s in r["solutions"]], length, rng)
                r["solutions"] = found = [s.astype(np.int32) for s in found]
                r |= {"best": found[0], "score": score(found[0], sizes, length)}
                yield pa.RecordBatch.from_pylist([r], schema)

    many = pa.list_(pa.int32())
    schema = pa.schema(
        {"problem": pa.int64(), "island": pa.int32(), "sizes": many, "solutions": pa.list_(many), "best": many, "score": pa.float64()}
    )
    return stored(map_batches(state, run, STATE), "islands")


def pack_whole(docs: DataFrame, tokenizer: str, end_id: int = 0, length: int = LENGTH) -> DataFrame:
    """Pack all rows of ``docs`` into few sequences of at most ``length`` ids.

    ``tokenizer`` is the tokenizer's JSON. Each document is its ids followed by
    ``end_id``; only documents longer than a sequence are cut. One row comes
    back for each piece: doc_id, piece (from 0), start (ids of the document
    before it), length, ids_crc32, sequence_id, offset in the sequence, and the
    ids (little-endian, unsigned, 32 bits). A null text counts as empty and
    gives a piece with the end id alone; null ids and repeated rows are packed
    like others; other columns are ignored; an empty table gives no pieces.
    """
    pieces = cut_documents(docs, tokenizer, end_id, length)
    short = pieces.where("not whole")
    # Numbered through over all tasks, so that problems are of equal size however rows are dealt.
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = short.groupBy("task").count().select(
        "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")
    )
    number = F.col("before") + F.col("place")
    short = short.join(stored(before, "piece-counts"), "task").select(
        *pieces.columns[:5], "ids", F.floor(number / PROBLEM).alias("problem"), (number % PROBLEM).cast("int").alias("at")
    )
    state = (
        short.groupBy("problem")
        .agg(F.array_sort(F.collect_list(F.struct("at", "length"))).alias("sizes"))
        .select(
            "problem", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
            F.col("sizes.length").cast("array<int>").alias("sizes"), F.expr("cast(array() as array<array<int>>)").alias("solutions"),
        )
        .repartition("problem", "island")
    )
    for epoch in range(EPOCHS):
        if epoch:  # the best of each island moves to the next one
            migrants = state.select("problem", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("best").alias("migrant"))
            state = state.join(migrants, ["problem", "island"]).select(
                "problem", "island", "sizes", F.concat("solutions", F.array("migrant")).alias("solutions")
            )
        state = evolve(state, epoch, length)
    best = state.groupBy("problem").agg(F.max_by(F.struct("sizes", "best"), F.struct("score", "island")).alias("best"))
    placed = map_batches(best.select("problem", "best.*"), offsets, "problem long, at int, bin long, offset long")
    return (
        short.join(placed, ["problem", "at"])
        .select(*pieces.columns[:5], (F.col("problem") * PROBLEM + F.col("bin")).alias("sequence_id"), "offset", "ids")
        .union(
            pieces.where("whole").select(
                *pieces.columns[:5], (-1 - F.shiftleft(F.col("task").cast("long"), 32) - F.col("place")), F.lit(0).cast("long"), "ids"
            )
        )
    )


def offsets(batches):
    """Where each piece of a solution lies in its sequence."""
    for batch in batches:
        for r in batch.to_pylist():
            sizes, bins = np.array(r["sizes"], np.int64), np.array(r["best"], np.int64)
            order = np.argsort(bins, kind="stable")
            ends = np.cumsum(sizes[order])
            first = np.flatnonzero(np.diff(bins[order], prepend=-1))
            begin = (ends - sizes[order])[first]
            inside = ends - sizes[order] - np.repeat(begin, np.diff(np.append(first, len(order))))
            columns = [np.full(len(bins), r["problem"]), order.astype(np.int32), bins[order], inside]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["problem", "at", "bin", "offset"])


def whole_document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed whole into sequences of 2,048 ids."""
    return pack_whole(read_table(spark, folder, "documents"), tokenizer_text("word_bpe_49k.json")).drop("ids")
