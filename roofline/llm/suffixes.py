"""Removal of long byte strings that occur more than once in a corpus.

A suffix array over the whole corpus would show every repeat, but no machine
holds one. The corpus is therefore cut into shards in which all occurrences of
a repeat meet. Every string of LIMIT bytes has a key: the least hash of the
short strings inside it. Neighbouring strings mostly share it, so a document
becomes a few regions, each a stretch of starts with one key. A key that one
region alone has cannot repeat. The others are dealt to shards by key, equal
regions only once, and each shard is sorted by ``suffixsort``. A short phrase that
many documents hold can be the key of more text than a task should sort; the
strings of such a key are dealt one by one and counted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import map_batches, read_table, slices, stored, text_bytes
from .suffixsort import LIMIT, repeated_starts

#: Bytes of the short strings whose hashes make the keys.
GRAM = 32
#: Starts in a region; longer stretches, as in periodic text, are cut.
STARTS = 256
#: Text that a task sorts at once. A key with more is not sorted but counted, so a
#: shard holds less than twice as much.
SHARD = 6 << 20


def sliding(values: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` (np.minimum or np.maximum) of every ``width`` values in a row."""
    row, span = values, 1
    while span * 2 <= width:
        row = best(row[:-span], row[span:])
        span *= 2
    return best(row[: len(values) - width + 1], row[width - span :])


def regions(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First start, number of starts, key, and whether a repeat inside may be."""
    if len(text) < LIMIT:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, bool),)
    words = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    n = len(text) - GRAM + 1
    grams = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(0, GRAM, 8):
            grams = (grams ^ words[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
            grams ^= grams >> np.uint64(29)
    width = LIMIT - GRAM + 1
    least = sliding(grams, width, np.minimum)
    first = np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1)
    count = np.diff(np.append(first, len(least)))
    if (parts := -(-count // STARTS)).max() > 1:
        inner = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first = np.repeat(first, parts) + inner * STARTS
        count = np.diff(np.append(first, len(least)))
    # In periodic text the least hash comes back at once, so that a region can
    # hold the same string twice. Regions near such a place are marked.
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), width, np.maximum) == grams)
    back = np.flatnonzero((grams[chosen[1:]] == grams[chosen[:-1]]) & (np.diff(chosen) < width + STARTS))
    marks = np.zeros(len(first) + 1, np.int64)
    np.add.at(marks, np.searchsorted(first, np.maximum(chosen[back] - width, 0), "right") - 1, 1)
    np.add.at(marks, np.searchsorted(first, chosen[back + 1], "right"), -1)
    return first, count, least[first].view(np.int64), np.cumsum(marks[:-1]) > 0


def find_regions(docs: DataFrame) -> DataFrame:
    """All regions: doc_id, tag, first, starts, key, content (a hash), loops."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                columns: list[list] = [[] for _ in range(7)]
                for doc_id, tag, text in zip(*(part.column(c).to_pylist() for c in ("doc_id", "tag", "text"))):
                    first, count, key, loops = regions(text)
                    held = memoryview(text)
                    content = [
                        xxhash.xxh3_64_intdigest(held[a : a + n + LIMIT - 1]) for a, n in zip(first.tolist(), count.tolist())
                    ]
                    ids = np.ma.masked_all(len(first), np.int64) if doc_id is None else np.full(len(first), doc_id)
                    content = np.array(content, np.uint64).view(np.int64)
                    values = (ids, np.full(len(first), tag), first, count, key, content, loops)
                    for column, value in zip(columns, values):
                        column.append(value)
                ids, *rest = (np.ma.concatenate(c) if c is columns[0] else np.concatenate(c) for c in columns)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids.data, pa.int64(), mask=np.ma.getmaskarray(ids)), pa.array(rest[0]),
                        pa.array(rest[1].astype(np.int32)), pa.array(rest[2].astype(np.int32)),
                        pa.array(rest[3]), pa.array(rest[4]), pa.array(rest[5]),
                    ],
                    names=["doc_id", "tag", "first", "starts", "key", "content", "loops"],
                )

    schema = "doc_id long, tag long, first int, starts int, key long, content long, loops boolean"
    return stored(map_batches(docs, run, schema), "regions")


def cut_regions(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The text of each region in ``wanted``: key, content, text."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                rows = [
                    (w["key"], w["content"], text[w["first"] : w["first"] + w["starts"] + LIMIT - 1])
                    for text, some in zip(part.column("text").to_pylist(), part.column("wanted").to_pylist())
                    for w in some
                ]
                kinds = (pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=["key", "content", "text"]
                )

    of_document = wanted.groupBy(F.col("doc_id").alias("of"), "tag").agg(
        F.collect_list(F.struct("key", "content", "first", "starts")).alias("wanted")
    )
    texts = docs.join(of_document, F.col("doc_id").eqNullSafe(F.col("of")) & (docs["tag"] == of_document["tag"]))
    return map_batches(texts.select("text", "wanted"), run, "key long, content long, text binary")


def sort_shards(texts: DataFrame, shard: int) -> DataFrame:
    """Repeated starts in each region: key, content, runs (first, last)."""

    def run(batches):
        def solved(rows):
            for (key, content, _), starts in zip(rows, repeated_starts([r[2] for r in rows])):
                if len(starts):
                    cuts = np.flatnonzero(np.diff(starts) > 1)
                    firsts, lasts = starts[np.append(0, cuts + 1)], starts[np.append(cuts, len(starts) - 1)]
                    yield key, content, [{"first": int(a), "last": int(b)} for a, b in zip(firsts, lasts)]

        def shards():
            rows, size, last = [], 0, None
            for batch in batches:
                for row in zip(*(batch.column(c).to_pylist() for c in ("key", "content", "text"))):
                    if size > shard and row[0] != last:
                        yield rows
                        rows, size = [], 0
                    rows.append(row)
                    size += len(row[2])
                    last = row[0]
            if rows:
                yield rows

        runs = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
        for rows in shards():
            found = list(solved(rows))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, k) for x, k in zip(zip(*found), (pa.int64(), pa.int64(), runs))],
                    names=["key", "content", "runs"],
                )

    dealt = texts.repartition("key").sortWithinPartitions("key")
    return stored(
        map_batches(dealt, run, "key long, content long, runs array<struct<first:int,last:int>>"), "repeats"
    )


def count_strings(texts: DataFrame) -> DataFrame:
    """The result of ``sort_shards``, for keys with too much text for one task.

    Each string of LIMIT bytes is dealt by its own 128-bit hash, so no task holds
    more of a key than of any other, however many regions share it.
    """

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text", 1 << 19):
                held = [memoryview(t) for t in part.column("text").to_pylist()]
                starts = [len(t) - LIMIT + 1 for t in held]
                digests = [xxhash.xxh3_128_digest(t[i : i + LIMIT]) for t, n in zip(held, starts) for i in range(n)]
                a, b = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
                yield pa.RecordBatch.from_arrays(
                    [
                        *(pa.array(np.repeat(part.column(c).to_numpy(), starts)) for c in ("key", "content")),
                        pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in starts])),
                        pa.array(np.ascontiguousarray(a)), pa.array(np.ascontiguousarray(b)),
                    ],
                    names=["key", "content", "at", "a", "b"],
                )

    strings = stored(map_batches(texts, run, "key long, content long, at int, a long, b long"), "strings")
    again = stored(strings.groupBy("a", "b").agg(F.count("*").alias("n")).where("n > 1").select("a", "b"), "equal-strings")
    order = Window.partitionBy("key", "content").orderBy("at")
    return stored(
        strings.join(again, ["a", "b"])
        .withColumn("run", F.col("at") - F.row_number().over(order))
        .groupBy("key", "content", "run")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .groupBy("key", "content")
        .agg(F.collect_list(F.struct("first", "last")).alias("runs")),
        "counted-repeats",
    )


def remove_repeats(docs: DataFrame, shard: int = SHARD) -> DataFrame:
    """Cut from each text every byte inside a repeated string of LIMIT bytes.

    All occurrences go, also within one document; strings are judged on the
    input. Returns a row for each row of ``docs``: doc_id, n_bytes, n_removed,
    n_spans (separate stretches removed) and kept, the bytes left. A null text
    counts as empty; null ids are allowed; rows repeated as a whole count as
    occurrences of each other's text. Other columns are ignored. ``shard`` is the
    text that a task sorts at once; the result does not depend on it.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    texts = texts.select("doc_id", F.xxhash64("text").alias("tag"), "text")
    found = find_regions(texts)
    keys = stored(
        found.groupBy("key")
        .agg(F.count("*").alias("n"), F.min("content").alias("a"), F.max("content").alias("b"), F.max("loops").alias("loops"))
        .where("n > 1 or loops")
        .selectExpr("key", "n = 1 or a != b as mixed"),
        "region-keys",
    )
    shared = stored(found.join(keys, "key"), "shared-regions")
    # A region that occurs twice is repeated as a whole; one copy of it is sorted.
    counted = stored(
        shared.where("mixed")
        .groupBy("key", "content")
        .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "tag", "first", "starts")).alias("at")),
        "region-contents",
    )
    crowded = stored(
        counted.groupBy("key").agg(F.sum(F.col("at.starts") + LIMIT - 1).alias("size")).where(F.col("size") > shard).select("key"),
        "crowded-keys",
    )
    wanted = counted.select("key", "content", "at.*")
    if crowded.isEmpty():
        repeats = sort_shards(cut_regions(texts, wanted), shard)
    else:
        repeats = sort_shards(cut_regions(texts, wanted.join(crowded, "key", "left_anti")), shard).unionByName(
            count_strings(cut_regions(texts, wanted.join(crowded, "key")))
        )
    whole = F.array(F.struct(F.lit(0).alias("first"), (F.col("starts") - 1).alias("last")))
    parts = counted.join(repeats, ["key", "content"], "left").select(
        "key", "content", F.when(F.col("n") > 1, F.lit(None)).otherwise(F.coalesce("runs", F.array())).alias("runs")
    )
    covered = (
        shared.where("not mixed").withColumn("runs", whole)
        .unionByName(
            shared.where("mixed").join(stored(parts, "region-parts"), ["key", "content"]).withColumn("runs", F.coalesce("runs", whole))
        )
        .where(F.size("runs") > 0)
        .select(
            F.col("doc_id").alias("of"), F.col("tag").alias("tagged"),
            F.transform("runs", lambda r: F.struct(
                (F.col("first") + r["first"]).alias("first"), (F.col("first") + r["last"] + LIMIT).alias("stop")
            )).alias("runs"),
        )
        .groupBy("of", "tagged")
        .agg(F.flatten(F.collect_list("runs")).alias("runs"))
    )

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                rows = [cut(t, r or []) for t, r in zip(part.column("text").to_pylist(), part.column("runs").to_pylist())]
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(x, k) for x, k in zip(zip(*rows), kinds))],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    joined = texts.join(
        covered, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("tag") == F.col("tagged")), "left"
    ).select("doc_id", "text", "runs")
    return map_batches(joined, run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def cut(text: bytes, runs: list[dict]) -> tuple[int, int, int, bytes]:
    """Length, bytes removed, stretches removed, and what is left."""
    kept, spans, end = [], 0, 0
    for first, stop in sorted((r["first"], r["stop"]) for r in runs):
        if first > end or not spans:
            kept.append(text[end:first])
            spans += 1
        end = max(end, stop)
    left = b"".join([*kept, text[end:]])
    return len(text), len(text) - len(left), spans, left


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the strings of 200 bytes that occur elsewhere."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
