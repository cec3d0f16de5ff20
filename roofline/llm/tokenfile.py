"""Token ids of a corpus in compact, word-aligned files.

Ids are packed with Simple-8b: the top four bits of a 64-bit word select how
many values of equal width fill the other sixty. Blocks of 1,024 ids start at a
word of their own, and the place of each is stored, so blocks are encoded and
decoded side by side. Values over 60 bits are escapes: their word points into a
list kept beside the words.

The files are Parquet, ordered by document id: file ``part`` holds smaller ids
than the next, and rows (``chunk``) hold whole documents in order.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roofline.session import new_run_dir

from .common import map_batches, read_table, slices, stored
from .tokens import Encoder, tokenizer_text

BLOCK = 1_024
#: Values in a word and bits of each, for selectors 1 to 14; 15 is an escape.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
ESCAPE = 15
#: A row of the files is closed after this many ids.
CHUNK = 1 << 18

FILE = (
    "part int, chunk int, n_ids long, doc_ids array<long>, doc_tokens array<long>,"
    " words binary, blocks binary, escapes binary"
)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, first word of each block, and escaped values."""
    n_blocks = -(-len(values) // BLOCK)
    stride = BLOCK + COUNTS[0]  # words may reach past a block's end, over zeros
    padded = np.zeros((n_blocks, stride), np.uint64)
    whole = np.zeros(n_blocks * BLOCK, np.uint64)
    whole[: len(values)] = values
    padded[:, :BLOCK] = whole.reshape(n_blocks, BLOCK)
    escaped = padded >= np.uint64(1 << 60)
    escapes = padded[escaped]
    flat = padded.ravel()
    flat[escaped.ravel()] = np.arange(len(escapes), dtype=np.uint64)
    # Exact up to 53 bits; above, a value may count as one bit wider than it is.
    bits = np.frexp(padded.astype(np.float64))[1].astype(np.uint8)
    bits[escaped] = 61
    # The widest bits among the next 1, 2, ... values decide which selector fits.
    selector = np.where(escaped, ESCAPE, len(COUNTS)).astype(np.uint8)
    widest, reach = bits.copy(), 1
    for s in range(len(COUNTS) - 1, 0, -1):
        count = COUNTS[s - 1]
        # Two windows that overlap or touch make the next one.
        step = count - reach
        np.maximum(widest[:, : stride - step], widest[:, step:], out=widest[:, : stride - step])
        reach = count
        selector[widest <= 60 // count] = s
    # Walk all blocks at once, a word at a time.
    length = np.full(n_blocks, BLOCK)
    if n_blocks:
        length[-1] = len(values) - (n_blocks - 1) * BLOCK
    step = np.array([0, *COUNTS, 1])
    begins = np.zeros(padded.shape, bool)
    block, at = np.arange(n_blocks), np.zeros(n_blocks, np.int64)
    while len(block):
        begins[block, at] = True
        at = at + step[selector[block, at]]
        live = at < length[block]
        block, at = block[live], at[live]
    start = np.flatnonzero(begins.ravel())
    chosen = selector.ravel()[start]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in range(1, ESCAPE + 1):
        own = np.flatnonzero(chosen == s)
        count = int(step[s])
        for k in range(count if len(own) else 0):
            words[own] |= flat[start[own] + k] << np.uint64(k * (60 // count))
    return words, np.searchsorted(start, np.arange(n_blocks) * stride), escapes


def decode(words: np.ndarray, blocks: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that ``encode`` was given."""
    step = np.array([0, *COUNTS, 1])
    stride = BLOCK + COUNTS[0]
    chosen = (words >> np.uint64(60)).astype(np.int64)
    before = np.cumsum(step[chosen]) - step[chosen]
    block = np.searchsorted(blocks, np.arange(len(words)), "right") - 1
    place = before - before[blocks][block] + block * stride if len(words) else before
    out = np.zeros(len(blocks) * stride, np.uint64)
    for s in range(1, ESCAPE + 1):
        own = np.flatnonzero(chosen == s)
        count = int(step[s])
        width = 60 // count
        mask = np.uint64((1 << width) - 1)
        for k in range(count if len(own) else 0):
            out[place[own] + k] = (words[own] >> np.uint64(k * width)) & mask
        if s == ESCAPE and len(own):
            out[place[own]] = escapes[out[place[own]].astype(np.int64)]
    return out.reshape(-1, stride)[:, :BLOCK].ravel()[:n]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode every text and write the ids to ``path`` by ascending doc_id.

    ``tokenizer`` is the tokenizer's JSON; ``end_id`` follows each document. A
    null text counts as empty; null ids come first; repeated rows are written
    each; other columns are ignored. A document is never split over rows.
    """

    def run(batches):
        coder = Encoder(definition.value)
        part, chunk = TaskContext.get().partitionId(), 0
        ids, names, total = [], [], 0
        for batch in batches:
            for piece in slices(batch, "text"):
                found = coder.encode(piece.column("text").to_pylist())
                for doc_id, own in zip(piece.column("doc_id").to_pylist(), found):
                    ids.append(np.append(own, np.uint32(end_id)))
                    names.append(doc_id)
                    total += len(ids[-1])
                    if total >= CHUNK:
                        yield row(part, chunk, names, ids)
                        ids, names, total, chunk = [], [], 0, chunk + 1
        coder.close()
        if ids:
            yield row(part, chunk, names, ids)

    def row(part, chunk, names, ids):
        values = np.concatenate(ids)
        words, blocks, escapes = encode(values)
        columns = [[part], [chunk], [len(values)], [names], [[len(x) for x in ids]]]
        columns += [[words.tobytes()], [blocks.astype("<i8").tobytes()], [escapes.tobytes()]]
        kinds = (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * 3)
        return pa.RecordBatch.from_arrays(
            [pa.array(x, k) for x, k in zip(columns, kinds)], names=[x.split()[0] for x in FILE.split(", ")]
        )

    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)
    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    map_batches(ordered, run, FILE).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files at ``path``: doc_id, start, n_tokens, ids_crc32, ids.

    ``start`` counts the ids of all documents before; ``ids`` are unsigned,
    little-endian, 32 bits wide.
    """
    files = spark.read.schema(FILE).parquet(path)
    # Sums by file first, so that no task counts through every row.
    sums = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sums.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = stored(
        files.select("part", "chunk", F.coalesce(F.sum("n_ids").over(within), F.lit(0)).alias("inside"))
        .join(parts, "part")
        .select("part", "chunk", (F.col("before") + F.col("inside")).alias("first")),
        "token-places",
    )

    def run(batches):
        for batch in batches:
            for r in batch.to_pylist():
                words, escapes = (np.frombuffer(r[x], "<u8") for x in ("words", "escapes"))
                ids = decode(words, np.frombuffer(r["blocks"], "<i8"), escapes, r["n_ids"]).astype("<u4")
                ends = np.cumsum(r["doc_tokens"])
                raw = [ids[e - n : e].tobytes() for e, n in zip(ends, r["doc_tokens"])]
                size = len(raw)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([r["part"]] * size, pa.int32()), pa.array([r["chunk"]] * size, pa.int32()),
                        pa.array(r["doc_ids"], pa.int64()), pa.array(ends - r["doc_tokens"], pa.int64()),
                        pa.array(r["doc_tokens"], pa.int64()), pa.array([zlib.crc32(x) for x in raw], pa.int64()),
                        pa.array(raw, pa.binary()),
                    ],
                    names=["part", "chunk", "doc_id", "place", "n_tokens", "ids_crc32", "ids"],
                )

    kinds = "part int, chunk int, doc_id long, place long, n_tokens long, ids_crc32 long, ids binary"
    return (
        map_batches(files, run, kinds)
        .join(chunks, ["part", "chunk"])
        .select("doc_id", (F.col("first") + F.col("place")).alias("start"), "n_tokens", "ids_crc32", "ids")
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read them back."""
    path = new_run_dir(spark, "tokens")
    write_tokens(read_table(spark, folder, "documents"), path, tokenizer_text("byte_bpe_50k.json"))
    return read_tokens(spark, path).drop("ids")
