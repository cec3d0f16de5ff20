"""Ranked search of all documents for the terms of many items.

Documents are indexed in blocks: which of the items' terms each one holds, and
how often. For an item, bitmap operations group the documents of a block by the
set of its terms that they hold. All documents with one set share a highest
possible score, so sets are looked at from the highest downwards, and the search
of the block ends where no further set can reach the best documents found.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import map_batches, read_table, slices, stored, text_bytes

#: Letters and digits of ASCII and all other characters beyond it.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: The same for UTF-8 bytes: capitals become small, what is in no term a space.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
TOP = 20
#: Terms of the items that are searched for at a time; bounds what tasks are sent.
TERMS = 200_000
#: Text of a block, in bytes.
BLOCK = 8 << 20
#: Documents scored at first; doubles while others could still be better.
SCORED = 64

INDEX = (
    "doc_ids array<long>, lengths array<long>, terms array<int>, held array<int>,"
    " places array<int>, times array<int>"
)


def item_terms(items: DataFrame) -> DataFrame:
    """Columns item_id, term and repeats."""
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    return (
        items.select("item_id", "text").distinct()
        .select("item_id", F.explode(F.regexp_extract_all(lower, F.lit(TERM), 0)).alias("term"))
        .groupBy("item_id", "term").agg(F.count("*").alias("repeats"))
    )


def index_block(doc_ids: pa.Array, texts: list[bytes], vocabulary: pa.Array) -> list:
    """The row of INDEX for some documents; postings lie by term, then document."""
    split = pc.ascii_split_whitespace(pa.array([t.translate(FOLD) for t in texts], pa.large_binary()).cast(pa.large_string()))
    words = split.flatten()
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    lengths = np.bincount(owner[pc.binary_length(words).to_numpy() > 0], minlength=len(texts))
    term = pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
    found, times = np.unique(term[term >= 0].astype(np.int64) * len(texts) + owner[term >= 0], return_counts=True)
    terms, held = np.unique(found // len(texts), return_counts=True)
    return [doc_ids, lengths, terms, held, found % len(texts), times]


def index_documents(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    def run(batches):
        known = pa.array(shared.value, pa.large_string())
        types = [pa.int64(), pa.int64(), *[pa.int32()] * 4]
        names = [x.split()[0] for x in INDEX.split(", ")]
        for batch in batches:
            for part in slices(batch, "text", BLOCK):
                row = index_block(part.column("doc_id"), part.column("text").to_pylist(), known)
                lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x).cast(t)) for x, t in zip(row, types)]
                yield pa.RecordBatch.from_arrays(lists, names=names)

    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return stored(map_batches(docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")), run, INDEX), "term-index")


def group_by_mask(size: int, places: list[np.ndarray], worth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each document the number of its set of terms, and what each set is worth.

    ``places`` are the documents that hold each term, ``worth`` the most that a
    term adds to a score. Masks of more than 31 terms are built up in steps.
    """
    group, most = np.zeros(size, np.int64), np.zeros(1, np.int64)
    for k in range(0, len(places), 31):
        mask = group << 31
        for bit, holders in enumerate(places[k : k + 31]):
            mask[holders] |= 1 << bit
        masks, group = np.unique(mask, return_inverse=True)
        bits = masks[:, None] >> np.arange(len(places[k : k + 31])) & 1
        most = most[masks >> 31] + bits @ worth[k : k + 31]
    return group, most


class Best:
    """The highest-scoring documents of an item; ties by ascending id, null last."""

    def __init__(self, top: int):
        self.top = top
        self.score, self.id, self.blank = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)

    def least(self) -> int:
        """What a document has to score to be among them."""
        return int(self.score[-1]) if len(self.score) == self.top else 1

    def add(self, score, doc_id, blank) -> None:
        keep = score >= self.least()
        score, doc_id, blank = (
            np.concatenate(x) for x in ((self.score, score[keep]), (self.id, doc_id[keep]), (self.blank, blank[keep]))
        )
        order = np.lexsort((doc_id, blank, -score))[: self.top]
        self.score, self.id, self.blank = score[order], doc_id[order], blank[order]


def search_block(row: dict, wanted: list, weights: np.ndarray, n_docs: int, n_terms: int, best: list[Best]) -> None:
    """Add the documents of an indexed block to the best of each item."""
    blank = row["doc_ids"].is_null().to_numpy(zero_copy_only=False)
    doc_ids = row["doc_ids"].fill_null(0).to_numpy()
    lengths, terms, held, places, times = (row[k].to_numpy() for k in ("lengths", "terms", "held", "places", "times"))
    if not len(terms):
        return
    times = times.astype(np.int64)
    size = 75 + 25 * lengths * n_docs // n_terms
    gain = 1_000_000_000 * times // (1000 * times + 12 * size[places])
    ends = np.cumsum(held)
    highest = np.maximum.reduceat(gain, ends - held)
    row_of = np.full(len(weights), -1)
    row_of[terms] = np.arange(len(terms))
    for (own, repeats), found in zip(wanted, best):
        rows = row_of[own]
        here = (rows >= 0) & (weights[own] > 0)
        rows, factor = rows[here], (repeats * weights[own])[here]
        spans = [slice(ends[r] - held[r], ends[r]) for r in rows]
        group, most = group_by_mask(len(doc_ids), [places[s] for s in spans], factor * highest[rows])
        bound = most[group]
        order = np.flatnonzero(bound >= found.least())
        order = order[np.argsort(-bound[order], kind="stable")]
        start, step = 0, SCORED
        while start < len(order) and bound[order[start]] >= found.least():
            some = np.sort(order[start : start + step])
            score = np.zeros(len(some), np.int64)
            for s, f in zip(spans, factor):
                at = np.minimum(np.searchsorted(places[s], some), s.stop - s.start - 1)
                score += np.where(places[s][at] == some, f * gain[s][at], 0)
            found.add(score, doc_ids[some], blank[some])
            start, step = start + step, 2 * step


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of each item: item_id, rank (from 1), doc_id, score.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased. Rare terms weigh more; repeats in a document count less and
    less, and less in long documents. Equal scores rank by ascending doc_id,
    null last. A null text has no terms; documents that score 0 are left out;
    repeated documents rank each. Equal rows of ``items`` count once, and
    several texts of one id are searched as one. Empty tables give no rows.
    """
    terms = stored(item_terms(items), "item-terms")
    blocks = 1 + terms.count() // TERMS
    found = None
    for block in range(blocks):
        asked = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        some = best_documents(docs, asked, top)
        found = some if found is None else found.union(some)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    kind = items.schema["item_id"].dataType
    return ranked.select(F.col("item_id").cast(kind).alias("item_id"), "rank", "doc_id", "score")


def best_documents(docs: DataFrame, asked: list, top: int) -> DataFrame:
    """The best documents that each task finds for a bounded set of items."""
    vocabulary = sorted({r.term for r in asked})
    number = {t: k for k, t in enumerate(vocabulary)}
    grouped: dict = {}
    for r in asked:
        grouped.setdefault(r.item_id, []).append((number[r.term], r.repeats))
    wanted = [tuple(np.array(x, np.int64) for x in zip(*pairs)) for pairs in grouped.values()]
    index = index_documents(docs, vocabulary)
    n_docs, n_terms = index.select(F.explode("lengths").alias("n")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = (
        index.select(F.explode(F.arrays_zip("terms", "held")).alias("t")).groupBy("t.terms").agg(F.sum("t.held").alias("n")).collect()
    )
    weights = np.zeros(len(vocabulary), np.int64)
    for r in holders:
        weights[r.terms] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r.n + 1)))

    def run(batches):
        wanted, weights, names = shared.value
        best = [Best(top) for _ in wanted]
        for batch in batches:
            for k in range(batch.num_rows):
                row = {c: batch.column(c).slice(k, 1).flatten() for c in batch.schema.names}
                search_block(row, wanted, weights, n_docs, n_terms, best)
        for name, b in zip(names, best):
            ids = pa.array(b.id, pa.int64(), mask=b.blank)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(ids), pa.string()), ids, pa.array(b.score)], names=["item_id", "doc_id", "score"]
            )

    names = [None if i is None else str(i) for i in grouped]
    shared = docs.sparkSession.sparkContext.broadcast((wanted, weights, names))
    return map_batches(index, run, "item_id string, doc_id long, score long")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best documents for each benchmark item."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
