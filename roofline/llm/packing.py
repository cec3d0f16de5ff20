"""Packing documents into training sequences of bounded length.

The documents of an input partition form one stream of token ids, in order.
Windows over the stream are chosen by dynamic programming: each window costs
its padding, each cut what it tears apart. With P the ids before a cut,

    best[j] = length - P[j] + min(best[i] + penalty[i] + P[i])

over cuts i within ``length`` ids of j. The window slides forward, so a
monotone queue yields each minimum in constant time.
"""

from __future__ import annotations

import zlib
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import map_batches, read_table, slices
from .tokens import Encoder, tokenizer_text

LENGTH = 4_096
#: Ids of padding that a cut may save before it is worth making. Cuts between
#: documents are free.
SENTENCE_CUT = 24
WORD_CUT = 96
#: Where no sentence ends within LONG_SENTENCE ids, cuts are offered every STEP.
LONG_SENTENCE = 512
STEP = 64
#: Ids planned at a time; bounds the memory of a task.
PLANNED = 1 << 21

RESULT = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long,"
    " sequence_id long, offset long, ids binary"
)


def choose_windows(place: np.ndarray, penalty: np.ndarray, length: int = LENGTH) -> list[int]:
    """Cuts (indices into ``place``) that bound the cheapest windows.

    ``place`` rises from 0, by at most ``length`` at a time; the first and the
    last cut always bound a window.
    """
    at, fine = place.tolist(), penalty.tolist()
    cost, back = [0.0] * len(at), [0] * len(at)
    value = [0.0] * len(at)
    queue: deque[int] = deque()
    for j in range(1, len(at)):
        i = j - 1
        v = value[i] = cost[i] + fine[i] + at[i]
        while queue and value[queue[-1]] >= v:
            queue.pop()
        queue.append(i)
        while at[queue[0]] < at[j] - length:
            queue.popleft()
        back[j] = queue[0]
        cost[j] = length - at[j] + value[queue[0]]
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return cuts[::-1]


def possible_cuts(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where the stream may be cut, and the penalty of each."""
    places = np.union1d(np.flatnonzero(ends_sentence[ids]) + 1, np.append(doc_ends, 0))
    gaps = np.flatnonzero(np.diff(places) > LONG_SENTENCE)
    extra = [np.arange(places[g] + STEP, places[g + 1], STEP) for g in gaps]
    extra = np.concatenate(extra) if extra else np.empty(0, np.int64)
    fine = np.full(len(ids) + 1, SENTENCE_CUT, np.int64)
    fine[extra] = WORD_CUT
    fine[doc_ends] = 0
    fine[0] = 0
    places = np.union1d(places, extra).astype(np.int64)
    return places, fine[places]


def pack_stream(docs, ends_sentence: np.ndarray, length: int = LENGTH):
    """Pieces (doc_id, start, length, doc_tokens, sequence, offset, ids).

    ``docs`` yields (doc_id, ids). Windows are planned over PLANNED ids at a
    time; the last, perhaps not full, starts the next plan.
    """
    held: list[tuple] = []  # (doc_id, place in its document, ids of the document, ids)
    total = sequence = 0

    def flush(last: bool):
        nonlocal held, total, sequence
        ids = np.concatenate([x[3] for x in held])
        ends = np.cumsum([len(x[3]) for x in held])
        places, fine = possible_cuts(ids, ends, ends_sentence)
        bounds = places[choose_windows(places, fine, length)]
        stop = len(ids) if last or len(bounds) < 3 else bounds[-2]
        rest, k = [], 0
        for (doc_id, start, all_ids, own), end in zip(held, ends):
            at = end - len(own)
            while at < end:
                while bounds[k + 1] <= at:
                    k += 1
                upto = min(end, bounds[k + 1])
                piece = ids[at:upto]
                begin = start + at - (end - len(own))
                if at >= stop:
                    rest.append((doc_id, begin, all_ids, piece))
                else:
                    yield doc_id, begin, len(piece), all_ids, sequence + k, at - bounds[k], piece
                at = upto
        sequence += len(bounds) - 1 - (stop < len(ids))
        held, total = rest, len(ids) - stop

    for doc_id, ids in docs:
        held.append((doc_id, 0, len(ids), ids))
        total += len(ids)
        if total >= PLANNED:
            yield from flush(False)
    if held:
        yield from flush(True)


def sentence_ends(tokenizer) -> np.ndarray:
    """For each id, whether its token closes a sentence."""
    ends = np.zeros(max(tokenizer.get_vocab().values()) + 1, bool)
    for token, i in tokenizer.get_vocab().items():
        ends[i] = token.removesuffix("</w>").endswith((".", "!", "?"))
    return ends


def pack(docs: DataFrame, tokenizer: str, end_id: int = 2, length: int = LENGTH) -> DataFrame:
    """Pack all rows of ``docs`` into sequences of at most ``length`` ids.

    ``tokenizer`` is the tokenizer's JSON. Each document is its ids followed by
    ``end_id``. One row comes back for each piece: doc_id, start (ids of the
    document before it), length, ids_crc32, doc_tokens, sequence_id, offset in
    the sequence, and the ids (little-endian, unsigned, 32 bits). A null text
    counts as empty and gives a piece with the end id alone; null ids and
    repeated rows are packed like others; other columns are ignored.

    Order is that of the rows in each input partition. Nothing is shuffled; the
    last sequence of a partition may be only partly full.
    """

    def run(batches):
        coder = Encoder(definition.value)
        ends = sentence_ends(coder.tokenizer)
        ends = np.append(ends, np.zeros(max(0, end_id + 1 - len(ends)), bool))
        task = TaskContext.get().partitionId() << 32

        def documents():
            for batch in batches:
                for part in slices(batch, "text", 2 << 20):
                    found = coder.encode(part.column("text").to_pylist())
                    for doc_id, ids in zip(part.column("doc_id").to_pylist(), found):
                        yield doc_id, np.append(ids, np.uint32(end_id))

        rows, size = [], 0
        for doc_id, start, n, all_ids, sequence, offset, ids in pack_stream(documents(), ends, length):
            raw = ids.astype("<u4").tobytes()
            rows.append((doc_id, start, n, zlib.crc32(raw), all_ids, task + sequence, offset, raw))
            size += n
            if size > 1 << 20:
                yield batch_of(rows)
                rows, size = [], 0
        coder.close()
        if rows:
            yield batch_of(rows)

    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)
    narrow = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return map_batches(narrow, run, RESULT)


def batch_of(rows: list[tuple]) -> pa.RecordBatch:
    names = [x.split()[0] for x in RESULT.split(", ")]
    kinds = [pa.int64()] * 7 + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=names)


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4,096 ids."""
    docs = read_table(spark, folder, "documents")
    return pack(docs, tokenizer_text("word_bpe_49k.json")).drop("ids")
