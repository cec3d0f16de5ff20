"""Near-duplicate documents by MinHash and an inverted join of signatures.

Each document is the set of its five-word shingles. A signature holds the
least value of the set under many hash functions; two signatures agree at a
coordinate as often as the sets are alike. Documents are posted under the
(coordinate, value) pairs of their signature. Two documents that agree at T of
N posted coordinates share a pair among the N - T + 1 rarest of either, so only
these are posted and the long lists are skipped; where two documents meet, all
agreeing coordinates are counted. A pair above the match threshold must also
pass a bound on how far the sets differ, which no alike pair fails; what is
left is confirmed on the full sets.

Groups of copies never become lists of all pairs: documents with equal sets
are one node, and in the first rounds each node names just two matches in
other components, the first and the best. Links found there merge components,
so few pairs are left for the last round, which tries all that still lie in
different ones. Long posting lists are compared in blocks. In the first rounds
each block meets only itself and a leading one; in the last, the largest
component of a list meets only the documents outside it. So the rows dealt grow
with the list, not with its square, as long as one component holds most of it.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import grouped, map_batches, read_table, slices, stored, text_bytes
from .components import components

WORDS = 5
#: Percent of the union that two sets must share, unless the caller says otherwise.
PERCENT = 85
#: Coordinates of a signature, and how many of them are posted.
COORDINATES = 128
POSTED = 24
#: Greatest chance that a pair right at the limit agrees at too few coordinates.
MISSED = 1e-5
BLOCK = 1_024
#: Bits that hold the parities of a set, a power of two.
PARITIES = 2_048


def least_agreeing(coordinates: int, percent: int) -> int:
    """How many of ``coordinates`` must agree for sets alike at ``percent``.

    The greatest number that a pair right at the limit falls short of with a
    chance below ``MISSED``. Each coordinate agrees with a chance of ``percent``.
    """
    p, short, least = percent / 100, 0.0, 0
    while least < coordinates:
        short += comb(coordinates, least) * p**least * (1 - p) ** (coordinates - least)
        if short >= MISSED:
            break
        least += 1
    return least


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted, distinct shingles of each text as 64-bit hashes."""
    words = [t.lower().split() for t in texts]
    hashes = {w: xxhash.xxh3_64_intdigest(w) for w in set().union(*words)}
    found = []
    with np.errstate(over="ignore"):
        for own in words:
            h = np.fromiter(map(hashes.__getitem__, own), np.uint64, len(own))
            n = min(WORDS, len(h))
            mixed = np.full(len(h) - n + 1 if n else 0, n, np.uint64)
            for k in range(n):
                mixed = (mixed ^ h[k : k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(32)
            found.append(np.unique(mixed))
    return found


def hash_functions(count: int = COORDINATES, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    drawn = np.random.default_rng(seed).integers(0, 1 << 63, (2, count), dtype=np.uint64)
    return drawn[0] * np.uint64(2) + np.uint64(1), drawn[1]


def signature(shingles: np.ndarray, functions) -> np.ndarray:
    """The least value under each hash function, 32 bits each."""
    factor, shift = functions
    least = np.full(len(factor), 0xFFFFFFFF, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(0, len(shingles), 4096):
            values = (shingles[k : k + 4096, None] * factor + shift) >> np.uint64(32)
            least = np.minimum(least, values.min(0))
    return least.astype(np.uint32)


def parities(shingles: np.ndarray) -> bytes:
    """For each of ``PARITIES`` bins, whether it holds an odd number of shingles.

    Two sets differ in at least as many shingles as their parities differ in bits.
    """
    bins = (shingles >> np.uint64(65 - PARITIES.bit_length())).astype(np.int64)
    return np.packbits((np.bincount(bins, minlength=PARITIES) & 1).astype(np.uint8)).tobytes()


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set fingerprint (f1, f2), posted values, signature, parities."""

    def run(batches):
        functions = hash_functions()
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                sets = shingle_sets(part.column("text").to_pylist())
                signed = [signature(s, functions) for s in sets]
                digests = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
                prints = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(prints[:, 0]), pa.array(prints[:, 1]),
                        pa.array([s[:POSTED].view(np.int32) for s in signed], pa.list_(pa.int32())),
                        # 16 bits are enough to count: chance matches are confirmed anyway.
                        pa.array([s.astype("<u2").tobytes() for s in signed]),
                        pa.array([parities(s) for s in sets]),
                    ],
                    names=["doc_id", "n_shingles", "f1", "f2", "posted", "signature", "parities"],
                )

    narrow = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    schema = "doc_id long, n_shingles long, f1 long, f2 long, posted array<int>, signature binary, parities binary"
    return stored(map_batches(narrow, run, schema), "signatures")


def postings(nodes: DataFrame, percent: int) -> DataFrame:
    """(node, at, value) for the rarest shared pairs of each node."""
    entries = nodes.select("node", F.posexplode("posted").alias("at", "value"))
    common = stored(entries.groupBy("at", "value").agg(F.count("*").alias("held")).where("held > 1"), "postings")
    # Pairs that no other node has are the rarest, so they use up places.
    places = F.lit(1 - least_agreeing(POSTED, percent)) + F.size("shared")
    return (
        entries.join(common, ["at", "value"])
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("held", "at", "value"))).alias("shared"))
        .where(places > 0)
        .select("node", F.explode(F.slice("shared", 1, places)).alias("x"))
        .select("node", "x.at", "x.value")
    )


def deal(rows: DataFrame, every: bool, block: int = BLOCK) -> DataFrame:
    """Deal the ``rows`` (at, value, node, part) of each posting list to groups.

    With ``every``, any two rows of a list that lie in different components
    (``part``) meet in one group. Else each row meets a share of the others.
    No group holds more than about twice ``block`` rows. Lists that lie in one
    component are left out. Adds ``meeting``, the group in its list, and
    ``side``: rows of 0 and 1 are compared with each other, rows of 2 among
    themselves. Partitioned by list and group, and sorted by them.
    """
    lists = stored(
        rows.groupBy("at", "value", "part").agg(F.count("*").alias("n"))
        .groupBy("at", "value").agg(F.sum("n").alias("held"), F.max(F.struct("n", "part")).alias("most"))
        .where("held > most.n"),
        "lists",
    )

    def blocks(n):
        return F.ceil(n / F.lit(block)).cast("long")

    def place(n):
        return F.pmod(F.xxhash64(F.lit(1), "node"), n)

    held, most = F.col("held"), F.col("most.n")
    if every:
        # The blocks of the largest component follow those of the other rows.
        rest, last = blocks(held - most), blocks(held - most) + blocks(most) - 1
        inside = F.col("part") == F.col("most.part")
        own = F.when(inside, rest + place(blocks(most))).otherwise(place(rest))
        others = F.sequence(F.lit(0).cast("long"), F.when(inside, rest - 1).otherwise(last))
    else:
        own = place(blocks(held))
        others = F.when(own == 0, F.sequence(F.lit(0).cast("long"), blocks(held) - 1)).otherwise(
            F.array(F.lit(0).cast("long"), own)
        )
    short = held <= block
    low, high = F.least("own", "other"), F.greatest("own", "other")
    return (
        rows.join(lists, ["at", "value"])
        .withColumn("own", F.when(short, F.lit(0).cast("long")).otherwise(own))
        .withColumn("other", F.explode(F.when(short, F.array(F.lit(0).cast("long"))).otherwise(others)))
        .withColumn("meeting", F.shiftleft(low, 32) + high)
        .withColumn("side", F.when(low == high, 2).when(F.col("own") == low, 0).otherwise(1))
        .drop("held", "most", "own", "other")
        .repartition("at", "value", "meeting")
        .sortWithinPartitions("at", "value", "meeting")
    )


def agreeing(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Coordinates at which each row of ``own`` agrees with each of ``other``."""
    if len(own) * len(other) < 4096:
        return (own[:, None] == other[None]).sum(2)
    total = np.zeros((len(own), len(other)), np.uint8)
    for k in range(own.shape[1]):
        total += own[:, k, None] == other[None, :, k]
    return total


def differing(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Bits in which each row of ``own`` differs from each of ``other``."""
    total = np.zeros((len(own), len(other)), np.int64)
    for k in range(own.shape[1]):
        total += np.bitwise_count(own[:, k, None] ^ other[None, :, k])
    return total


def first_match(ok: np.ndarray, node: np.ndarray) -> np.ndarray:
    """For each row of ``ok`` the place of the smallest node it matches."""
    order = np.argsort(node)
    return order[ok[:, order].argmax(1)]


def candidate_pairs(every: bool, percent: int):
    """Pairs above the match threshold in each group, as a map over batches.

    Only pairs of different components count. Unless ``every`` is set, each
    node names just its first and its best match.
    """
    matches = least_agreeing(COORDINATES, percent)

    def run(batches):
        for group in grouped(batches, "at", "value", "meeting"):
            n = len(group)
            if n < 2:
                continue
            node, size, part, side = (group.column(c).to_numpy() for c in ("node", "n_shingles", "part", "side"))
            if (part == part[0]).all():
                continue
            signed = np.frombuffer(b"".join(group.column("signature").to_pylist()), "<u2").reshape(n, -1)
            left, right = (np.flatnonzero(side == 0), np.flatnonzero(side == 1)) if side[0] < 2 else (np.arange(n),) * 2
            if not len(left) or not len(right):
                continue
            count = agreeing(signed[left], signed[right]).astype(np.int16)
            a, b = size[left][:, None], size[right][None]
            ok = (count >= matches) & (100 * np.minimum(a, b) >= percent * np.maximum(a, b))
            ok &= part[left][:, None] != part[right][None]
            if not ok.any():
                continue
            odd = np.frombuffer(b"".join(group.column("parities").to_pylist()), "<u8").reshape(n, -1)
            ok &= (100 + percent) * differing(odd[left], odd[right]) <= (100 - percent) * (a + b)
            if every:
                i, j = np.nonzero(ok & (node[left][:, None] > node[right][None]) if side[0] == 2 else ok)
            else:
                score = np.where(ok, count, -1)
                i, own = np.flatnonzero(ok.any(1)), np.flatnonzero(ok.any(0))
                j = np.concatenate([first_match(ok[i], node[right]), score[i].argmax(1), own, own])
                i = np.concatenate([i, i, first_match(ok[:, own].T, node[left]), score[:, own].argmax(0)])
            a, b = node[left[i]], node[right[j]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], names=["high", "low"]
            )

    return run


def confirm(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (high, low) whose full sets are alike enough.

    Both texts of a pair travel to one place; no task holds more than two.
    """

    def run(batches):
        for group in grouped(batches, "high", "low"):
            first, second = shingle_sets(group.column("text").to_pylist())
            both = len(np.intersect1d(first, second, assume_unique=True))
            if both and 100 * both >= percent * (len(first) + len(second) - both):
                ends = group.column("doc_id").to_pylist()
                yield pa.RecordBatch.from_arrays([pa.array([max(ends)]), pa.array([min(ends)])], names=["high", "low"])

    texts = (
        docs.join(pairs.select("high", "low", F.explode(F.array("high", "low")).alias("doc_id")), "doc_id")
        .select("high", "low", "doc_id", "text")
        .repartition("high", "low")
        # Rows may repeat an id; each pair needs its text once.
        .groupBy("high", "low", "doc_id")
        .agg(F.min("text").alias("text"))
        .sortWithinPartitions("high", "low", "doc_id")
    )
    return stored(map_batches(texts, run, "high long, low long"), "confirmed")


def link_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Near-duplicate groups of ``docs`` (doc_id, text), one row for each row.

    Two documents are linked if their sets share ``percent`` of their union.
    Returns doc_id, n_shingles, component_id (the smallest id reachable by
    links) and kept, true for that document alone. A text of fewer than five
    words is one shingle; one without words has none and links with nothing. So
    do null ids, whose component_id is null and which are kept. Rows that
    repeat an id count as one document. Other columns are ignored.
    """
    signed = signatures(docs)
    classes = stored(
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy("f1", "f2")
        .agg(
            F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"),
            F.first("posted").alias("posted"), F.first("signature").alias("signature"),
            F.first("parities").alias("parities"),
        ),
        "shingle-sets",
    )
    posted = stored(postings(classes, percent).join(classes.select("node", "n_shingles", "signature", "parities"), "node"), "posted")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    links, roots = None, None
    for every in (False, False, True):
        rows = posted.withColumn("part", F.col("node"))
        if roots is not None:
            rows = posted.join(roots, "node", "left").withColumn("part", F.coalesce("root", "node")).drop("root")
        pairs = stored(map_batches(deal(rows, every), candidate_pairs(every, percent), "high long, low long").distinct(), "pairs")
        if roots is not None and pairs.isEmpty():
            break
        found = confirm(texts, pairs, percent)
        if roots is not None and found.isEmpty():
            continue
        links = found if links is None else links.union(found)
        roots = stored(components(links.selectExpr("high as a", "low as b")), "roots")
    result = stored(
        classes.join(roots, "node", "left").select("f1", "f2", F.coalesce("root", "node").alias("root")), "groups"
    )
    linked = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    return (
        signed.select("doc_id", "n_shingles", F.when(linked, F.col("f1")).alias("f1"), "f2")
        .join(result, ["f1", "f2"], "left")
        .select(
            "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"),
            F.coalesce(F.col("doc_id") == F.coalesce("root", "doc_id"), F.lit(True)).alias("kept"),
        )
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return link_documents(read_table(spark, folder, "documents"), percent=85)
