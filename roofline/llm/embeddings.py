"""Near-duplicate vectors by random-hyperplane hashing.

Each table gives a vector one bit per hyperplane: the side it lies on. Vectors
at a small angle agree on all bits of at least one table almost surely, and
only those that do are compared, exactly. Equal vectors are compared once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import block_pairs, grouped, map_batches, read_table, stored
from .components import components

LEAST_COSINE = 0.93
#: Chance to miss a pair that lies right at the threshold.
MISSED = 0.0005
#: Vectors that a bucket holds on average, whatever their number.
BUCKET = 256
BLOCK = 1_024


def hash_plan(rows: int, cosine: float = LEAST_COSINE) -> tuple[int, int]:
    """Bits of a table and number of tables for so many vectors."""
    bits = max(6, min(24, math.ceil(math.log2(max(rows, 1) / BUCKET))))
    alike = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - alike))


def sign_codes(vectors: np.ndarray, bits: int, tables: int, seed: int = 7) -> np.ndarray:
    """A code of ``bits`` bits for each vector (row) and table (column)."""
    planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], tables * bits))
    side = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return side @ (1 << np.arange(bits, dtype=np.int64))


def local_links(ids, first, second) -> np.ndarray:
    """For each row the smallest id it is linked with, over any number of links."""
    root = ids.copy()
    while True:
        least = root.copy()
        np.minimum.at(least, first, root[second])
        np.minimum.at(least, second, root[first])
        if (least == root).all():
            return root
        root = least


def compare_groups(cosine: float):
    """Links inside each group of ``block_pairs``, as a map over Arrow batches.

    A pair that shares several tables counts in the first of them only.
    """

    def run(batches):
        for group in grouped(batches, "meeting"):
            n = len(group)
            if n < 2:
                continue
            ids, copies, table, side = (
                group.column(c).to_numpy() for c in ("node", "copies", "table", "side")
            )
            labels = group.column("label").to_numpy()
            unit = np.frombuffer(b"".join(group.column("unit").to_pylist()), "<f8").reshape(n, -1)
            codes = np.frombuffer(b"".join(group.column("codes").to_pylist()), "<i4").reshape(n, -1)
            left, right = (np.flatnonzero(side == 0), np.flatnonzero(side == 1)) if side[0] < 2 else (np.arange(n),) * 2
            i, j = np.nonzero(unit[left] @ unit[right].T >= cosine)
            i, j = left[i], right[j]
            keep = (labels[i] == labels[j]) & ((i < j) if side[0] == 2 else True)
            i, j = i[keep], j[keep]
            if not len(i):
                continue
            shared = np.concatenate(
                [np.argmax(codes[i[k : k + 65536]] == codes[j[k : k + 65536]], 1) for k in range(0, len(i), 65536)]
            )
            i, j = i[shared == table[0]], j[shared == table[0]]
            links = np.bincount(i, copies[j], n) + np.bincount(j, copies[i], n)
            some = np.flatnonzero(links)
            root = local_links(ids, i, j)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[some]), pa.array(root[some]), pa.array(links[some].astype(np.int64))],
                names=["node", "near", "links"],
            )

    return run


def link_vectors(vectors: DataFrame, cosine: float = LEAST_COSINE) -> DataFrame:
    """Near-duplicate groups of ``vectors`` (vec_id, embedding, label).

    Vectors with equal labels are linked from ``cosine`` on, in double
    precision. Returns a row for each row: vec_id, n_links, component_id (the
    smallest id reachable by links) and kept. Vectors that are null, zero, or
    hold null or non-finite numbers, and those with a null label or id, link
    with nothing, as do vectors of different lengths. Repeated rows count as
    one vector. Other columns are ignored.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = (
        F.col("vec_id").isNotNull() & F.col("label").isNotNull()
        & F.coalesce(finite & F.exists(numbers, lambda x: x != 0), F.lit(False))
    )
    rows = vectors.select("vec_id", "label", "embedding").where(usable)
    key = ["label", F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2")]
    classes = stored(
        rows.groupBy(*key).agg(
            F.min("vec_id").alias("node"), F.countDistinct("vec_id").alias("copies"), F.first("embedding").alias("embedding")
        ),
        "vectors",
    )
    bits, tables = hash_plan(classes.count(), cosine)

    def hashed(batches):
        for batch in batches:
            values = batch.column("embedding")
            sizes = pc.list_value_length(values).to_numpy()
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                v = own.column("embedding").flatten().to_numpy().astype(np.float64).reshape(-1, size)
                v = v / np.abs(v).max(1, keepdims=True)
                v /= np.sqrt((v * v).sum(1, keepdims=True))
                codes = sign_codes(v, bits, tables).astype("<i4")
                yield pa.RecordBatch.from_arrays(
                    [
                        own.column("node"), own.column("copies"), own.column("label"),
                        pa.array([int(size)] * len(v), pa.int32()),
                        pa.array([x.tobytes() for x in v]), pa.array([x.tobytes() for x in codes]),
                        pa.array(codes.tolist(), pa.list_(pa.int32())),
                    ],
                    names=["node", "copies", "label", "size", "unit", "codes", "code"],
                )

    schema = "node long, copies long, label int, size int, unit binary, codes binary, code array<int>"
    coded = stored(map_batches(classes.select("node", "copies", F.col("label").cast("int"), "embedding"), hashed, schema), "codes")
    on = ["label", "size", "table", "value"]
    posted = coded.select("*", F.posexplode("code").alias("table", "value")).drop("code")
    buckets = stored(posted.groupBy(*on).agg(F.count("*").alias("held")).where("held > 1"), "buckets")
    found = stored(
        map_batches(
            block_pairs(posted, buckets, on, "node", BLOCK), compare_groups(cosine), "node long, near long, links long"
        ),
        "links",
    )
    roots = components(found.selectExpr("node as a", "near as b"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    result = stored(
        classes.join(links, "node", "left").join(roots, "node", "left").select(
            "label", "h1", "h2",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "node").alias("root"),
        ),
        "vector-classes",
    )
    return (
        vectors.select("vec_id", F.when(usable, F.col("label")).alias("label"), *key[1:])
        .join(result, ["label", "h1", "h2"], "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("root", "vec_id").alias("component_id"),
            F.coalesce(F.col("vec_id") == F.coalesce("root", "vec_id"), F.lit(True)).alias("kept"),
        )
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return link_vectors(read_table(spark, folder, "embeddings"))
