"""What each quality filter removes in every order in which they can be applied.

Five filters have 120 orders of five steps each. A document's failures form a
mask of five bits, and the mask alone decides at which step of each order the
document goes. So every mask maps to one big integer with a field for each of
the 600 steps: 1 where the document is removed, else 0. Adding these integers
counts all steps at once, and every other figure follows from the counts.
Fields are 64 bits wide, more than any table has rows, so none runs over.
"""

from __future__ import annotations

import hashlib
import re
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roofline.session import ship_package

from .common import map_batches, read_table, stored, text_bytes

FILTERS = "ABCDE"
ORDERS = ["".join(p) for p in permutations(FILTERS)]
FIELD = 64
#: Words of a long text are counted in blocks of about this many bytes.
BLOCK = 1 << 20

RESULT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long,"
    " unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def outcomes(mask: int) -> int:
    """The big integer of a mask; bit i of the mask is a failure of filter i."""
    total = 0
    for k, order in enumerate(ORDERS):
        first = next((s for s, f in enumerate(order) if mask >> FILTERS.index(f) & 1), None)
        if first is not None:
            total += 1 << FIELD * (k * len(FILTERS) + first)
    return total


def unpack(total: int) -> np.ndarray:
    """Removed documents by order and step."""
    fields = len(ORDERS) * len(FILTERS)
    return np.frombuffer(total.to_bytes(fields * FIELD // 8, "little"), "<i8").reshape(-1, len(FILTERS))


def word_counts(raw: bytes) -> tuple[int, int]:
    """Words and distinct words; what is held grows with the distinct ones only."""
    count, seen, start = 0, set(), 0
    while start < len(raw):
        gap = re.compile(rb"[\x20\x09-\x0D]").search(raw, start + BLOCK)
        stop = gap.start() if gap else len(raw)
        words = raw[start:stop].split()
        count += len(words)
        seen.update(words)
        start = stop
    return count, len(seen)


def failures(raw: bytes, n_chars: int) -> int:
    """Mask of the filters A to D that a text fails.

    A: under 100 words; B: fewer than 80 distinct words in 100; C: more than 10
    capitals A-Z in 100 characters; D: any of ``#$%&*|``.
    """
    words, distinct = word_counts(raw)
    signs = np.frombuffer(raw, np.uint8)
    capitals = int(((signs >= 65) & (signs <= 90)).sum())
    failed = (words < 100, 100 * distinct < 80 * words, 100 * capitals > 10 * n_chars, any(c in raw for c in b"#$%&*|"))
    return sum(f << i for i, f in enumerate(failed))


def document_failures(docs: DataFrame) -> DataFrame:
    """Columns doc_id, part (the language) and fails (mask), one row per document.

    Filter E fails a text that a smaller doc_id holds too, removed or not. A
    null text is empty, a null language the empty string. A null id is neither
    smaller nor larger than another; rows repeated with their id are no copies
    of each other.
    """

    def run(batches):
        for batch in batches:
            texts, sizes = batch.column("text"), batch.column("n").to_pylist()
            raw = (t.as_py() for t in texts)
            found = [(failures(t, n), hashlib.sha256(t).digest()) for t, n in zip(raw, sizes)]
            fails, digest = zip(*found) if found else ((), ())
            columns = [batch.column("doc_id"), batch.column("part"), pa.array(fails, pa.int32()), pa.array(digest, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "part", "fails", "digest"])

    narrow = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"),
        F.coalesce(F.length("text"), F.lit(0)).alias("n"), text_bytes().alias("text"),
    )
    measured = stored(map_batches(narrow, run, "doc_id long, part string, fails int, digest binary"), "failures")
    # One row per text. Joining on the id as well spreads the copies of a text over tasks.
    first = measured.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return measured.join(first, ["digest", "doc_id"], "left").select(
        "doc_id", "part", (F.col("fails") + F.when(copy, 1 << FILTERS.index("E")).otherwise(0)).alias("fails")
    )


def audit_filters(failed: DataFrame) -> DataFrame:
    """One row for each part, order of the filters and step, zeros included.

    ``failed`` has the columns part, fails, good and toxic (boolean). Counts
    are of the part's documents: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fail its filter, but went earlier), ``unique_fails`` (fail
    its filter alone), ``good_lost`` and ``toxic_lost`` (of the removed), and
    ``shapley``, what its filter removes over all orders. No rows give no parts.
    """
    # At most 32 masks with four labels each are left of a part, however large.
    counts = failed.groupBy("part", "fails", "good", "toxic").count()

    def tally(part: pd.DataFrame) -> pd.DataFrame:
        wide = {m: outcomes(m) for m in set(part["fails"].tolist())}

        def removed(rows) -> np.ndarray:
            return unpack(sum(wide[m] * n for m, n in zip(rows["fails"].tolist(), rows["count"].tolist())))

        gone = removed(part)
        filters = np.array([[FILTERS.index(f) for f in order] for order in ORDERS])
        each = np.arange(len(FILTERS))
        # A filter in first place removes all that fail it, in last place those that fail no other.
        fail = np.array([gone[filters[:, 0] == f, 0][0] for f in each])
        alone = np.array([gone[filters[:, -1] == f, -1][0] for f in each])
        shares = np.array([gone[filters == f].sum() for f in each])
        columns = {
            "kept": part["count"].sum() - gone.cumsum(axis=1), "removed": gone, "redundant": fail[filters] - gone,
            "unique_fails": alone[filters], "good_lost": removed(part[part["good"]]),
            "toxic_lost": removed(part[part["toxic"]]), "shapley": shares[filters],
        }
        names = {
            "part": part["part"].iloc[0], "filter_order": np.repeat(ORDERS, len(FILTERS)),
            "step": np.tile(each + 1, len(ORDERS)),
        }
        return pd.DataFrame(names | {k: v.ravel() for k, v in columns.items()})

    ship_package(failed.sparkSession)
    return counts.groupBy("part").applyInPandas(tally, RESULT)


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents by language, with their labels."""
    marks = read_table(spark, folder, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("bad")
    )
    failed = document_failures(read_table(spark, folder, "documents")).join(marks, "doc_id", "left")
    no = F.lit(False)
    return audit_filters(
        failed.select("part", "fails", F.coalesce("good", no).alias("good"), F.coalesce("bad", no).alias("toxic"))
    )
