"""Quality rules from compression ratios.

Repetitive text compresses far better than prose and random text far worse.
The ratio (bytes / zstandard bytes) of prose rises with length, so the limits
depend on length. A document is judged as a whole and in fixed chunks: a long
document that is repetitive in large parts only stands out in its chunks.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import map_batches, read_table, slices, text_bytes

#: (from so many bytes, least ratio, greatest ratio). Below the first length a
#: ratio says little: the format's own bytes weigh too much. The least ratios lie
#: between random words or base64 (at most 1.24, 1.32, 1.38 and 1.40 at 512 bytes, 1, 4
#: and 64 KB) and licences, manuals and notes (at least 1.32, 1.46, 1.74 and 2.26).
#: Below 512 bytes the two overlap. Scripts of several bytes a letter lie lower at
#: 4 KB, mostly above 1.9 but at times at 1.6.
BANDS = (
    (256, 1.1, 2.9),
    (384, 1.22, 2.9),
    (512, 1.31, 2.9),
    (768, 1.36, 2.9),
    (1_024, 1.4, 3.1),
    (2_048, 1.48, 3.1),
    (4_096, 1.58, 3.4),
    (16_384, 1.9, 3.8),
    (65_536, 2.0, 4.2),
)
CHUNK = 4_096
LEVEL = 3

RESULT = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,"
    " n_repeat_words long, n_bytes long, ratio double, bad_chunk_share double,"
    " base_failed boolean, kept boolean"
)


def in_band(size: int, ratio: float, bands=BANDS) -> bool:
    """Whether a text of ``size`` bytes has a ratio usual for its length."""
    k = bisect_right([b[0] for b in bands], size) - 1
    return k < 0 or bands[k][1] <= ratio <= bands[k][2]


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more in the text."""
    n = len(words)
    if n < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, n)
    pairs = ids[:-1] * len(number) + ids[1:]
    if len(number) > 1_000_000:  # the product of three would not fit 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(number) + ids[2:]
    order = np.sort(windows)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    covered = np.zeros(n, bool)
    for k in range(3):
        covered[starts + k] = True
    return int(covered.sum())


def measure(text: bytes, compress, bands=BANDS, chunk: int = CHUNK) -> tuple:
    """The values of ``RESULT`` after doc_id, for one text."""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    repeated = repeated_words(words)
    ratio = len(text) / len(compress(text))
    parts = [text[i : i + chunk] for i in range(0, len(text), chunk)]
    bad = sum(len(p) for p in parts if not in_band(len(p), len(p) / len(compress(p)), bands))
    share = bad / max(1, len(text))
    failed = len(words) < 50 or 100 * repeated > 50 * len(words)
    return (
        len(words),
        len(b"".join(words).decode("utf-8", "replace")),
        len(text) - len(text.translate(None, b"#*$%&|<>")),
        len(lines) - len(set(lines)),
        repeated,
        len(text),
        ratio,
        share,
        failed,
        not failed and in_band(len(text), ratio, bands) and share <= 1 / 3,
    )


def quality_rules(docs: DataFrame, bands=BANDS, chunk: int = CHUNK) -> DataFrame:
    """Measures and verdict, one row for each row of ``docs``.

    A document fails the base rules with fewer than 50 words, or when over half
    of its words lie in repeated three-word windows. The others are kept if the
    ratio of the whole text is in the band of its length and chunks outside
    their band hold at most a third of its bytes. A null text counts as empty
    and fails; a null doc_id stays null; repeated rows each get a row; other
    columns are ignored. Tables without rows give none.
    """

    def run(batches):
        compress = zstandard.ZstdCompressor(level=LEVEL).compress
        for batch in batches:
            for part in slices(batch, "text"):
                rows = [measure(t, compress, bands, chunk) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *map(pa.array, zip(*rows))], names=names
                )

    names = [x.split()[0] for x in RESULT.split(", ")]
    narrow = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    return map_batches(narrow, run, RESULT)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes ``quality_rules``, unchanged.

    The verdict is worked out beside the text in one pass, without a join.
    """

    def run(batches):
        compress = zstandard.ZstdCompressor(level=LEVEL).compress
        for batch in batches:
            texts = batch.column(at).cast(pa.binary())
            keep = [measure(t.as_py() or b"", compress)[-1] for t in texts]
            yield batch.filter(pa.array(keep, pa.bool_()))

    at = docs.columns.index("text")
    return map_batches(docs, run, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules(read_table(spark, folder, "documents"))
