"""Removal of repeated passages of three lines.

Every three consecutive lines of a document form a window. A window found
before, in the same document or one with a smaller id, is a repeat; lines that
lie in a repeat are removed, so the first occurrence of each passage stays.
Blank lines do not count: windows step over them, and those inside a removed
passage go with it. Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_table, stored

#: ASCII white space, which neither makes a line nor sets two apart at their ends.
BLANKS = "\x20\t\n\x0b\f\r"


def line_windows(text: Column) -> Column:
    """Windows of a text: array of (first, last line from 0; two hashes).

    128 bits keep chance matches out of a corpus of trillions of lines.
    """
    hashed = F.transform(
        F.split(text, "\n"),
        lambda line, i: F.struct(
            i.alias("i"), F.trim(line, F.lit(BLANKS)).alias("line")
        ),
    )
    lines = F.transform(
        F.filter(hashed, lambda x: F.rlike(x["line"], F.lit(r"[^\x20\x09-\x0D]"))),
        lambda x: F.struct(
            x["i"].alias("i"), F.xxhash64(x["line"]).alias("a"), F.xxhash64(F.lit(1), x["line"]).alias("b")
        ),
    )
    return F.transform(
        F.arrays_zip(
            lines.alias("x"),
            F.slice(lines, 2, F.greatest(F.size(lines), F.lit(1))).alias("y"),
            F.slice(lines, 3, F.greatest(F.size(lines), F.lit(1))).alias("z"),
        ),
        lambda w: F.struct(
            w["x"]["i"].alias("first"),
            w["z"]["i"].alias("last"),
            F.xxhash64(w["x"]["a"], w["y"]["a"], w["z"]["a"]).alias("a"),
            F.xxhash64(w["x"]["b"], w["y"]["b"], w["z"]["b"]).alias("b"),
        ),
    )


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Line spans to remove: doc_id, tag (hash of the text), spans.

    ``spans`` is an ordered array of separate (first, last) line numbers.
    """
    windows = (
        docs.select("doc_id", F.xxhash64("text").alias("tag"), F.explode(line_windows(F.col("text"))).alias("w"))
        .select("doc_id", "tag", "w.*")
        .where(F.col("last").isNotNull())
    )
    place = F.struct("doc_id", "tag", "first")
    repeated = stored(
        windows.groupBy("a", "b")
        .agg(F.min(place).alias("origin"), F.max(place).alias("final"))
        .where(F.col("origin") < F.col("final"))
        .select("a", "b", "origin"),
        "line-windows",
    )
    later = windows.join(repeated, ["a", "b"]).where(place > F.col("origin")).select("doc_id", "tag", "first", "last")
    order = Window.partitionBy("doc_id", "tag").orderBy("first")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        later.distinct()
        .withColumn("opens", (reached.isNull() | (F.col("first") > reached + 1)).cast("int"))
        .withColumn("run", F.sum("opens").over(order))
        .groupBy("doc_id", "tag", "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy("doc_id", "tag")
        .agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans"))
    )


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the lines in ``spans`` (ordered and separate)."""
    lines = F.split(text, "\n")
    begin = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["last"] + 1))
    end = F.concat(F.transform(spans, lambda s: s["first"]), F.array(F.size(lines)))
    kept = F.transform(
        F.arrays_zip(begin.alias("begin"), end.alias("end")),
        lambda gap: F.slice(lines, gap["begin"] + 1, gap["end"] - gap["begin"]),
    )
    return F.array_join(F.flatten(kept), "\n")


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``removed_spans``.

    Every row stays, a text that held nothing but repeats becomes empty, and
    the other columns pass through. ``removed_spans`` is null where nothing
    was removed. Null texts, and texts with fewer than three lines, have no
    windows. Rows equal in id and text are one document and share its fate;
    null ids come first in the order.
    """
    spans = repeated_spans(docs.select("doc_id", "text")).select(
        F.col("doc_id").alias("of"), F.col("tag").alias("tagged"), "spans"
    )
    rows = docs.select(F.struct("*").alias("row"))
    return (
        rows.join(
            spans,
            F.col("row.doc_id").eqNullSafe(F.col("of")) & (F.xxhash64("row.text") == F.col("tagged")),
            "left",
        )
        .select(
            F.when(F.col("spans").isNull(), F.col("row"))
            .otherwise(F.col("row").withField("text", without_spans(F.col("row.text"), F.col("spans"))))
            .alias("row"),
            F.col("spans").alias("removed_spans"),
        )
        .select("row.*", "removed_spans")
    )


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that earlier ones hold already."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return dedup_lines(docs).select(
        "doc_id",
        F.coalesce(F.aggregate("removed_spans", F.lit(0), lambda n, s: n + s["last"] - s["first"] + 1), F.lit(0))
        .cast("long")
        .alias("n_removed_lines"),
        "removed_spans",
        "text",
    )
