"""The whole pipeline on odd rows, on repeated ones and on none. All texts are made up."""

import random
import tempfile
import zlib
from pydoc_data.topics import topics

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, removed_spans string, kept int"


def write(spark, rows):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    return folder


def row(i, text, source="a"):
    return (i, text, "en", source, len(text or ""), f"own {i}", 7)


def test_odd_rows_pass_through_every_stage(spark):
    good = sorted((t for t in topics.values() if 3_000 < len(t) < 9_000), key=len)[:12]
    rows = [row(i, t, "ab"[i % 2]) for i, t in enumerate(good)]
    rows += [rows[3], rows[3], row(50, good[5]), row(51, None), row(52, ""), row(53, "short"), (None, good[0], None, None, None, None, None)]
    random.Random(1).shuffle(rows)
    folder = write(spark, rows)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.dtypes == [(f.name, f.dataType.simpleString()) for f in spark.createDataFrame([], DOCS).schema], name
        found = docs.collect()
        assert all(r.removed_spans == f"own {r.doc_id}" for r in found if r.doc_id is not None)
        if name == "near-duplicates":
            # line dedup leaves nothing of a whole copy
            ids = [r.doc_id for r in found if r.doc_id is not None and r.text.strip()]
            assert len(ids) == len(set(ids)) and 50 not in ids and {*range(12)} >= set(ids) and len(ids) > 8
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {p.doc_id for p in pieces} == {r.doc_id for r in found}
    assert all(p.ids_crc32 == zlib.crc32(p.ids) and len(p.ids) == 4 * p.length for p in pieces)


def test_no_documents_give_no_pieces(spark):
    assert corpus_pipeline.run(spark, write(spark, [])).count() == 0
