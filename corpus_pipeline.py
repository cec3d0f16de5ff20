"""From raw documents to training sequences.

Each stage takes the documents that the stage before kept. All but the last
return the columns of the documents; the last returns packed pieces. A null text
counts as empty and goes with the quality rules, as very short texts do. An empty
table stays empty in every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roofline.llm.common import stored
from roofline.llm.linededup import dedup_lines
from roofline.llm.mixing import mixed_documents
from roofline.llm.neardup import link_documents
from roofline.llm.packing import pack
from roofline.llm.quality import keep_good
from roofline.llm.tokens import tokenizer_text


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds already.

    Every document stays, with the length of its new text. What is left may be
    empty; the mix leaves such documents out.
    """
    aside = "removed_spans of the documents"  # a column that the operator names alike
    cut = dedup_lines(docs.withColumnRenamed("removed_spans", aside))
    if "n_chars" in docs.columns:
        cut = cut.withColumn(
            "n_chars",
            F.when(F.col("removed_spans").isNull(), F.col("n_chars"))
            .otherwise(F.length("text"))
            .cast(docs.schema["n_chars"].dataType),
        )
    return cut.drop("removed_spans").withColumnRenamed(aside, "removed_spans").select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles.

    Of rows that repeat both id and text, one stays. Rows without an id all stay.
    """
    links = link_documents(docs, percent=80).where("doc_id IS NOT NULL").groupBy("doc_id")
    marked = stored(
        links.agg(F.every("kept").alias("kept"), F.count("*").alias("n")).where("NOT kept OR n > 1"), "dropped"
    )
    once = docs.join(marked, "doc_id", "left_anti").select(*docs.columns)
    again = docs.join(marked.where("kept"), "doc_id", "left_semi").select(*docs.columns)
    return once.union(again.dropDuplicates(["doc_id", "text"]))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source up to its target, repeating documents where needed."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mix into training sequences."""
    return pack(docs, tokenizer_text("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicates", near_dedup),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``.

    The result of each stage is written to the shared checkpoint folder.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
