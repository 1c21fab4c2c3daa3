"""From raw documents to packed training sequences, in stages that each cut down the corpus.

Every stage takes (spark, docs, data_dir) and returns a table; all but the last keep the columns
of documents.  run() writes each stage's table to the shared folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import line_dedup, packing, quality_rules, repeated_spans, shingle_join
from recordflow.llm.components import sized, stored
from recordflow.session import new_work_dir

BROADCAST_IDS = 2_000_000  # 16 MB


def _with_text(found: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """The columns of docs with the text that a stage left, without documents left blank."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    columns = [new[c].alias(c) if c in new else F.col(f"carried.{c}").alias(c) for c in docs.columns]
    return found.where(F.col(text).rlike(r"[^\x20\x09-\x0D]")).select(columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that break the quality rules, and documents that the rules reject."""
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    judged = quality_rules.apply_quality_rules(docs, carry=others)
    return _with_text(judged.where("kept"), docs, "clean_text")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that repeat an earlier line, and documents that had no others."""
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    return _with_text(line_dedup.drop_repeated_lines(docs, carry=others), docs, "text")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id, once.

    Rows that share an id are one document.  Rows without an id all stay.
    """
    folder = new_work_dir(spark, "linked")
    linked = shingle_join.link_similar(docs).where("doc_id != component_id").select("doc_id")
    linked = stored(linked, f"{folder}/ids")
    left = docs.join(sized(linked, BROADCAST_IDS), "doc_id", "left_anti").select(docs.columns)
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = stored(repeated, f"{folder}/repeated")
    if repeated.isEmpty():
        return left
    repeated = sized(repeated, BROADCAST_IDS)
    once = left.join(repeated, "doc_id", "left_anti").select(docs.columns)
    return once.unionAll(left.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that the corpus repeats, and drop documents that were nothing else."""
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    return _with_text(repeated_spans.remove_repeated(docs, as_text=True, carry=others), docs, "kept")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents and pack their ids into training sequences."""
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder; returns the packed pieces with their ids."""
    folder = new_work_dir(spark, "pipeline")
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"{folder}/{name.replace(' ', '-')}")
    return docs
