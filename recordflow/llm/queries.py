"""Every operator of this package applied to its whole table in a folder of inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import (
    centroid_clusters,
    chunked_bpe,
    filter_audit,
    license_scan,
    line_dedup,
    one_bit_search,
    packing,
    piecewise_hash,
    quality_rules,
    repeated_spans,
    shingle_join,
    token_files,
    warc,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = quality_rules.apply_quality_rules(read_table(spark, data_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "n_words_left",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices found in every document."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in the packed sequences."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    encoded = chunked_bpe.encode_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        "ids",
    )
    return chunked_bpe.decode_documents(encoded).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every document's ids as files and reads each document's place and checksum back."""
    folder = token_files.new_token_folder(spark)
    token_files.write_token_files(read_table(spark, data_dir, "documents"), folder)
    return token_files.read_token_files(spark, folder)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, with their likeness."""
    return piecewise_hash.compare_with_edits(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every page to archives, makes their records addressable and reads each one back."""
    folder = warc.new_archive_folder(spark)
    whole = warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(warc.normalise_archives(whole, folder), folder).drop("url")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return shingle_join.link_similar(read_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document the corpus repeats, and a digest of what remains."""
    found = repeated_spans.remove_repeated(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["size"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of every document repeat an earlier line, and a digest of what remains."""
    found = line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector, with what its cluster and all clusters add up to."""
    assigned, clusters = centroid_clusters.cluster_vectors(read_table(spark, data_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    clusters = clusters.select("cluster", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def audited_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each step of every order of five document filters removes, per language."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def neighbouring_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return one_bit_search.nearest_vectors(read_table(spark, data_dir, "embeddings"))
