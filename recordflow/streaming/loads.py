"""Streaming loads of arriving record files, exactly once across stops and restarts.

Each stream reads a folder of arriving Parquet files of raw records (the same
rows the batch jobs read), oldest file first, and keeps its progress in a
checkpoint folder.  The loads are written by foreachBatch in an idempotent way:
micro-batch N writes only the folder ``load_batch=N`` of its table, replacing
whatever an interrupted earlier attempt of the same micro-batch left there.  A
restart replays at most the last uncommitted micro-batch with the same files,
so no record is lost and none is stored twice.

Running counts are stateful aggregations whose state lives in the checkpoint;
their complete result is rewritten on every trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from recordflow.operators import conform as C
from recordflow.operators import tables as T
from recordflow.plans import buildings as B
from recordflow.plans import reviews as R
from recordflow.plans import songs as S
from recordflow.schemas import BUILDING_FIELDS, BUILDING_KEY, BUILDING_SCHEMA, REVIEW_SCHEMA, SONG_FIELDS, SONG_SCHEMA
from recordflow.sources.pack_stream import arriving_packs

# The folder level of a table written by a stream: one folder per micro-batch.
BATCH_COLUMN = "load_batch"


def arriving_files(
    spark: SparkSession, source_dir: str, schema: StructType, files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the raw records in the Parquet files arriving in source_dir, oldest first.

    Files may land in subfolders of source_dir.  Without files_per_trigger a
    trigger takes every file that arrived since the last one, so records that
    arrived together are loaded together.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def _with_batch(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField(BATCH_COLUMN, LongType(), True)])


def read_stream_table(spark: SparkSession, path: str, schema: StructType, before: int | None = None) -> DataFrame:
    """The rows a stream stored at path (every micro-batch, or those before a batch id)."""
    if not T.table_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(_with_batch(schema)).parquet(path)
    if before is not None:
        df = df.where(F.col(BATCH_COLUMN) < F.lit(before))
    return df.select(*[f.name for f in schema.fields])


def _write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def _start(stream_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream_writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_buildings_load(
    spark: SparkSession, source_dir: str, raw_schema: StructType, table_path: str, rejects_path: str,
    checkpoint: str, available_now: bool = True, files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Load arriving building records into the keyed table, first record per id winning.

    Each micro-batch keeps per new id its first record by (received_at, batch, pos); NULL ids go
    to rejects_path.  The ids seen so far are kept in the stream's state, so a micro-batch costs what its
    own records cost, however many rows are stored.  A record's place in the state begins with the time of
    the micro-batch that brought it: later records never replace it, and an id is new if that time
    is the present one.  Spark logs this time with the batch, so a repeated attempt sees the same.
    """
    stream = arriving_files(spark, source_dir, raw_schema, files_per_trigger)
    now = F.current_timestamp()
    records = B.building_records(stream).withColumn("now", now)
    # Records without an id are set aside one by one.
    aside = F.when(F.col(BUILDING_KEY).isNull(), F.struct("batch", "pos")).alias("aside")
    seen = records.groupBy(F.col(BUILDING_KEY).alias("key"), aside).agg(
        F.min(F.struct("now", *B.RECORD_ORDER, *BUILDING_FIELDS)).alias("first"), F.max("now").alias("now")
    )

    def load(batch: DataFrame, batch_id: int) -> None:
        new = batch.where("first.now = now").persist()
        try:
            _write_batch(new.where("key is not null").select(*[f"first.{c}" for c in BUILDING_FIELDS]), table_path, batch_id)
            _write_batch(B.null_id_records(new.where("key is null").select("first.*")), rejects_path, batch_id)
        finally:
            new.unpersist()

    return _start(seen.writeStream.outputMode("update").foreachBatch(load), checkpoint, available_now)


def start_reviews_append(
    spark: SparkSession, source_dir: str, raw_schema: StructType, table_path: str, checkpoint: str,
    available_now: bool = True, files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every arriving review record, repeats kept, exactly once."""

    def append(batch: DataFrame, batch_id: int) -> None:
        _write_batch(R.review_rows(batch), table_path, batch_id)

    stream = arriving_files(spark, source_dir, raw_schema, files_per_trigger)
    return _start(stream.writeStream.foreachBatch(append), checkpoint, available_now)


def start_packs_append(
    spark: SparkSession, source_dir: str, table_path: str, checkpoint: str, available_now: bool = True,
) -> StreamingQuery:
    """Append the records of every pack file that arrives in source_dir, each file once, repeats kept."""

    def append(batch: DataFrame, batch_id: int) -> None:
        _write_batch(R.review_rows(batch), table_path, batch_id)

    stream = arriving_packs(spark, source_dir, f"{checkpoint.rstrip('/')}-files")
    return _start(stream.writeStream.foreachBatch(append), checkpoint, available_now)


def start_text_songs_ingest(
    spark: SparkSession, source_dir: str, raw_schema: StructType, songs_path: str, rejects_path: str,
    checkpoint: str, available_now: bool = True, files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Parse and validate arriving song text files; accepted rows and rejects stored per micro-batch."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        checked = S.checked_text(batch).persist()
        try:
            _write_batch(C.accepted(checked).select(*SONG_FIELDS), songs_path, batch_id)
            _write_batch(C.rejected(checked, "text"), rejects_path, batch_id)
        finally:
            checked.unpersist()

    stream = arriving_files(spark, source_dir, raw_schema, files_per_trigger)
    return _start(stream.writeStream.foreachBatch(ingest), checkpoint, available_now)


def start_pickle_songs_ingest(
    spark: SparkSession, source_dir: str, raw_schema: StructType, songs_path: str, rejects_path: str,
    checkpoint: str, available_now: bool = True, files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Decode and validate arriving song pickle files; unusable files are quarantined whole."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        decoded = S.decoded_pickles(batch).persist()
        try:
            checked = S.checked_pickles(decoded)
            _write_batch(C.accepted(checked).select(*SONG_FIELDS), songs_path, batch_id)
            rejects = C.rejected(checked, "pickle").unionByName(S.file_rejects(decoded))
            _write_batch(rejects, rejects_path, batch_id)
        finally:
            decoded.unpersist()

    stream = arriving_files(spark, source_dir, raw_schema, files_per_trigger)
    return _start(stream.writeStream.foreachBatch(ingest), checkpoint, available_now)


def read_songs(spark: SparkSession, songs_root: str) -> DataFrame:
    """Songs stored by the text and pickle ingest streams under songs_root/text and songs_root/pickle."""
    parts = [read_stream_table(spark, f"{songs_root}/{source}", SONG_SCHEMA) for source in ("text", "pickle")]
    return parts[0].unionByName(parts[1])


def _rewrite_complete(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def start_city_review_counts(
    spark: SparkSession, source_dir: str, raw_schema: StructType, buildings: DataFrame, counts_path: str,
    checkpoint: str, available_now: bool = True, files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running number of joined (building, review) pairs per building city.

    The stream's state counts reviews per name, so a name with many reviews leaves
    each task as one row.  Names are mapped to the cities of the static buildings
    table as the result is written, which replaces counts_path on every trigger.
    """
    reviews = arriving_files(spark, source_dir, raw_schema, files_per_trigger).select("name")
    per_name = reviews.where("name is not null").groupBy("name").agg(F.count(F.lit(1)).alias("reviews"))
    rewrite = _rewrite_complete(counts_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        pairs = batch.join(buildings.select("name", "city"), "name")
        rewrite(pairs.groupBy("city").agg(F.sum("reviews").alias("total_items")), batch_id)

    writer = per_name.writeStream.outputMode("complete").foreachBatch(write)
    return _start(writer, checkpoint, available_now)


def start_orphan_audit(
    spark: SparkSession, source_dir: str, raw_schema: StructType, buildings: DataFrame, audit_path: str,
    checkpoint: str, available_now: bool = True, files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append to audit_path every arriving review whose non-NULL name equals no building name."""
    reviews = R.review_rows(arriving_files(spark, source_dir, raw_schema, files_per_trigger))
    orphans = R.orphan_audit(reviews, buildings)
    writer = orphans.writeStream.format("parquet").option("path", audit_path).outputMode("append")
    return _start(writer, checkpoint, available_now)


def start_song_genre_counts(
    spark: SparkSession, text_dir: str, text_schema: StructType, pickle_dir: str, pickle_schema: StructType,
    counts_path: str, checkpoint: str, available_now: bool = True, files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running number of accepted songs per exact genre string over both arriving sources."""
    texts = arriving_files(spark, text_dir, text_schema, files_per_trigger)
    pickles = arriving_files(spark, pickle_dir, pickle_schema, files_per_trigger)
    accepted = (
        C.accepted(S.checked_text(texts)).select("genre")
        .unionByName(C.accepted(S.checked_pickles(S.decoded_pickles(pickles))).select("genre"))
    )
    counts = accepted.groupBy("genre").agg(F.count(F.lit(1)).alias("count"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(_rewrite_complete(counts_path))
    return _start(writer, checkpoint, available_now)


def read_counts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The last complete result a running count wrote (empty before its first trigger)."""
    if not T.table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
