"""Waveform streams: decode or convert records as archive files arrive.

A record needs two files, its header and its signal, which may arrive in
either order and in different micro-batches.  Each micro-batch therefore

1. lands its header, signal and image files in a landing table (one folder
   per batch, replaced on replay) and indexes its headers' signal paths;
2. finds the records the batch touches (a header, signal or image of the
   record arrived), through the narrow header index;
3. reads, from the landing folders that hold them, only the files of those
   records, and recomputes the records;
4. appends their results to an upsert log keyed by record.

Reading the log keeps the latest result per record, so a record first
reported without its signal is superseded once the signal arrives.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsekit.operators.archive import HEADER_EXT, IMAGE_EXT, discover_headers, is_signal, strip_suffix
from pulsekit.config import ensure_checkpoint_dir
from pulsekit.operators.joins import bounded_broadcast, broadcast_if_small
from pulsekit.operators.images import convert_to_images
from pulsekit.operators.waveforms import decode_waveforms, folder_of, parse_headers
from pulsekit.streaming.sinks import latest_per_key, read_batches, write_batch

FILES_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


def _land(batch: DataFrame, work: str, batch_id: int) -> DataFrame:
    """Land a micro-batch's files, index their paths and their headers'
    signal paths, and return the header index of everything landed so far."""
    spark = batch.sparkSession
    relevant = _relevant(batch)
    write_batch(relevant, f"{work}/landing", batch_id)
    write_batch(relevant.select("path", "length"), f"{work}/files", batch_id)
    write_batch(header_index(relevant), f"{work}/headers", batch_id)
    return read_batches(spark, f"{work}/headers", "record string, signal_path string").drop("batch_id")


@contextmanager
def _held(batch: DataFrame):
    """Persist a micro-batch, and whatever else the step registers, for the
    duration of one step: each is read by several jobs of the step."""
    kept = [batch.persist(StorageLevel.MEMORY_AND_DISK)]

    def hold(df: DataFrame) -> DataFrame:
        kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    try:
        yield hold
    finally:
        for df in kept:
            df.unpersist()


def _filter_by(df: DataFrame, keys: DataFrame, col: str) -> DataFrame:
    small = broadcast_if_small(keys)
    return df.join(keys if small is None else small, col, "left_semi")


def needed_files(spark: SparkSession, work: str, touched: DataFrame,
                 index: DataFrame) -> DataFrame:
    """The landed files of the touched records: their headers, signals and
    images.  A narrow path index says which landing folders hold them, and
    only those folders are read, so a micro-batch reads its own records'
    bytes rather than everything landed so far."""
    landing = f"{work}/landing"
    paths = (touched.select(F.concat("record", F.lit(HEADER_EXT)).alias("path"))
             .unionByName(touched.select(F.concat("record", F.lit(IMAGE_EXT)).alias("path")))
             .unionByName(_filter_by(index, touched, "record").select(
                 F.col("signal_path").alias("path")))
             .where(F.col("path").isNotNull()).distinct())
    # The path list is reused by several joins: write it once (it holds
    # names only) to the shared checkpoint folder.
    ensure_checkpoint_dir(spark)
    paths = paths.checkpoint(eager=True)
    located = _filter_by(read_batches(spark, f"{work}/files", "path string, length bigint"),
                         paths, "path")
    # One small integer per landing folder that holds a needed file.
    folders = sorted(r[0] for r in located.select("batch_id").distinct().collect())
    if not folders:
        return spark.createDataFrame([], FILES_SCHEMA)
    landed = (spark.read.option("basePath", landing)
              .parquet(*[f"{landing}/batch_id={b}" for b in folders]).drop("batch_id"))
    return _filter_by(landed, paths, "path")


def header_index(files: DataFrame) -> DataFrame:
    """(record, signal_path) of the headers among ``files``: a narrow table
    that later micro-batches search when a signal arrives, instead of
    parsing every landed header again."""
    headers = parse_headers(discover_headers(files.select("path", "content"), keep=("content",)))
    return headers.select("record", F.concat(folder_of(F.col("header_path")),
                                             F.col("signal_file")).alias("signal_path"))


def touched_records(batch: DataFrame, index: DataFrame) -> DataFrame:
    """Records with a header, signal or image among the batch's files.

    Headers and images name their record directly; a signal names the
    records whose indexed header points at it.  The batch's signal paths are
    bounded by the trigger size and are broadcast after a size check."""
    paths = batch.select("path")
    direct = (paths.where(F.col("path").endswith(HEADER_EXT))
              .select(strip_suffix(F.col("path"), HEADER_EXT).alias("record"))
              .unionByName(paths.where(F.col("path").endswith(IMAGE_EXT))
                           .select(strip_suffix(F.col("path"), IMAGE_EXT).alias("record"))))
    arrived = bounded_broadcast(paths.where(is_signal(F.col("path")))
                                .withColumnRenamed("path", "signal_path"))
    by_signal = index.join(arrived, "signal_path", "left_semi").select("record")
    return direct.unionByName(by_signal).distinct()


def _relevant(files: DataFrame) -> DataFrame:
    """Files as they are landed: without the bytes of images, of which only the
    size matters."""
    p = F.col("path")
    return files.select(
        "path", "modification_time", "length",
        F.when(p.endswith(IMAGE_EXT), F.lit(None).cast("binary")).otherwise(F.col("content"))
        .alias("content"))


def start_ingest(files: DataFrame, work: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Decode records as their files arrive into the upsert log
    ``<work>/decoded``; read the table with :func:`read_decoded`."""
    log = f"{work}/decoded"

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with _held(batch) as held:
            index = _land(batch, work, batch_id)
            touched = held(touched_records(batch, index))
            batch_files = held(needed_files(spark, work, touched, index))
            write_batch(decode_waveforms(batch_files), log, batch_id)

    writer = files.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_decoded(spark: SparkSession, work: str) -> DataFrame:
    """The decoded waveform table: the latest outcome of every record."""
    log = read_batches(spark, f"{work}/decoded",
                       "record string, leads array<struct<name:string,samples:array<double>>>, "
                       "error string")
    return latest_per_key(log, "record").select("record", "leads", "error")


def start_convert(files: DataFrame, work: str, checkpoint: str, out_root: str,
                  archive_root: str, available_now: bool = True) -> StreamingQuery:
    """Convert records to images as their files arrive.

    Per touched record: 'skipped' when the archive holds a non-empty image
    of it; 'converted' without drawing when an earlier batch already drew
    it; otherwise decoded and drawn now ('converted') or 'failed'.  Results
    go to the upsert log ``<work>/status``."""
    log = f"{work}/status"

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with _held(batch) as held:
            index = _land(batch, work, batch_id)
            touched = held(touched_records(batch, index))
            batch_files = held(needed_files(spark, work, touched, index))
            earlier = (read_batches(spark, log, "record string, status string, error string, "
                                    "image_path string, title string")
                       .where((F.col("status") == "converted") & (F.col("batch_id") < batch_id))
                       .select("record"))
            report = convert_to_images(batch_files, out_root, archive_root, already=earlier)
            write_batch(report, log, batch_id)

    writer = files.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_status(spark: SparkSession, work: str) -> DataFrame:
    log = read_batches(spark, f"{work}/status", "record string, status string, error string, "
                       "image_path string, title string")
    return latest_per_key(log, "record").select("record", "status", "image_path", "title")
