"""The waveform archive as a file listing.

A listing has the shape of Spark's ``binaryFile`` source: ``path``,
``modification_time``, ``length`` and ``content``.  Each recording has a text
header ``<stem>.hea``, a signal ``<stem>.dat`` and, once converted, an image
``<stem>.png``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER_EXT = ".hea"
SIGNAL_EXT = ".dat"
IMAGE_EXT = ".png"


def is_signal(path: Column) -> Column:
    """Whether a file may hold samples: headers name their signal file freely, so
    any file that is neither a header nor an image may."""
    return ~path.endswith(HEADER_EXT) & ~path.endswith(IMAGE_EXT)


def strip_suffix(c: Column, suffix: str) -> Column:
    """``c`` without its last ``len(suffix)`` characters."""
    return F.substring(c, F.lit(1), F.length(c) - F.lit(len(suffix)))


def file_kind(path: str = "path", length: str = "length") -> Column:
    """'header', 'signal', 'image', 'empty_image' or 'other', by the exact
    (case-sensitive) end of the path."""
    p = F.col(path)
    return (F.when(p.endswith(HEADER_EXT), F.lit("header"))
            .when(p.endswith(SIGNAL_EXT), F.lit("signal"))
            .when(p.endswith(IMAGE_EXT) & (F.col(length) > 0), F.lit("image"))
            .when(p.endswith(IMAGE_EXT), F.lit("empty_image"))
            .otherwise(F.lit("other")))


def inventory(files: DataFrame) -> DataFrame:
    """Files and bytes per kind.  Reads only path and length."""
    return (files.select("path", "length").groupBy(file_kind().alias("kind"))
            .agg(F.count(F.lit(1)).alias("files"),
                 F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("bytes")))


def record_name(record: Column) -> Column:
    """The last '/'-segment of a record stem."""
    return F.substring_index(record, "/", -1)


def discover_headers(files: DataFrame, keep=()) -> DataFrame:
    """One row per header file (path ending exactly in '.hea'): ``record``
    (the path without '.hea'), ``header_path``, ``image_path``, ``name`` and
    the display ``title``, plus the ``keep`` columns.  Stems keep their folders, so equal base names in
    different folders stay apart."""
    headers = files.where(F.col("path").endswith(HEADER_EXT))
    record = strip_suffix(F.col("path"), HEADER_EXT)
    return (headers.select(record.alias("record"), F.col("path").alias("header_path"), *keep)
            .withColumn("image_path", F.concat("record", F.lit(IMAGE_EXT)))
            .withColumn("name", record_name(F.col("record")))
            .withColumn("title", F.concat(F.lit("ECG: "), F.col("name"))))


def finished_records(files: DataFrame) -> DataFrame:
    """Records that already have a non-empty image.  An empty image is an
    interrupted earlier run and does not count."""
    images = files.where(F.col("path").endswith(IMAGE_EXT) & (F.col("length") > 0))
    return images.select(strip_suffix(F.col("path"), IMAGE_EXT).alias("record")).distinct()


def pending_records(files: DataFrame) -> DataFrame:
    """Headers still needing an image: an anti-join of the headers against
    the finished images, keyed by record."""
    headers = discover_headers(files.select("path"))
    return headers.join(finished_records(files.select("path", "length")), "record", "left_anti") \
        .select("record", "header_path")


def header_stem(record: Column, archive_root: str) -> Column:
    """A record's path relative to the archive root."""
    root = archive_root if archive_root.endswith("/") else archive_root + "/"
    return F.when(record.startswith(root), F.substring(record, len(root) + 1, 1 << 30)).otherwise(record)


def waveform_coverage(records: DataFrame, files: DataFrame, archive_root: str,
                      stem_col: str = "filename_lr") -> DataFrame:
    """Recordings with a waveform header ('matched'), without one
    ('record_only'), and header stems with no recording ('file_only').

    Recording stems and header stems are tagged, unioned and aggregated by
    stem: one hash aggregation instead of a sort-merge full outer join of
    two large sides, then a small aggregate by status."""
    stems = (discover_headers(files.select("path"))
             .select(header_stem(F.col("record"), archive_root).alias("stem"),
                     F.lit(0).alias("_rec"), F.lit(1).alias("_file")))
    recs = records.select(F.col(stem_col).alias("stem"), F.lit(1).alias("_rec"),
                          F.lit(0).alias("_file"))
    per_stem = (recs.unionByName(stems).groupBy("stem")
                .agg(F.sum("_rec").alias("recs"), F.max("_file").alias("has_file")))
    status = (F.when((F.col("has_file") == 1) & (F.col("recs") > 0), F.lit("matched"))
              .when(F.col("has_file") == 0, F.lit("record_only"))
              .otherwise(F.lit("file_only")))
    items = F.when(F.col("recs") > 0, F.col("recs")).otherwise(F.lit(1))
    return (per_stem.groupBy(status.alias("status"))
            .agg(F.sum(items).cast("long").alias("items")))
