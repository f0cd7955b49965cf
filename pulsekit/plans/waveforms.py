"""Waveform archive jobs: discovery, header parsing, decoding, per-lead
tables, coverage, and the image conversion."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.config import dataset_tag, path_exists, work_dir
from pulsekit.operators import archive
from pulsekit.operators.images import convert_with_ledger
from pulsekit.operators.images import render_images as draw
from pulsekit.operators import waveforms as wf
from pulsekit.plans.common import distinct
from pulsekit.sources.tables import FILES, read_table

# Where the archive listed in the file table is mounted; header stems are
# paths relative to it.
ARCHIVE_ROOT = "file:/mnt/ecg-archive/"


def files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FILES)


def archive_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and bytes per file kind."""
    return archive.inventory(files(spark, data_dir))


ARCHIVE_FILE_INVENTORY_SQL = (
    "SELECT CASE WHEN ends_with(path, '.hea') THEN 'header' WHEN ends_with(path, '.dat') THEN 'signal' "
    "WHEN ends_with(path, '.png') AND length > 0 THEN 'image' WHEN ends_with(path, '.png') THEN 'empty_image' "
    "ELSE 'other' END AS kind, count(*) AS files, CAST(sum(length) AS BIGINT) AS bytes "
    "FROM record_files GROUP BY 1")


def discover_record_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every header with its record stem, image path and display title."""
    return archive.discover_headers(files(spark, data_dir).select("path"))


_HEADERS_SQL = ("(SELECT left(path, length(path) - 4) AS record, path AS header_path FROM record_files "
                "WHERE ends_with(path, '.hea'))")
DISCOVER_RECORD_HEADERS_SQL = (
    "SELECT record, header_path, record || '.png' AS image_path, "
    "regexp_extract(record, '[^/]*$') AS name, 'ECG: ' || regexp_extract(record, '[^/]*$') AS title "
    f"FROM {_HEADERS_SQL}")


def pending_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headers without a finished (non-empty) image."""
    return archive.pending_records(files(spark, data_dir))


PENDING_RECORDS_SQL = (
    f"SELECT record, header_path FROM {_HEADERS_SQL} h WHERE NOT EXISTS (SELECT 1 FROM record_files f "
    "WHERE f.path = h.record || '.png' AND f.length > 0)")


def waveform_coverage(spark: SparkSession, data_dir: str, archive_root: str = ARCHIVE_ROOT) -> DataFrame:
    """Recordings with and without waveforms, and headers without recordings."""
    return archive.waveform_coverage(distinct(spark, data_dir, "filename_lr"),
                                     files(spark, data_dir), archive_root)


WAVEFORM_COVERAGE_SQL = (
    "WITH r AS (SELECT filename_lr AS stem FROM (SELECT DISTINCT ON (ecg_id) * FROM ecg_records)), "
    f"s AS (SELECT DISTINCT CASE WHEN starts_with(record, '{ARCHIVE_ROOT}') "
    f"THEN substr(record, {len(ARCHIVE_ROOT) + 1}) ELSE record END AS stem FROM {_HEADERS_SQL}) "
    "SELECT status, count(*) AS items FROM ("
    "SELECT CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.stem = r.stem) THEN 'matched' ELSE 'record_only' END "
    "AS status FROM r UNION ALL SELECT 'file_only' FROM s WHERE NOT EXISTS "
    "(SELECT 1 FROM r WHERE r.stem = s.stem)) GROUP BY status")


def parse_record_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each header's declared lead count, rate, length, lead names, formats."""
    headers = archive.discover_headers(files(spark, data_dir).select("path", "content"),
                                       keep=("content",))
    return wf.parse_headers(headers).select(
        "record", "parse_ok", "n_leads", "fs", "n_samples", "lead_names", "formats")


def listing_fingerprint(listing: DataFrame) -> str:
    """A short fingerprint of a file listing, from hashes of each file's path,
    length and modification time: it changes whenever a file does."""
    row = listing.agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("path", "length", "modification_time")).alias("files"),
        F.sum(F.pmod(F.hash("path", "length", "modification_time"), F.lit(1 << 31)).cast("decimal(38,0)")).alias("sum"),
    ).first()
    text = f"{row['n']}:{row['files']}:{row['sum']}"
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


def _decoded_table(spark: SparkSession, data_dir: str) -> str:
    tag = listing_fingerprint(files(spark, data_dir).select("path", "length", "modification_time"))
    return work_dir(spark, data_dir, "tables", f"waveforms_decoded-{tag}")


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decoded waveform table of the dataset's archive.

    Decoding (the costly Python step) runs once per archive state: the
    table is written under a name derived from the listing's fingerprint and
    read back by every later per-lead job; a changed archive gets a new
    table."""
    path = _decoded_table(spark, data_dir)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        wf.decode_waveforms(files(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def decode_waveforms(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Decode every record (or isolate its error) into the decoded table and
    return it.  Without ``out`` this is the dataset's own table (written once
    per archive state, see :func:`decoded`); a caller-given ``out`` must not
    exist yet."""
    if out is None:
        return decoded(spark, data_dir)
    wf.decode_waveforms(files(spark, data_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def explode_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per lead of every decodable record."""
    return wf.explode_leads(decoded(spark, data_dir))


def layout_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid positions and titles of the drawn leads."""
    return wf.layout_panels(wf.explode_leads(decoded(spark, data_dir)))


def scale_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scaled traces of the drawn leads."""
    return wf.scale_traces(wf.explode_leads(decoded(spark, data_dir)))


def lead_signal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal-quality figures per lead."""
    return wf.lead_summary(wf.explode_leads(decoded(spark, data_dir)))


def render_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 12-panel PNG (bytes and size) per decodable record."""
    return draw(decoded(spark, data_dir))


def convert_waveforms_to_images(spark: SparkSession, data_dir: str,
                                out_root: str | None = None) -> DataFrame:
    """Convert every pending record to an image beside its header and report every
    header's status.

    With ``out_root`` the images lie at the same relative paths below that folder
    instead, for an archive that can't be written.  Each output root has a
    conversion ledger of its own, to which the report is appended."""
    root = out_root or ARCHIVE_ROOT
    ledger = work_dir(spark, data_dir, "tables", "conversion_ledger", dataset_tag(root))
    return convert_with_ledger(files(spark, data_dir), root, ARCHIVE_ROOT, ledger)


def conversion_status_counts(spark: SparkSession, data_dir: str,
                             out_root: str | None = None) -> DataFrame:
    """Headers per conversion status of a conversion run."""
    return (convert_waveforms_to_images(spark, data_dir, out_root)
            .groupBy("status").agg(F.count(F.lit(1)).alias("records")))
