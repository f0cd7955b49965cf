"""Drawing decoded records as 12-panel PNG images, and writing them out.

The panel layout and the min-max scaling are Spark expressions inside each
record's row (:func:`pulsekit.operators.waveforms.drawn_traces`); only the
rasterising, PNG encoding and file writing run in Python, as Arrow-batched
``mapInArrow`` tasks.  Images are written under a temporary name and then
renamed, so a reader never sees a partial image, and a retried task or a
restarted run keeps the images that are already there.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.operators import png
from pulsekit.operators.archive import IMAGE_EXT, discover_headers, finished_records, record_name
from pulsekit.operators.waveforms import (
    MAX_PANELS, PANEL_COLS, PANEL_ROWS, decode_waveforms, drawn_traces,
)
from pulsekit.config import ensure_checkpoint_dir, path_exists
from pulsekit.runtime import ship_package

# A 15 x 12 inch figure at 100 dots per inch.
WIDTH, HEIGHT = 1500, 1200
# Traces and images of this many records are in a task's memory at a time.
DRAWN_AT_ONCE = 16
RENDERED_SCHEMA = "record string, png binary, width int, height int"
STATUS_SCHEMA = "record string, status string, error string"


def record_title(record: Column) -> Column:
    return F.concat(F.lit("ECG: "), record_name(record))


def render_figure(title: str, traces, width: int = WIDTH, height: int = HEIGHT) -> bytes:
    """One figure: the title on top and up to 12 traces on a 4 x 3 grid,
    each panel titled with its lead name; unused panels stay empty.
    ``traces`` is a list of (name, values) with values in [0, 1] and NaN for
    a missing sample."""
    canvas = png.new_canvas(width, height)
    png.draw_text(canvas, title, (width - png.text_width(title, 3)) // 2, 12, scale=3)
    top, margin, gap, label = 50, 20, 16, 22
    cell_w = (width - 2 * margin - (PANEL_COLS - 1) * gap) // PANEL_COLS
    cell_h = (height - top - margin - (PANEL_ROWS - 1) * gap) // PANEL_ROWS
    names = []
    for i, (name, values) in enumerate(list(traces)[:MAX_PANELS]):
        name = name or ""
        names.append(name)
        row, col = divmod(i, PANEL_COLS)
        x0 = margin + col * (cell_w + gap)
        y0 = top + row * (cell_h + gap)
        png.draw_text(canvas, name, x0 + (cell_w - png.text_width(name)) // 2, y0)
        box_y, box_h = y0 + label, cell_h - label
        png.draw_frame(canvas, x0, box_y, cell_w, box_h)
        png.draw_trace(canvas, np.asarray(values, dtype=np.float64), x0 + 4, box_y + 4,
                       cell_w - 8, box_h - 8)
    return png.encode_png(canvas, {"Title": title, "Leads": ",".join(names)})


def traces_by_row(column: pa.Array) -> list:
    """Turn an Arrow ``list<struct<name, y: list<double>>>`` column into, per
    row, a list of (name, float64 array with NaN for nulls), or None for a
    null row.  Works on offsets and flat buffers, without per-sample Python."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    # Only the part that these rows use is converted.
    offsets = column.offsets.to_numpy()
    structs = column.values.slice(offsets[0], offsets[-1] - offsets[0])
    offsets = offsets - offsets[0]
    names = structs.field("name").to_pylist()
    ys = structs.field("y")
    # Arrow leaves the offsets of an empty column undefined.
    y_offsets = ys.offsets.to_numpy() if len(ys) else np.zeros(1, np.int32)
    y_values = (ys.values.slice(y_offsets[0], y_offsets[-1] - y_offsets[0])
                .to_numpy(zero_copy_only=False).astype(np.float64, copy=False))
    y_offsets = y_offsets - y_offsets[0]
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    out = []
    for r in range(len(column)):
        if not valid[r]:
            out.append(None)
            continue
        row = []
        for j in range(offsets[r], offsets[r + 1]):
            row.append((names[j], y_values[y_offsets[j]:y_offsets[j + 1]]))
        out.append(row)
    return out


def _few_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``DRAWN_AT_ONCE``."""
    for batch in batches:
        for start in range(0, batch.num_rows, DRAWN_AT_ONCE):
            yield batch.slice(start, DRAWN_AT_ONCE)


def _render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _few_records(batches):
        records = batch.column("record").to_pylist()
        titles = batch.column("title").to_pylist()
        traces = traces_by_row(batch.column("traces"))
        yield pa.RecordBatch.from_pydict({
            "record": records,
            "png": [render_figure(t, tr or []) for t, tr in zip(titles, traces)],
            "width": pa.array([WIDTH] * len(records), pa.int32()),
            "height": pa.array([HEIGHT] * len(records), pa.int32()),
        })


def render_images(decoded: DataFrame) -> DataFrame:
    """One PNG per decoded record (records with an error are left out)."""
    ship_package(decoded.sparkSession)
    traces = drawn_traces(decoded).withColumn("title", record_title(F.col("record")))
    return traces.mapInArrow(_render_partition, RENDERED_SCHEMA)


def _file_system(root: str):
    uri = "file:///" + root[len("file:"):].lstrip("/") if root.startswith("file:") else root
    return pafs.FileSystem.from_uri(uri)


def _locate(root: str, relative: str) -> tuple[pafs.FileSystem, str]:
    filesystem, base = _file_system(root)
    return filesystem, f"{base.rstrip('/')}/{relative.lstrip('/')}"


def image_exists(root: str, relative: str) -> bool:
    """Whether ``<root>/<relative>`` is a non-empty file."""
    filesystem, path = _locate(root, relative)
    info = filesystem.get_file_info(path)
    return info.is_file and info.size > 0


def write_image(root: str, relative: str, data: bytes) -> str:
    """Write ``<root>/<relative>`` through a temporary name and a rename."""
    filesystem, path = _locate(root, relative)
    parent = path.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    tmp = f"{path}.tmp-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(tmp) as out:
        out.write(data)
    filesystem.move(tmp, path)
    return path


def _relative(record: str, archive_root: str | None) -> str:
    if archive_root and record.startswith(archive_root):
        return record[len(archive_root):]
    return record.split(":", 1)[-1] if record.startswith("file:") else record


def _convert_partition(out_root: str | None, archive_root: str | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_records(batches):
            records, statuses, errors = [], [], []
            traces = traces_by_row(batch.column("traces"))
            titles = batch.column("title").to_pylist()
            failures = batch.column("error").to_pylist()
            for i, record in enumerate(batch.column("record").to_pylist()):
                records.append(record)
                if failures[i] is not None:
                    statuses.append("failed")
                    errors.append(failures[i])
                    continue
                try:
                    if out_root is None:
                        root, rel = record.rsplit("/", 1)[0], record.rsplit("/", 1)[1] + IMAGE_EXT
                    else:
                        root, rel = out_root, _relative(record, archive_root) + IMAGE_EXT
                    # A run that was stopped may have drawn it without reporting it.
                    if not image_exists(root, rel):
                        write_image(root, rel, render_figure(titles[i], traces[i] or []))
                    statuses.append("converted")
                    errors.append(None)
                except Exception as exc:  # one bad record must not stop the job
                    statuses.append("failed")
                    errors.append(f"image not written: {exc}")
            yield pa.RecordBatch.from_pydict(
                {"record": records, "status": statuses, "error": errors},
                schema=pa.schema([("record", pa.string()), ("status", pa.string()),
                                  ("error", pa.string())]))
    return run


def written_records(spark, out_root: str, archive_root: str) -> DataFrame:
    """Records whose image an earlier run already wrote under ``out_root``
    (a mirror of the archive below ``archive_root``).  Only paths and sizes
    are listed; image bytes are not read."""
    empty = spark.createDataFrame([], "record string")
    if not path_exists(spark, out_root):
        return empty
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(out_root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = fs.makeQualified(hpath).toString().rstrip("/") + "/"
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .option("pathGlobFilter", "*" + IMAGE_EXT).load(out_root).select("path", "length"))
    root = archive_root if archive_root.endswith("/") else archive_root + "/"
    rel = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    return (listing.where((F.col("length") > 0) & F.col("path").startswith(prefix))
            .select(F.concat(F.lit(root), F.substring(rel, F.lit(1), F.length(rel) - F.lit(len(IMAGE_EXT))))
                    .alias("record")))


def convert_to_images(files: DataFrame, out_root: str | None = None,
                      archive_root: str | None = None, only: DataFrame | None = None,
                      already: DataFrame | None = None) -> DataFrame:
    """Account for every header as skipped, failed or converted, writing one
    PNG per converted record.

    Records with a non-empty image are set aside by an anti-join *before*
    decoding, so a rerun decodes and draws only new or unfinished records.
    ``out_root`` mirrors the archive below ``archive_root``; without it each
    image is written beside its header.  With a mirror, records whose image
    an earlier run wrote there count as converted and are not drawn again.
    ``only`` limits the report to some records; ``already`` names records
    converted before, which are reported as converted without drawing.  The
    plan decodes each pending record once: decode, scale and draw form one
    chain of narrow stages.
    """
    spark = files.sparkSession
    ship_package(spark)
    listing = files.select("path", "length")
    headers = discover_headers(listing.select("path"))
    if only is not None:
        headers = headers.join(only.select("record"), "record", "left_semi")
    finished = finished_records(listing)
    skipped = headers.join(finished, "record", "left_semi").select(
        "record", F.lit("skipped").alias("status"), F.lit(None).cast("string").alias("error"))
    pending = headers.join(finished, "record", "left_anti").select("record")
    earlier = already.select("record") if already is not None else None
    if earlier is None and out_root is not None and archive_root is not None:
        earlier = written_records(spark, out_root, archive_root).distinct()
    if earlier is not None:
        redone = pending.join(earlier, "record", "left_semi").select(
            "record", F.lit("converted").alias("status"), F.lit(None).cast("string").alias("error"))
        skipped = skipped.unionByName(redone)
        pending = pending.join(earlier, "record", "left_anti")
    # The pending list (record names only) is used several times: write it
    # once to the shared checkpoint folder instead of recomputing it.
    ensure_checkpoint_dir(spark)
    pending = pending.checkpoint(eager=True)
    decoded = decode_waveforms(files, only=pending)
    first = drawn_traces(decoded, keep_errors=True).withColumn("title", record_title(F.col("record")))
    done = first.mapInArrow(_convert_partition(out_root, archive_root), STATUS_SCHEMA)
    out = skipped.unionByName(done)
    return out.select(
        "record", "status", "error",
        F.when(F.col("status") != "failed", F.concat("record", F.lit(IMAGE_EXT))).alias("image_path"),
        record_title(F.col("record")).alias("title"))


LEDGER_SCHEMA = "record string, status string, error string, image_path string, title string"


def convert_with_ledger(files: DataFrame, out_root: str, archive_root: str,
                        ledger: str) -> DataFrame:
    """Run a conversion and append its report to a ledger table (one folder
    per run); returns this run's report as written.

    Records the ledger reports as converted, and images found under
    ``out_root``, are not drawn again.  The ledger also covers images that a
    file listing hides (names starting with '_' or '.').  Each run's report
    is written once and read back, so the drawing tasks run exactly once."""
    spark = files.sparkSession
    earlier = written_records(spark, out_root, archive_root)
    if path_exists(spark, ledger):
        done = (spark.read.parquet(ledger).where(F.col("status") == "converted").select("record"))
        earlier = earlier.unionByName(done)
    report = convert_to_images(files, out_root, archive_root, already=earlier.distinct())
    run = f"{ledger}/run={uuid.uuid4().hex}"
    report.write.parquet(run)
    return spark.read.parquet(run)
