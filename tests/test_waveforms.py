import os

import pyarrow as pa

from pulsekit.operators import archive
from pulsekit.operators import images
from pulsekit.operators.images import convert_with_ledger, render_images

from archive_fixture import ROOT, files, frame


def test_discovery_is_exact_and_case_sensitive(spark):
    heads = {r.record: r for r in archive.discover_headers(frame(spark)).collect()}
    assert ROOT + "c/_hidden" in heads and ROOT + "c/UPPER" not in heads
    assert {ROOT + "a/r1", ROOT + "b/r1"} <= set(heads)
    assert heads[ROOT + "a/r1"].title == "ECG: r1"
    assert heads[ROOT + "a/r1"].image_path == ROOT + "a/r1.png"


def test_conversion_statuses_and_rerun_writes_nothing(spark, scratch):
    out_root, ledger = scratch + "/images", scratch + "/ledger"
    report = {r.record: r for r in convert_with_ledger(frame(spark), out_root, ROOT, ledger).collect()}
    assert report[ROOT + "c/done"].status == "skipped"
    assert report[ROOT + "c/empty"].status == "converted"
    assert report[ROOT + "c/short"].status == "failed" and report[ROOT + "c/short"].image_path is None
    assert report[ROOT + "a/r1"].status == "converted"
    written = {os.path.join(d, f): os.path.getmtime(os.path.join(d, f))
               for d, _, fs in os.walk(out_root) for f in fs}
    assert len(written) == sum(r.status == "converted" for r in report.values())
    assert all(p.endswith(".png") for p in written)
    again = {r.record: r.status
             for r in convert_with_ledger(frame(spark), out_root, ROOT, ledger).collect()}
    assert again == {k: v.status for k, v in report.items()}
    after = {os.path.join(d, f): os.path.getmtime(os.path.join(d, f))
             for d, _, fs in os.walk(out_root) for f in fs}
    assert after == written


def test_images_lie_beside_their_headers_by_default(spark, scratch, monkeypatch):
    from pulsekit.plans import waveforms as jobs
    root = f"file:{scratch.removeprefix('file:')}/archive/"
    rows = [(path.replace(ROOT, root), *rest) for path, *rest in files() if "/c/" not in path or "done" in path or "short" in path]
    frame(spark, rows).write.parquet(scratch + "/data/record_files.parquet")
    monkeypatch.setattr(jobs, "ARCHIVE_ROOT", root)
    folder = root.removeprefix("file:")

    def images(below):
        return {os.path.relpath(os.path.join(d, f), below) for d, _, fs in os.walk(below) for f in fs if f.endswith(".png")}
    statuses = {r.record.removeprefix(root): r.status for r in jobs.convert_waveforms_to_images(spark, scratch + "/data").collect()}
    assert statuses == {"a/r1": "converted", "b/r1": "converted", "c/done": "skipped", "c/short": "failed"}
    assert images(folder) == {"a/r1.png", "b/r1.png"}
    other = scratch.removeprefix("file:") + "/elsewhere"
    jobs.convert_waveforms_to_images(spark, scratch + "/data", other).collect()
    assert images(other) == {"a/r1.png", "b/r1.png"}


def test_pending_records_skip_only_nonempty_images(spark):
    pending = {r.record for r in archive.pending_records(frame(spark)).collect()}
    assert ROOT + "c/done" not in pending and ROOT + "c/empty" in pending


def test_drawing_takes_few_records_of_a_large_batch_at_a_time():
    traces = [[{"name": f"L{i}", "y": [i / 50, None, 1.0]}] for i in range(40)]
    kind = pa.list_(pa.struct([("name", pa.string()), ("y", pa.list_(pa.float64()))]))
    batch = pa.RecordBatch.from_arrays([pa.array([str(i) for i in range(40)]), pa.array([f"T{i}" for i in range(40)]), pa.array(traces, kind)],
                                       ["record", "title", "traces"])
    drawn = list(images._render_partition([batch]))
    assert max(b.num_rows for b in drawn) <= images.DRAWN_AT_ONCE
    assert [x for b in drawn for x in b["record"].to_pylist()] == batch["record"].to_pylist()
    assert drawn[-1]["png"][-1].as_py() == images.render_figure("T39", [("L39", [39 / 50, float("nan"), 1.0])])
