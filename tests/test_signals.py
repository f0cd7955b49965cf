"""Signal checks, heart rates and model quality on small made-up inputs."""

import datetime
import math
import os
import random
import struct

import numpy as np
import pytest

from pulsekit.config import checkpoint_root
from pulsekit.operators import evaluation, statements
from pulsekit.plans import training
from pulsekit.sources.archive import read_folder
from pulsekit.sources.records import read_public_records
from pulsekit.sources.tables import FILE_SCHEMA, RECORD_SCHEMA


def archive(spark, records):
    """A file table of records ``name: (samples by time, first values, checksums)`` at 100 Hz."""
    rows = []
    for name, (samples, first, checksums) in records.items():
        leads = [f"{name}.dat 16 200(0)/mV 16 0 {f} {c} 0 lead{i}" for i, (f, c) in enumerate(zip(first, checksums, strict=True))]
        header = "\n".join([f"{name} {len(leads)} 100 {len(samples)}", *leads]).encode()
        signal = b"".join(struct.pack(f"<{len(s)}h", *s) for s in samples)
        rows += [(f"a/{name}{end}", datetime.datetime(2020, 1, 1), len(data), data)
                 for end, data in ((".hea", header), (".dat", signal))]
    return spark.createDataFrame(rows, FILE_SCHEMA)


def test_ranking_quality_and_thresholds_equal_brute_force(spark):
    draw = random.Random(4)
    rows = [(draw.choice("ab"), draw.randint(0, 100) / 100, draw.randint(0, 1)) for _ in range(300)] + [("c", 0.5, 1)]
    scored = spark.createDataFrame(rows, "side string, risk double, label int")
    quality = {r.side: r.auc for r in evaluation.ranking_quality(scored, "side").collect()}
    for side in "ab":
        ones, zeros = ([r for s, r, y in rows if s == side and y == label] for label in (1, 0))
        pairs = [(a > b) + (a == b) / 2 for a in ones for b in zeros]
        assert quality[side] == pytest.approx(sum(pairs) / len(pairs))
    assert quality["c"] is None
    curve = evaluation.threshold_curve(scored).collect()
    assert sorted(r.threshold_pct for r in curve) == list(range(101))
    for r in curve:
        flagged = [y for _, risk, y in rows if risk >= r.threshold_pct / 100]
        assert (r.tp, r.fp) == (sum(flagged), len(flagged) - sum(flagged))
        assert r.tp + r.fn == r.test_positives and r.tp + r.fp + r.tn + r.fn == len(rows)


def test_findings_of_a_patient_with_very_many_recordings(spark, monkeypatch):
    monkeypatch.setattr(statements, "PATIENT_SLICE", 10)
    rows = [(i, 1, datetime.datetime(2020, 1, 1) + datetime.timedelta(days=i), "{'A': 100.0}" if i < 70 else "{'B': 0.0}")
            for i in range(100)] + [(200, 2, datetime.datetime(2020, 1, 1), "{'B': 0.0}"), (201, 3, datetime.datetime(2020, 1, 1), None)]
    records = spark.createDataFrame(rows, "ecg_id bigint, patient_id bigint, recording_date timestamp, scp_codes string")
    lookup = spark.createDataFrame([("A", "first")], "code string, description string")
    assert [(r.patient_id, r.code, r.ecg_id, r.earlier_records, r.description)
            for r in statements.new_findings(records, lookup).collect()] == [(1, "B", 70, 70, None)]


def test_published_csv_keeps_every_value(spark, scratch):
    names = [f.name for f in RECORD_SCHEMA.fields][::-1]
    values = {"ecg_id": "1", "patient_id": "15709.0", "nurse": "2.5", "recording_date": "1984-11-09 09:17:34", "age": "unknown",
              "report": '" a ""b"",\nc"', "device": '""', "validated_by_human": "True", "height": "NaN"}
    line = ",".join(values.get(n, "") for n in names)
    spark.createDataFrame([(",".join(names) + "\n" + line,)], "value string").coalesce(1).write.text(scratch)
    row = read_public_records(spark, scratch).first()
    assert (row.patient_id, row.nurse, row.report, row.device, row.heart_axis) == (15709, None, ' a "b",\nc', "", None)
    assert row.recording_date == datetime.datetime(1984, 11, 9, 9, 17, 34) and row.validated_by_human and math.isnan(row.height)
    assert row.unreadable == ["age", "nurse"]


def test_folder_listing_misses_no_file(spark, scratch):
    base = scratch.removeprefix("file:")
    files = {"_hidden.hea": b"a", ".dot/x y%20.dat": b"", "deep/er/é.png": b"\x00\x01", "deep/_SUCCESS": b"z"}
    os.makedirs(base)
    assert read_folder(spark, scratch).count() == 0
    for path, content in files.items():
        os.makedirs(os.path.dirname(f"{base}/{path}"), exist_ok=True)
        with open(f"{base}/{path}", "wb") as file:
            file.write(content)
    assert {r.path: bytes(r.content) for r in read_folder(spark, scratch).collect()} == files
    with pytest.raises(FileNotFoundError):
        read_folder(spark, f"{checkpoint_root(spark)}/absent")


def test_ties_between_forests_go_to_the_smaller():
    assert training._choose_forest({(50, 3): 0.8, (20, 10): 0.8, (20, 5): 0.8, (20, 3): 0.7}) == (20, 5)
    assert training._choose_forest({(20, 3): None, (50, 5): None}) == training.DEFAULT_FOREST
