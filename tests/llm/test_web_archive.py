"""Web archives: exact round trips.  All pages are made up for these tests."""

import gzip
import hashlib
import io
import random

import pytest

from pulsekit.llm import web_archive
from pulsekit.llm.web_archive import archive_pages, normalise_archives, read_archives, read_index, split_archive, write_record


def test_pages_come_back(spark, scratch, monkeypatch):
    monkeypatch.setattr(web_archive, "RANGE_BYTES", 2000)
    draw = random.Random(4)
    texts = ["".join(draw.choices("abc <>é\r\nWARC/1.1 中", k=draw.randint(0, 400))) for _ in range(60)]
    html = texts + texts[:25] + [texts[3]] * 40 + [None, "", "", "x" * 3_000_000, "é" * 50, "é" * 50, "é" * 49, "é" * 49]
    order = list(range(len(html)))
    draw.shuffle(order)
    rows = [(i, f"https://a.example/{i} x\r\ny" if i % 9 else None, html[i], "clash") for i in order]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, digest string").repartition(3)
    want = {}
    for i, text in enumerate(html):
        payload = (text or "").encode()
        first = next(j for j, other in enumerate(html) if (other or "").encode() == payload)
        again = len(payload) >= 100 and first != i
        want[i] = (len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", first if again else None)
    for small in (True, False):     # both ways to join the repeated payloads
        if not small:
            monkeypatch.setattr(web_archive, "broadcast_if_small", lambda df, n: None)
        got = archive_pages(pages, f"{scratch}/{small}").collect()
        assert len(got) == len(html) and {r["page_id"]: tuple(r)[1:] for r in got} == want


def test_odd_rows(spark, scratch):
    schema = "page_id bigint, url string, html string"
    assert archive_pages(spark.createDataFrame([], schema), scratch + "/none").count() == 0
    rows = [(None, None, "y" * 200), (5, None, "y" * 200), (5, None, "y" * 200), (4, None, None)]
    got = archive_pages(spark.createDataFrame(rows, schema), scratch + "/odd").collect()
    assert sorted((str(r["page_id"]), r["record_type"], r["refers_to"]) for r in got) == [
        ("4", "response", None), ("5", "response", None), ("5", "response", None), ("None", "revisit", 5)]


def archive(*payloads):
    out = io.BytesIO()
    for i, payload in enumerate(payloads):
        write_record(out, {"WARC-Type": "response", "WARC-Record-ID": f"<urn:page:{i}>"}, {"Content-Length": len(payload)}, payload)
    return out.getvalue()


@pytest.mark.parametrize("pack", [gzip.compress, bytes, lambda raw: gzip.compress(raw[:50]) + gzip.compress(raw[50:])])
def test_every_record_is_a_member(pack):
    payloads = [b"one", b"", b"WARC/1.1\r\n\r\n" * 3, b"x" * 2_500_000]
    out = io.BytesIO()
    entries = list(split_archive(io.BytesIO(pack(archive(*payloads))), out))
    members = [gzip.decompress(out.getvalue()[e["offset"]:e["offset"] + e["length"]]) for e in entries]
    assert b"".join(members) == archive(*payloads) and [e["record_id"] for e in entries] == [f"urn:page:{i}" for i in range(4)]


def test_damaged_archives_keep_their_whole_records(spark, scratch):
    from pathlib import Path
    folder = Path(scratch.removeprefix("file:"))
    folder.mkdir(parents=True)
    noise = random.Random(1).randbytes(5000)
    whole = gzip.compress(archive(b"one", noise, b"three"))
    cases = {"whole": whole, "cut": whole[:-3000], "other": b"not an archive", "empty": b"", "plain": archive(b"one", noise)[:-100]}
    for name, data in cases.items():
        (folder / f"{name}.warc.gz").write_bytes(data)
    paths = spark.createDataFrame([(f"{folder}/{name}.warc.gz",) for name in [*cases, "absent"]], "path string")
    normalise_archives(paths, f"{scratch}/new").write.parquet(f"{scratch}/report")
    report = {r["path"].split("/")[-1].split(".")[0]: r for r in spark.read.parquet(f"{scratch}/report").collect()}
    assert {name: (r["records"], r["error"] is None) for name, r in report.items()} == {
        "whole": (3, True), "cut": (1, False), "other": (0, False), "empty": (0, True), "plain": (1, False), "absent": (0, False)}
    back = read_archives(read_index(spark, report["whole"]["index"])).collect()
    assert [bytes(r["payload"]) for r in back] == [b"one", noise, b"three"]
