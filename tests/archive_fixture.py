"""A small hand-made waveform archive as a file listing.  All records are
made up for the tests."""

import datetime
import struct

ROOT = "file:/archive/"
WHEN = datetime.datetime(2024, 1, 1)


def header(name, leads, n_samples, fmt="16", gain="1000.0(0)/mV", eol="\n", comment=False):
    lines = [f"{name} {len(leads)} 100 {n_samples}"]
    for lead, (adc_zero, first) in leads.items():
        lines.append(f"{name}.dat {fmt} {gain} 16 {adc_zero} {first} 0 0 {lead}")
    if comment:
        lines.insert(1, "# made-up header comment")
        lines.append("")
    return (eol.join(lines) + eol).encode()


def signal(samples_by_lead):
    """Interleave per-lead int16 samples by sample."""
    leads = list(samples_by_lead.values())
    out = b""
    for j in range(len(leads[0])):
        for lead in leads:
            out += struct.pack("<h", lead[j])
    return out


# The worked example: lead I decodes to [1.0, 0.0, null], lead II to
# [-1.0, 0.0, 1.0] (gain 500, baseline 100).
EXAMPLE_HEADER = (b"r1 2 100 3\nr1.dat 16 1000.0(0)/mV 16 0 1000 -31768 0 I\n"
                  b"r1.dat 16 500.0(100)/mV 16 0 -400 300 0 II\n")
EXAMPLE_SIGNAL = bytes.fromhex("e803 70fe 0000 6400 0080 5802".replace(" ", ""))


def files():
    twelve = {f"L{i}": (0, 0) for i in range(12)}
    fifteen = {f"L{i}": (0, 0) for i in range(15)}
    eight = {f"L{i}": (0, 0) for i in range(8)}
    ramp = [[(j * (i + 1)) % 500 for j in range(40)] for i in range(15)]
    entries = {
        "a/r1.hea": EXAMPLE_HEADER,
        "a/r1.dat": EXAMPLE_SIGNAL,
        "b/r1.hea": header("r1", {"I": (0, 0), "II": (0, 0)}, 3, eol="\r\n", comment=True),
        "b/r1.dat": EXAMPLE_SIGNAL,
        "c/twelve.hea": header("twelve", twelve, 40),
        "c/twelve.dat": signal({k: ramp[i] for i, k in enumerate(twelve)}),
        "c/fifteen.hea": header("fifteen", fifteen, 40),
        "c/fifteen.dat": signal({k: ramp[i] for i, k in enumerate(fifteen)}),
        "c/eight.hea": header("eight", eight, 40, gain="0/mV"),
        "c/eight.dat": signal({k: ([7] * 40 if i == 0 else ramp[i]) for i, k in enumerate(eight)}),
        "c/short.hea": header("short", twelve, 40),
        "c/short.dat": signal({k: ramp[i] for i, k in enumerate(twelve)})[:100],
        "c/packed.hea": header("packed", twelve, 40, fmt="212"),
        "c/packed.dat": signal({k: ramp[i] for i, k in enumerate(twelve)}),
        "c/lonely.hea": header("lonely", twelve, 40),
        "c/garbled.hea": b"\xff\xfe not a header\n",
        "c/done.hea": header("done", twelve, 40),
        "c/done.dat": signal({k: ramp[i] for i, k in enumerate(twelve)}),
        "c/done.png": b"\x89PNG made-up image",
        "c/empty.hea": header("empty", twelve, 40),
        "c/empty.dat": signal({k: ramp[i] for i, k in enumerate(twelve)}),
        "c/empty.png": b"",
        "c/UPPER.HEA": header("UPPER", twelve, 40),
        "c/_hidden.hea": header("_hidden", twelve, 40),
        "c/_hidden.dat": signal({k: ramp[i] for i, k in enumerate(twelve)}),
        "c/notes.txt": b"made-up note",
    }
    return [(ROOT + path, WHEN, len(data), data) for path, data in entries.items()]


def frame(spark, rows=None):
    return spark.createDataFrame(rows or files(),
                                 "path string, modification_time timestamp, length bigint, content binary")
