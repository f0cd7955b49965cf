import pytest
from pyspark.sql import functions as F

from pulsekit.sources.records import read_records_csv, write_records_csv
from pulsekit.sources.tables import RECORDS, read_table


def _same(a, b):
    def norm(r):
        return tuple("NaN" if isinstance(x, float) and x != x else x for x in r)
    return sorted(map(norm, a.collect()), key=repr) == sorted(map(norm, b.collect()), key=repr)


def test_csv_round_trip_is_exact(spark, odd, scratch):
    records = read_table(spark, odd, RECORDS)
    write_records_csv(records, scratch + "/csv", single_file=True)
    back = read_records_csv(spark, scratch + "/csv")
    assert back.columns == records.columns
    assert _same(back, records)


def test_csv_binds_columns_by_header_name(spark, small, scratch):
    records = read_table(spark, small, RECORDS)
    reordered = records.select(*reversed(records.columns))
    write_records_csv(reordered, scratch + "/csv")
    back = read_records_csv(spark, scratch + "/csv")
    assert back.columns == records.columns
    assert _same(back, records)


def test_large_csv_exports_come_in_several_files(spark, small, scratch):
    records = read_table(spark, small, RECORDS).limit(10).coalesce(1)
    write_records_csv(records, scratch + "/csv", file_records=4)
    back = read_records_csv(spark, scratch + "/csv")
    assert len(back.inputFiles()) == 3
    assert _same(back, records)


def test_missing_csv_fails_the_job(spark, scratch):
    with pytest.raises(Exception):
        read_records_csv(spark, scratch + "/nothing-here").count()


def test_sketches_are_within_tolerance(spark, medium):
    from pulsekit.plans import cohort
    records = read_table(spark, medium, RECORDS)
    exact = records.select("patient_id").distinct().count()
    estimate = cohort.approx_distinct_patients(spark, medium).first()[0]
    assert abs(estimate - exact) <= 0.02 * exact
    ages = sorted(r.age for r in records.dropDuplicates(["ecg_id"]).where(
        F.col("age").isNotNull() & ~F.isnan("age")).select("age").collect())
    n = len(ages)
    for row in cohort.approx_age_quantiles(spark, medium).collect():
        lo = ages.index(row.age)
        hi = n - 1 - ages[::-1].index(row.age)
        target = row.q * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_statement_csv_with_its_distributed_header(spark, small, scratch):
    import os
    from pulsekit.sources.statements import CSV_HEADER_NAMES, read_statements_csv
    raw = read_table(spark, small, "ecg_statements")
    header = {v: k for k, v in CSV_HEADER_NAMES.items()}
    header["code"] = ""
    os.makedirs(scratch, exist_ok=True)
    path = scratch + "/scp_statements.csv"

    def cell(v):
        if v is None:
            return ""
        text = str(v)
        return '"' + text.replace('"', '""') + '"' if any(ch in text for ch in ',"\n') else text

    with open(path, "w") as out:
        out.write(",".join(cell(header[c]) for c in raw.columns) + "\n")
        for row in raw.collect():
            out.write(",".join(cell(v) for v in row) + "\n")
    back = read_statements_csv(spark, path)
    assert back.columns == raw.columns
    assert _same(back, raw)


def test_archive_reader_lists_files_recursively(spark, scratch):
    import os
    from pulsekit.sources.archive import read_archive
    for rel, data in {"a/r1.hea": b"r1 0 100 0\n", "a/b/r2.dat": b"\x00\x01", "c.txt": b"x"}.items():
        os.makedirs(os.path.dirname(os.path.join(scratch, rel)), exist_ok=True)
        with open(os.path.join(scratch, rel), "wb") as out:
            out.write(data)
    listing = read_archive(spark, scratch)
    names = sorted(r.path.rsplit("/", 1)[-1] for r in listing.collect())
    assert names == ["c.txt", "r1.hea", "r2.dat"]
    assert [r.length for r in read_archive(spark, scratch, glob="*.dat").collect()] == [2]


def test_archive_stream_reads_arriving_files(spark, scratch):
    import os
    from pulsekit.sources.archive import stream_archive
    root = scratch + "/archive"
    os.makedirs(root + "/a", exist_ok=True)
    with open(root + "/a/r1.hea", "wb") as out:
        out.write(b"r1 0 100 0\n")
    query = (stream_archive(spark, root).writeStream.format("memory").queryName("archive_files")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    rows = spark.table("archive_files").collect()
    assert [r.path.rsplit("/", 1)[-1] for r in rows] == ["r1.hea"] and rows[0].length == 11


def test_code_count_estimates_are_within_tolerance(spark, medium):
    from pulsekit.functions.codes import statement_codes
    from pulsekit.plans import cohort
    records = read_table(spark, medium, RECORDS).dropDuplicates(["ecg_id"])
    n = records.count()
    exact = dict(records.select("ecg_id", F.explode(statement_codes("scp_codes")).alias("code"))
                 .groupBy("code").count().collect())
    estimate = dict(cohort.approx_statement_code_counts(spark, medium).collect())
    for code, count in exact.items():
        if count >= 0.01 * n:
            assert abs(estimate[code] - count) <= 0.02 * count, code
    for code, value in estimate.items():
        assert abs(value - exact.get(code, 0)) <= 0.02 * n, code
