"""Reading text files with line numbers, including gzip, a quality line that
starts with '@' and a missing final newline. The reads are made up."""

import gzip

import pytest

from strandline.sources.fastq import ingest_fastq, read_fastq_text, scan_fastq_files
from strandline.sources.text_lines import read_numbered_lines


def test_fastq_files_to_reads(spark, tmp_path):
    (tmp_path / "a.fq").write_text("@r1/1\nACGT\n+\n@III\n@r1/2\nTTTT\n+\nIIII")
    with gzip.open(tmp_path / "b.fq.gz", "wt") as fh:
        fh.write("@s 1:N:0:A\nGGGG\n+\nIIII\n")
    lines = read_numbered_lines(spark, str(tmp_path / "*.fq*"))
    assert lines.count() == 12
    got = sorted((r.file.split("/")[-1], r.ordinal, r.name, r.mate, r.qual) for r in ingest_fastq(read_fastq_text(lines)).collect())
    assert got == [("a.fq", 0, "r1", 1, "@III"), ("a.fq", 1, "r1", 2, "IIII"), ("b.fq.gz", 0, "s", 0, "IIII")]


def test_line_numbers_in_split_files(spark, tmp_path):
    """Files of one name stay apart, and splits don't change the numbers."""
    expected = []
    for folder, n in (("a", 3000), ("b", 10), ("c", 0)):
        (tmp_path / folder).mkdir()
        lines = [f"{folder} {i} {'x' * (i % 37)}" for i in range(n)]
        (tmp_path / folder / "reads.fq").write_text("".join(x + "\r\n" for x in lines))
        expected += [(folder, i + 1, x) for i, x in enumerate(lines)]
    sizes = {"spark.sql.files.maxPartitionBytes": "7000", "spark.sql.files.openCostInBytes": "10", "spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    before = {k: spark.conf.get(k) for k in sizes}
    try:
        for k, v in sizes.items():
            spark.conf.set(k, v)
        got = read_numbered_lines(spark, f"{tmp_path}/*/reads.fq").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted((r.file.split("/")[-2], r.line_no, r.line) for r in got) == expected


SPLITS = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "10", "spark.sql.execution.arrow.maxRecordsPerBatch": "7"}


@pytest.fixture
def small_splits(spark):
    before = {k: spark.conf.get(k) for k in SPLITS}
    for k, v in SPLITS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_lines_stay_when_cores_join_between_scans(spark, tmp_path):
    """Spark cuts files by its number of cores, which may change at any time."""
    (tmp_path / "a.txt").write_text("".join(f"line {i}\r\r\n" for i in range(20000)))
    name = "spark.sql.leafNodeDefaultParallelism"
    try:
        spark.conf.set(name, "3")
        lines = read_numbered_lines(spark, str(tmp_path))
        spark.conf.set(name, "17")
        spark.conf.set("spark.sql.files.openCostInBytes", "10")
        got = sorted((r.line_no, r.line) for r in lines.collect())
    finally:
        spark.conf.unset(name)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got == [(i + 1, f"line {i}\r") for i in range(20000)]


def test_fastq_records_across_splits(spark, tmp_path, small_splits):
    """Reads of all lengths, some longer than several splits, some with quality
    lines that look like headers; one file ends inside a record."""
    expected = []
    for name, n, end in (("a", 400, "\n"), ("b", 3, ""), ("c", 57, "\n@last\nAC")):
        records = [(f"@{name}{i}", "ACGT" * (i % 30 if i % 50 else 500), "+", "@+II"[: i % 5] * (i % 30)) for i in range(n)]
        (tmp_path / f"{name}.fq").write_text("\n".join("\n".join(r) for r in records) + end)
        expected += [(f"{name}.fq", i, *r) for i, r in enumerate(records)]
    expected.append(("c.fq", 57, "@last", "AC", "", ""))
    found = scan_fastq_files(spark, str(tmp_path))
    assert "Exchange hash" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.file.split("/")[-1], *r[1:]) for r in found.collect()) == sorted(expected)
