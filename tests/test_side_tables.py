"""What jobs write beside their results, and libraries without competing records."""
from strandline.plans import record_jobs, reference_jobs, region_jobs


def _one(spark, path):
    return spark.read.parquet(str(path)).first().asDict()


def test_jobs_count_and_keep_what_they_leave_out(spark, sf0001, tmp_path):
    out = str(tmp_path)
    total = spark.read.parquet(f"{sf0001}/alignments.parquet").count()
    kept = record_jobs.filter_pairs(spark, sf0001, keep_split=False, output=out).count()
    counts = _one(spark, tmp_path / "filter_counts")
    assert counts["kept"] == kept and counts["input"] == total and counts["dropped_split"] > 0
    fixed = record_jobs.fix_qualities(spark, sf0001, output=out).count()
    assert spark.read.parquet(f"{out}/quality_rejects").count() == total - fixed
    record_jobs.set_read_group(spark, sf0001, id="lane", sample="s", output=out)
    assert _one(spark, tmp_path / "read_groups")["sample"] == "s"
    lines = spark.read.parquet(f"{sf0001}/targets.parquet").count()
    loaded = reference_jobs.load_targets(spark, sf0001, output=out).count()
    assert sum(_one(spark, tmp_path / "dropped_targets").values()) == lines - loaded
    routed = region_jobs.route_reads(spark, sf0001, output=out).select("name", "flag", "pos").distinct().count()
    counts = _one(spark, tmp_path / "routing_counts")
    assert counts["input"] == total and routed <= total - counts["unmapped"] - counts["unrouted"]
    marked = record_jobs.mark_duplicates(spark, sf0001, output=out)
    assert marked.count() == total and spark.read.parquet(f"{out}/duplicate_metrics").where("pairs > 0").count() > 0
