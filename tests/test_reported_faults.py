"""Cases on hand-made rows that once gave wrong results."""

from pyspark.sql import functions as F

from strandline.common import small
from strandline.sources.counts import parse_count_lines, skipped_count_lines


def test_only_one_carriage_return_is_removed(spark):
    lines = spark.createDataFrame([(0, 1, "g1\t5\r"), (0, 2, "g2\t5\r\r"), (0, 3, "g3\t5\n"), (0, 4, "g4\t7")], "shard long, line_no long, line string")
    assert [(r.feature_id, r["count"]) for r in parse_count_lines(lines).orderBy("line_no").collect()] == [("g1", 5), ("g4", 7)]
    assert skipped_count_lines(lines).count() == 2


def test_size_is_checked_again_when_a_table_grows(spark, tmp_path):
    path = str(tmp_path / "t")
    hinted = lambda: "broadcast" in small(spark.read.parquet(path), 100)._jdf.queryExecution().logical().toString().lower()
    spark.range(10).write.parquet(path)
    assert hinted()
    spark.range(1000).write.mode("overwrite").parquet(path)
    assert not hinted()
