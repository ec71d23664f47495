"""Tests for how shingle counting is partitioned."""

from fractions import Fraction

from pyspark.sql import functions as F

from dailybars.llm.shingles import shingle_profiles
from tests.llm.corpus import documents, random_text


def test_texts_are_evenly_partitioned_with_a_single_shuffle(spark, tmp_path, capsys):
    documents(spark, (random_text(seed, 8) for seed in range(8000))).write.parquet(
        str(tmp_path / "docs")
    )
    profiles = shingle_profiles(
        spark.read.parquet(str(tmp_path / "docs")), 5, Fraction(4, 5)
    )
    partition_counts = (
        profiles.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    sizes = [size for _, size in partition_counts.collect()]
    assert len(sizes) == 4 and sum(sizes) == 8000 and max(sizes) < 1.1 * min(sizes)

    partition_counts.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert (
        final_plan.count("FileScan") == 1 and "hashpartitioning(chunk" not in final_plan
    )
