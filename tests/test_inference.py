import numpy as np


def test_spread_rows_only_when_partitions_are_few(spark):
    from pixelmill.session import spread_rows

    cores = spark.sparkContext.defaultParallelism
    one = spark.range(0, 1000, numPartitions=1).withColumnRenamed("id", "sample_id")
    spread = spread_rows(one, "sample_id")
    assert spread.rdd.getNumPartitions() == cores
    assert sorted(r.sample_id for r in spread.collect()) == list(range(1000))
    many = spark.range(0, 1000, numPartitions=cores * 2).withColumnRenamed("id", "sample_id")
    assert spread_rows(many, "sample_id") is many
