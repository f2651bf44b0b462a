def test_ranges_follow_the_number_of_rows(spark, monkeypatch):
    from pyspark.sql import functions as F

    from pixelmill.operators import ordering

    monkeypatch.setattr(ordering, "RANGE_ROWS", 50)
    df = spark.range(20_000).select((F.col("id") * 7919 % 20_000 / 3).alias("x")).union(spark.createDataFrame([(None,)], "x double"))
    n = ordering.ranges_for(df)
    assert n == 401
    found = df.withColumn("part", ordering.quantile_range(df, "x", n))
    sizes = found.groupBy("part").agg(F.count("*").alias("n"), F.min("x").alias("low"), F.max("x").alias("high")).orderBy("part").collect()
    assert len(sizes) > 380 and max(r.n for r in sizes) <= 110
    assert all(a.high < b.low for a, b in zip(sizes, sizes[1:]))
    assert [r.pos for r in ordering.running_position(df, [], ordering.quantile_range(df, "x", n), ["x"]).orderBy("x").collect()] == list(range(20_001))
