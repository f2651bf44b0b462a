import json


def test_parse_edge_names(spark):
    from pixelmill.operators.buckets import parse_buckets

    df = spark.createDataFrame(
        [("0016_0016_018653673",), ("1536_640",), ("misc_set",), ("12_34_56x",), ("１２_3_4",), ("1_2_3_4",)],
        "bucket string",
    )
    got = {r.bucket: (r.parsed, r.target_height, r.target_width, r.declared) for r in parse_buckets(df).collect()}
    assert got["0016_0016_018653673"] == (True, 16, 16, 18653673)
    for name in ["1536_640", "misc_set", "12_34_56x", "１２_3_4", "1_2_3_4"]:
        assert got[name] == (False, None, None, 1)


def test_drop_rate_extremes(spark, sf_mid):
    from pixelmill.operators.prompts import drop_prompts
    from pixelmill.session import table

    df = table(spark, sf_mid, "image_samples").select("sample_id", "prompt")
    assert drop_prompts(df, 0.0, 1).filter("dropped").count() == 0
    assert drop_prompts(df, 1.0, 1).filter("not dropped").count() == 0


def test_pick_is_uniform_over_positions(spark):
    from pixelmill.operators.prompts import pick_prompt

    df = spark.range(20000).withColumnRenamed("id", "sample_id").selectExpr(
        "sample_id", "array('a', 'a', 'b') AS candidates")
    counts = {r.prompt: r["count"] for r in pick_prompt(df, 3).groupBy("prompt").count().collect()}
    assert abs(counts["a"] / 20000 - 2 / 3) < 0.02
