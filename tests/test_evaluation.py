import os

from conftest import duck, rows_of, same_rows

from pixelmill.jobs import evaluation as ev


def test_clean_captions_worked_case(spark):
    from pyspark.sql import functions as F

    from pixelmill.functions.text import clean_caption

    df = spark.createDataFrame(
        [("\t a\nb \n",), (" x\r\ty　",), ("",), ("NA",), (None,), ("in\rside\tkept",)],
        "c string",
    )
    got = [r[0] for r in df.select(clean_caption(F.col("c"))).collect()]
    assert got == ["ab", "x\r\ty", "", "NA", None, "in\rside\tkept"]


def test_clean_matches_python_strip(spark):
    from pyspark.sql import functions as F

    from pixelmill.functions.text import clean_caption

    ws = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    texts = [w + "a" + w + "b" + w for w in ws]
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    got = [r[0] for r in df.select(clean_caption(F.col("c"))).collect()]
    assert got == [t.replace("\n", "").strip() for t in texts]


def test_jobs_match_sql(spark, sf_mid):
    cases = [
        (ev.clean_captions, ev.CLEAN_CAPTIONS_SQL),
        (ev.seeded_shuffle, ev.SEEDED_SHUFFLE_SQL),
        (ev.one_caption_per_image, ev.ONE_CAPTION_PER_IMAGE_SQL),
        (ev.take_first_sorted, ev.TAKE_FIRST_SORTED_SQL),
        (ev.build_eval_manifest, ev.BUILD_EVAL_MANIFEST_SQL),
        (ev.write_manifest_tsv, ev.WRITE_MANIFEST_TSV_SQL),
    ]
    for job, sql in cases:
        assert same_rows(job(spark, sf_mid).collect(), duck(sf_mid, sql)), job.__name__


def test_shuffle_is_a_permutation_under_repartitioning(spark, sf_mid):
    from pixelmill.operators.ordering import seeded_shuffle
    from pixelmill.session import table

    ann = table(spark, sf_mid, "caption_annotations").select("id")
    a = {r.id: r.pos for r in seeded_shuffle(ann, "id", 7).collect()}
    b = {r.id: r.pos for r in seeded_shuffle(ann.repartition(17), "id", 7, bits=3).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(len(a)))
    c = {r.id: r.pos for r in seeded_shuffle(ann, "id", 8).collect()}
    assert c != a
