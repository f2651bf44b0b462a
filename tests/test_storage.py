"""Where jobs read and write: shared folders, default file systems and bucket folders."""

from types import SimpleNamespace

import pytest

from pixelmill.session import checkpoint_root, qualified_path
from pixelmill.sinks.objects import remove_staging


def test_a_cluster_without_a_shared_folder_is_refused():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default), sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)


def test_paths_without_a_scheme_lie_on_the_default_file_system(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    assert qualified_path(spark, "file:/data/x") == qualified_path(spark, "/data/x") == "/data/x"
    before = conf.get("fs.defaultFS")
    conf.set("fs.defaultFS", "hdfs://127.0.0.1:9")  # nothing listens there; naming a path does not connect
    try:
        assert qualified_path(spark, "/data/x") == "hdfs://127.0.0.1:9/data/x"
        assert qualified_path(spark, "file:/data/x") == "file:/data/x"
    finally:
        conf.set("fs.defaultFS", before)


def test_only_an_empty_staging_folder_is_removed(spark, tmp_path):
    staging = tmp_path / "_staging"
    staging.mkdir()
    (staging / "left").write_text("x")
    remove_staging(str(tmp_path))
    assert (staging / "left").exists()
    (staging / "left").unlink()
    remove_staging(str(tmp_path))
    assert not staging.exists()


def test_wide_rows_leave_the_writer_before_they_fill_memory(spark, tmp_path):
    import pyarrow.parquet as pq
    from pyspark.sql import functions as F

    from pixelmill.session import bounded_arrow_batches

    bounded_arrow_batches(spark)
    rows = spark.range(0, 60, 1, 1).select("id", F.randstr(F.lit(1_000_000), F.lit(7)).alias("pixels"))
    rows.write.parquet(str(tmp_path / "rows"))
    found = pq.read_metadata(next((tmp_path / "rows").glob("*.parquet")))
    assert found.num_rows == 60
    assert max(found.row_group(i).total_byte_size for i in range(found.num_row_groups)) < 24 << 20
