"""Where jobs write: the session's settings decide, and inputs never share folders."""

from __future__ import annotations

from txnscore.workspace import (
    LAYOUT,
    MODEL_STORE_CONF,
    WORK_DIR_CONF,
    child_names,
    is_directory,
    job_dir,
    model_store,
    path_exists,
    source_tag,
    work_root,
)


def test_work_root_comes_from_the_session(spark):
    root = spark.conf.get(WORK_DIR_CONF)
    assert work_root(spark) == f"{root.rstrip('/')}/txnscore/{LAYOUT}"


def test_inputs_get_their_own_folders(spark):
    assert source_tag("/data/in") == source_tag("/data/in/")
    assert source_tag("/data/in") != source_tag("/data/other")
    a, b = job_dir(spark, "labels", "/data/in"), job_dir(spark, "labels", "/data/other")
    assert a != b and a.startswith(work_root(spark))


def test_model_store_setting_wins(spark):
    default = model_store(spark, "/data/in")
    assert default.startswith(work_root(spark))
    spark.conf.set(MODEL_STORE_CONF, "/shared/models/")
    try:
        assert model_store(spark, "/data/in") == "/shared/models"
    finally:
        spark.conf.unset(MODEL_STORE_CONF)


def test_file_system_helpers(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/t")
    assert path_exists(spark, f"{scratch}/t") and is_directory(spark, f"{scratch}/t")
    assert not path_exists(spark, f"{scratch}/missing") and not is_directory(spark, f"{scratch}/missing")
    assert "_SUCCESS" in child_names(spark, f"{scratch}/t")
    assert child_names(spark, f"{scratch}/missing") == []
