"""The shared folder comes from the session; run folders are fresh below it."""

from __future__ import annotations

from tierline.session import RECOMMENDED_CONF, new_run_folder, shared_folder


def test_run_folders_are_fresh_and_under_the_shared_folder(spark):
    root = shared_folder(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured.rstrip("/")
    a, b = new_run_folder(spark, "job"), new_run_folder(spark, "job")
    assert a != b and a.startswith(root + "/runs/job-") and b.startswith(root + "/runs/job-")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_recommended_settings_keep_the_web_page_off_and_adaptive_execution_on():
    assert RECOMMENDED_CONF["spark.ui.enabled"] == "false"
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
