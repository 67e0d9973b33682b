"""Run folders live under the session's checkpoint folder, one per run."""

from __future__ import annotations

from jobmarket.session import new_run_dir, shared_root


def test_run_dirs_are_fresh_and_under_the_shared_root(spark):
    root = shared_root(spark)
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b
    assert a.startswith(root + "/jobmarket/job/") and b.startswith(root + "/jobmarket/job/")


def test_session_settings_the_jobs_rely_on(spark):
    conf = spark.conf
    assert conf.get("spark.sql.session.timeZone") == "UTC"
    assert conf.get("spark.sql.adaptive.enabled") == "true"
    assert conf.get("spark.sql.variant.allowDuplicateKeys") == "true"


def test_warehouse_stands_in_for_a_missing_checkpoint_folder():
    class Context:
        def getCheckpointDir(self):
            return None

        def getConf(self):
            return {}

    class Session:
        sparkContext = Context()
        conf = {"spark.sql.warehouse.dir": "file:/shared/warehouse/"}

    assert shared_root(Session()) == "file:/shared/warehouse"
