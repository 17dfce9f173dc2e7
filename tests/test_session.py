"""Session helpers: shared output folders and the settings jobs assume."""

from __future__ import annotations

from reelspark.session import RECOMMENDED_CONF, apply_recommended_conf, output_dir, shared_root


def test_output_folders_are_fresh_and_under_the_shared_root(spark):
    root = shared_root(spark)
    a, b = output_dir(spark, "job"), output_dir(spark, "job")
    assert a != b
    assert a.startswith(root) and b.startswith(root)
    assert spark.sparkContext.getCheckpointDir() is not None


def test_recommended_settings_are_applied(spark):
    before = {k: spark.conf.get(k, None) for k in RECOMMENDED_CONF}
    try:
        apply_recommended_conf(spark)
        assert all(spark.conf.get(k) == v for k, v in RECOMMENDED_CONF.items())
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
