from threading import Barrier, Event

import pytest

from salesflow.concurrency import run_concurrently
from salesflow.settings import default_settings


def test_actions_run_concurrently_and_inherit_job_group(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def count_rows(num_rows):
        barrier.wait()
        return spark.range(num_rows).count(), sc.getLocalProperty("spark.jobGroup.id")

    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        results = run_concurrently(spark, lambda: count_rows(3), lambda: count_rows(5))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert results == [(3, "nightly"), (5, "nightly")]


def test_exception_propagates_after_other_actions_finish(spark):
    failed, counts = Event(), []

    def fail():
        failed.set()
        raise OSError("storage went away")

    def count_after_failure():
        failed.wait()
        counts.append(spark.range(4).count())

    with pytest.raises(OSError, match="storage"):
        run_concurrently(spark, fail, count_after_failure)
    assert counts == [4]


def test_default_settings_respect_user_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "3", unset_key: "7"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "7")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )
