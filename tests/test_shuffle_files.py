import time

from tests.stage_metrics import get_shuffle_file_sizes
from tiescape import runtime


def test_materialize_cleans_up_shuffle_files_after_long_job(spark, monkeypatch):
    monkeypatch.setattr(runtime, "LONG_JOB", 0)
    existing_files = get_shuffle_file_sizes(spark).keys()
    deadline = time.monotonic() + 60
    materialized = runtime.materialize(spark.range(1000).repartition(4))
    while (
        get_shuffle_file_sizes(spark).keys() - existing_files
        and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    assert not get_shuffle_file_sizes(spark).keys() - existing_files
    assert materialized.count() == 1000
