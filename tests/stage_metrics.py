"""Helpers for measuring Spark shuffle output."""

from pathlib import Path


def get_shuffle_file_sizes(spark):
    """Return the size in bytes of each shuffle file in a local session, keyed by path."""
    manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    sizes = {}
    for local_dir in manager.localDirsString():
        for file in Path(local_dir).glob("*/shuffle_*.data"):
            try:
                sizes[file] = file.stat().st_size
            except FileNotFoundError:
                continue
    return sizes


def measure_shuffle_bytes(spark, action):
    """Run ``action`` and return the number of shuffle bytes it writes."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_write():
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_write()
    action()
    return get_total_shuffle_write() - bytes_before
