"""Run the train, reduce and restyle jobs as a resumable pipeline.

A job is complete only once it is recorded in ``progress.json``, which is replaced atomically after
the job's last write. Before a job starts, its entry and those of all downstream jobs are removed.
After an interruption, the next run therefore repeats exactly the jobs whose outputs may be invalid.
"""

import json
import logging
from collections.abc import Callable
from dataclasses import asdict
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tiescape.plans.options import ReduceOptions, StyleOptions, TrainOptions
from tiescape.plans.reduce import reduce
from tiescape.plans.restyle import restyle
from tiescape.plans.train import train
from tiescape.sources.folders import (
    exists,
    compute_fingerprint,
    read_small_file,
    write_small_file,
)
from tiescape.sources.map_folder import MapFolder

log = logging.getLogger(__name__)


class _Job(NamedTuple):
    name: str
    run: Callable
    options: TrainOptions | ReduceOptions | StyleOptions
    source: str
    results: list[str]


def _run_pending_jobs(folder: MapFolder, jobs: list[_Job]) -> None:
    spark = folder.spark
    path = f"{folder.path}/progress.json"
    completed = json.loads(read_small_file(spark, path)) if exists(spark, path) else []
    for index, job in enumerate(jobs):
        record = {
            "job": job.name,
            "options": asdict(job.options),
            "source": compute_fingerprint(spark, job.source),
        }
        if completed[index : index + 1] == [
            record | {"saved": compute_fingerprint(spark, *job.results)}
        ]:
            log.info("Skipping the finished %s job", job.name)
            continue
        del completed[index:]
        write_small_file(spark, path, json.dumps(completed).encode())
        job.run(folder, job.options)
        completed.append(record | {"saved": compute_fingerprint(spark, *job.results)})
        write_small_file(spark, path, json.dumps(completed).encode())


def build_map(
    edge_list: str,
    folder: MapFolder,
    training: TrainOptions = TrainOptions(),
    reduction: ReduceOptions = ReduceOptions(),
    style: StyleOptions = StyleOptions(),
) -> DataFrame:
    """Build a map from edge-list files and return its labelled points with each node's ``degree``.

    A completed job is skipped unless its options, input files or saved outputs have changed, or an
    upstream job had to run.
    """
    train_outputs = [f"{folder.graph_path}/{part}" for part in ("nodes", "edges")]
    train_outputs += [
        table.path for table in (folder.kept, folder.node_table, folder.vectors)
    ]
    restyle_outputs = [folder.points.path, folder.legend.path]
    jobs = [
        _Job("train", partial(train, edge_list), training, edge_list, train_outputs),
        _Job("reduce", reduce, reduction, folder.vectors.path, [folder.layout.path]),
        _Job("restyle", restyle, style, folder.label_path, restyle_outputs),
    ]
    _run_pending_jobs(folder, jobs)
    return folder.points.read().join(
        folder.node_table.read().select("node", "degree"), "node"
    )
