"""Check that jobs run without the package installed on executors, even when using broadcasts."""

import os
import subprocess
import sys
from pathlib import Path

import tiescape

# The package is added to the driver's sys.path only, so the Python workers can't import it.
JOB_SCRIPT = """
import sys
from importlib.util import find_spec
sys.path.append(sys.argv[1])
from tiescape.llm import queries
from tiescape.session import build_session

spark = build_session("local[2]", {"spark.sql.shuffle.partitions": "2"})
assert spark.sparkContext.parallelize(["tiescape"], 1).map(find_spec).collect() == [None]
for query in (queries.token_digests, queries.toxicity_scores, queries.repeated_passage_removal):
    assert query(spark, sys.argv[2]).collect()
"""


def test_broadcast_jobs_run_without_package_on_executors(odd_tables, tmp_path):
    command = [
        sys.executable,
        "-c",
        JOB_SCRIPT,
        Path(tiescape.__file__).parents[1],
        odd_tables,
    ]
    subprocess.run(
        command, cwd=tmp_path, env=os.environ | {"PYTHONPATH": ""}, check=True
    )
