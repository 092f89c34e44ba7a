from pathlib import Path
from urllib.parse import urlparse

from tiescape.runtime import materialize


def test_materialized_node_ids_are_stored_close_to_their_bit_width(spark):
    nodes = spark.range(200_000, numPartitions=1).selectExpr(
        "pmod(xxhash64(id), 4000000) AS node"
    )
    materialized = materialize(nodes)
    assert materialized.toArrow()["node"].equals(nodes.toArrow()["node"])
    total_bytes = sum(
        Path(urlparse(file).path).stat().st_size for file in materialized.inputFiles()
    )
    assert total_bytes / 200_000 < 3.2
