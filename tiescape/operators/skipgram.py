"""Skip-gram with negative sampling (Mikolov et al., 2013), with the model stored as a table.

MLlib's Word2Vec holds the whole vocabulary and model in every process. Here the walks are split
into blocks of bounded size. In each epoch, every block receives only the vectors of its own nodes,
the blocks train in parallel, and each node's results are averaged in its *home* shard. The number
of nodes is therefore limited by the cluster, not by one machine, and a hub costs one row per block.
These rows are shuffled as packed records (see ``parcels``).

With many blocks, walks are partitioned by graph locality (see ``walk_blocks``), which more than
halves those rows. With ``MIN_BLOCKS`` or fewer, nearly every node occurs in every block anyway, so
walks are hash-partitioned.

Frequent nodes are subsampled by weighting. Nodes on opposite sides of a hub are largely unrelated,
so each pair is also weighted by the keep probabilities of the nodes between its endpoints.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, size, sqrt, xxhash64

from tiescape.functions.draws import bucket_array, hash_array, get_seed_states
from tiescape.operators.batches import (
    rebatch_by_rows,
    repartition_by_block,
    flatten_lists,
    in_blocks,
    find_run_starts,
    to_list_array,
)
from tiescape.operators.downsampling import THRESHOLD, survival_chances
from tiescape.operators.graph import Graph
from tiescape.operators.parcels import PACKED_SCHEMA, unpack_records, pack_records
from tiescape.operators.stitching import stitched_walks
from tiescape.operators.transitions import validate_bias_params
from tiescape.operators.walk_blocks import by_first_node, by_locality
from tiescape.operators.walks import random_walks
from tiescape.runtime import Scratch, materialize, temporary_tables

DIMENSIONS = 20
TOKENS_PER_BLOCK = 2_000_000
# The block count affects the result, so it depends on the corpus size, not the cluster size.
MIN_BLOCKS = 8
MIN_TOKENS_PER_BLOCK = 20_000
# Negative samples are drawn by node frequency to this power and shared by all pairs in a walk.
NOISE_EXPONENT = 0.75
NOISE_SAMPLES_PER_WALK = 16
NEGATIVES_PER_PAIR = 5
INIT_RANGE = 0.1
INITIAL_LEARNING_RATE = 2.0
# Locality-based blocks only sync between epochs, so this exponent delays their learning rate decay.
REGIONAL_RATE_DECAY = 0.5
# These bound the step size while vectors are still tiny and when a prediction is near 0 or 1.
DAMPING = 0.25
MIN_CURVATURE = 0.02
WALKS_PER_STEP = 128
MIN_STEPS = 8
ROWS_PER_SHARD = 200_000
# One record per (node, block), with its negative sampling weight (odds) and merge weight (say).
_USAGE_DTYPE = np.dtype(
    [("node", "i8"), ("block", "i4"), ("odds", "f8"), ("say", "f8")]
)


def _pair_weights(keep_probs: np.ndarray, window: int) -> np.ndarray:
    """Return the weights of each walk position's context pairs, followed by its negative samples.

    Closer positions weigh more, as with a randomly sized window. Each weight is scaled by the
    ``keep_probs`` of all tokens from one position to the other. A walk's negative samples are
    shared by all its pairs and weighted to represent ``NEGATIVES_PER_PAIR`` per pair.
    """
    positions = np.arange(keep_probs.shape[1])
    offsets = positions - positions[:, None]
    proximity = np.where(
        offsets > 0, np.maximum(window + 1 - offsets, 0) / window, 0
    ).astype(np.float32)
    cum_log_probs = np.log(keep_probs).cumsum(axis=1)
    span_log_probs = (
        cum_log_probs[:, None, :] - (cum_log_probs - np.log(keep_probs))[:, :, None]
    )
    context = proximity * np.exp(np.minimum(span_log_probs, 0))
    context = context + context.swapaxes(1, 2)
    noise = context.sum(axis=2, keepdims=True) * (
        NEGATIVES_PER_PAIR / NOISE_SAMPLES_PER_WALK
    )
    return np.concatenate(
        [context, np.repeat(noise, NOISE_SAMPLES_PER_WALK, axis=2)], axis=2
    )


def _descend(
    table, rows, error, curvature, partners, rate: float, slots: np.ndarray
) -> None:
    """Apply a gradient step to ``rows`` of ``table``, divided by a bound on their curvature.

    A hub that occurs a thousand times in one step therefore moves no further than a rare node.
    ``slots`` is a buffer with one entry per table row, used to map duplicate ``rows`` to one index.
    """
    squared_norms = np.einsum("wpd,wpd->wp", partners, partners)[..., None]
    slots[rows] = np.arange(rows.size).reshape(rows.shape)
    row_slots = slots[rows]
    curvature_bound = np.bincount(
        row_slots.ravel(), (curvature @ (squared_norms + DAMPING)).ravel()
    )
    step = error @ partners
    step *= (rate / curvature_bound[row_slots]).astype(np.float32)[..., None]
    if (
        table.shape[1] % 2 == 0
    ):  # View as complex numbers to add two values per operation.
        table, step = (
            arr.view(np.promote_types(arr.dtype, np.complex64)) for arr in (table, step)
        )
    flat_indices = (rows * table.shape[1])[..., None] + np.arange(table.shape[1])
    np.add.at(table.reshape(-1), flat_indices.ravel(), step.ravel())


def _train_epoch(
    walks, negatives, vectors, contexts, keep_probs, window: int, rate: float
) -> None:
    """Train one pass over equal-length ``walks``, given as row indices of both embedding tables."""
    is_context = np.repeat(np.float32([1, 0]), [walks.shape[1], negatives.shape[1]])
    n_steps = max(min(MIN_STEPS, len(walks)), len(walks) // WALKS_PER_STEP)
    descend = partial(_descend, rate=rate, slots=np.empty(len(vectors), np.int64))
    for targets in np.array_split(np.hstack([walks, negatives]), n_steps):
        centres = targets[:, : walks.shape[1]]
        weights = _pair_weights(keep_probs[centres], window)
        centre_vecs = vectors.take(centres, axis=0)
        target_vecs = contexts.take(targets, axis=0)
        probs = 0.5 + 0.5 * np.tanh(0.5 * (centre_vecs @ target_vecs.swapaxes(1, 2)))
        error = (is_context - probs) * weights
        curvature = (probs * (1 - probs) + MIN_CURVATURE) * weights
        descend(vectors, centres, error, curvature, target_vecs)
        descend(
            contexts,
            targets,
            error.swapaxes(1, 2),
            curvature.swapaxes(1, 2),
            centre_vecs,
        )


def _with_embedding_fields(layout: list, dimensions: int) -> np.dtype:
    """Return a structured dtype that extends ``layout`` with a node vector and a context vector."""
    return np.dtype([*layout, ("values", "f4", (2, dimensions))])


def _init_model_shards(dimensions: int, batches) -> Iterator[pa.RecordBatch]:
    for vocabulary in rebatch_by_rows(batches, ROWS_PER_SHARD):
        model = np.zeros(
            len(vocabulary), _with_embedding_fields(_USAGE_DTYPE.descr, dimensions)
        )
        for name in _USAGE_DTYPE.names:
            model[name] = vocabulary[name].to_numpy()
        yield from pack_records(model, model["block"]).to_batches()


def _train_block(
    block,
    walks: pa.Table,
    parcels: pa.Table,
    window,
    thinned,
    starts,
    homes,
    rate,
    seed,
    is_first,
) -> pa.Table:
    model = unpack_records(
        parcels, _with_embedding_fields(_USAGE_DTYPE.descr, len(starts))
    )
    model = model.take(np.argsort(model["node"]))
    nodes = model["node"].copy()
    noise_weights = model["odds"].copy()
    if (
        is_first
    ):  # Derive small random vectors from the node id so that they match in all blocks.
        values = [hash_array(state, nodes) * (INIT_RANGE / 2**64) for state in starts]
        model["values"] = np.float32(values).T[:, None]
    vectors, contexts = (model["values"][:, side].copy() for side in (0, 1))
    tokens, lengths = flatten_lists(walks.sort_by("turn")["walk"])
    tokens = np.searchsorted(nodes, tokens)
    walk_offsets = np.cumsum(lengths) - lengths
    keep_probs = np.float32([thinned.get(node, 1) for node in nodes.tolist()])
    rng = np.random.default_rng([*seed, block])
    for length in np.unique(lengths[lengths > 1]):
        offsets = rng.permutation(walk_offsets[lengths == length])
        negatives = rng.choice(
            len(noise_weights),
            (len(offsets), NOISE_SAMPLES_PER_WALK),
            p=noise_weights / noise_weights.sum(),
        )
        rows = tokens[offsets[:, None] + np.arange(length)]
        _train_epoch(rows, negatives, vectors, contexts, keep_probs, window, rate)
    model["values"][:, 0], model["values"][:, 1] = vectors, contexts
    return pack_records(model, bucket_array(homes, nodes))


def _add_noise_and_merge_weights(
    vocabulary: DataFrame, use_locality: bool, scratch: Scratch
) -> DataFrame:
    """Add the negative sampling weight (``odds``) and merge weight (``say``) per block and node.

    With its local counts, a locality-based block would sample mostly its own region and dominate
    the average, so regions would be neither separated nor aligned. With ``use_locality``, a node's
    corpus-wide sampling weight is therefore split among the blocks that contain it, and its merge
    weight is the square root of the count.
    """
    count = col("count").cast("double")
    if not use_locality:
        return vocabulary.withColumns({"odds": count**NOISE_EXPONENT, "say": count})
    noise_weight = (F.sum(count) ** NOISE_EXPONENT / F.count("*")).alias("odds")
    weighted = vocabulary.join(
        scratch.save(vocabulary.groupBy("node").agg(noise_weight)), "node"
    )
    return scratch.save(weighted).withColumn("say", sqrt(count))


def _compute_subsampling_probs(vocabulary: DataFrame, tokens: int) -> dict[int, float]:
    """Return the keep probabilities of frequent nodes.

    The threshold is raised for small graphs so that an average node does not count as frequent.
    """
    counts = vocabulary.groupBy("node").agg(F.sum("count").alias("count"))
    capped_node_count = counts.limit(round(1 / THRESHOLD)).count()
    return survival_chances(counts, tokens, 1 / max(capped_node_count, 1))


def _average_embeddings(dimensions: int, parcels: pa.Table) -> pa.Table:
    """Return one row with each node's weighted mean vectors across blocks and its usage records."""
    trained = unpack_records(
        parcels, _with_embedding_fields(_USAGE_DTYPE.descr, dimensions)
    )
    trained = trained.take(np.lexsort((trained["block"], trained["node"])))
    starts = find_run_starts(trained["node"])
    weights = trained["say"][:, None, None]
    model = np.zeros(len(starts), _with_embedding_fields([("node", "i8")], dimensions))
    weighted_sum, total_weight = (
        np.add.reduceat(arr, starts) for arr in (trained["values"] * weights, weights)
    )
    model["node"], model["values"] = (
        trained["node"][starts],
        weighted_sum / total_weight,
    )
    columns = {
        "model": model,
        "uses": trained[list(_USAGE_DTYPE.names)].astype(_USAGE_DTYPE),
    }
    return pa.table(
        {
            name: pack_records(records, 0).to_struct_array()
            for name, records in columns.items()
        }
    )


def _unpack_rows(batches, **dtypes: np.dtype) -> Iterator[list[np.ndarray]]:
    for row in (batch.slice(row, 1) for batch in batches for row in range(len(batch))):
        yield [
            unpack_records(pa.Table.from_struct_array(row[name]), dtype)
            for name, dtype in dtypes.items()
        ]


def _distribute_embeddings(dimensions: int, batches) -> Iterator[pa.RecordBatch]:
    model_dtype = _with_embedding_fields([("node", "i8")], dimensions)
    for model, usage in _unpack_rows(batches, model=model_dtype, uses=_USAGE_DTYPE):
        replicas = np.zeros(
            len(usage), _with_embedding_fields(_USAGE_DTYPE.descr, dimensions)
        )
        replicas[list(_USAGE_DTYPE.names)] = usage
        replicas["values"] = model["values"][
            np.searchsorted(model["node"], usage["node"])
        ]
        yield from pack_records(replicas, replicas["block"]).to_batches()


def _sum_embeddings(dimensions: int, batches) -> Iterator[pa.RecordBatch]:
    """Sum node and context vectors so that similarity reflects adjacency as well as context."""
    for (model,) in _unpack_rows(
        batches, model=_with_embedding_fields([("node", "i8")], dimensions)
    ):
        vectors = to_list_array(model["values"].sum(axis=1))
        yield pa.record_batch({"node": model["node"].copy(), "vector": vectors})


def train_skipgram(
    walks: DataFrame,
    dimensions: int = DIMENSIONS,
    window: int = 10,
    epochs: int = 5,
    seed: int = 0,
    block_tokens: int = TOKENS_PER_BLOCK,
) -> DataFrame:
    """Train embeddings and return (node, vector) for every node that occurs in a ``walk``."""
    if min(dimensions, window, epochs) < 1:
        raise ValueError("Dimensions, window and epochs must be at least 1.")
    spark = walks.sparkSession
    with Scratch(spark) as scratch, ExitStack() as cleanup:
        corpus = walks.select("walk").filter(size("walk") > 0)
        corpus, stats = scratch.measure(corpus, tokens=F.sum(size("walk")))
        n_tokens = stats["tokens"] or 0
        min_blocks = min(MIN_BLOCKS, n_tokens // MIN_TOKENS_PER_BLOCK)
        n_blocks = max(2, min_blocks, math.ceil(n_tokens / block_tokens))
        if use_locality := n_blocks > MIN_BLOCKS:
            with temporary_tables(spark):
                corpus = scratch.save(by_locality(corpus, stats["rows"], n_blocks))
        else:
            corpus = by_first_node(corpus, n_blocks)
        corpus = corpus.withColumn("turn", xxhash64("walk"))
        # Shuffle the walks once; a lost executor's partitions are recomputed from the saved table.
        corpus = repartition_by_block(corpus, n_blocks).persist(StorageLevel.DISK_ONLY)
        cleanup.callback(corpus.unpersist)
        vocabulary = scratch.save(
            corpus.select("block", explode("walk").alias("node"))
            .groupBy("block", "node")
            .count()
        )
        vocabulary = _add_noise_and_merge_weights(vocabulary, use_locality, scratch)
        n_shards = max(n_blocks, math.ceil(vocabulary.count() / ROWS_PER_SHARD))
        init_seeds = get_seed_states(
            spark, *[f"{seed}/{dim}" for dim in range(dimensions)]
        )
        keep_probs = _compute_subsampling_probs(vocabulary, n_tokens)
        fit = partial(
            _train_block,
            window=window,
            thinned=keep_probs,
            starts=init_seeds,
            homes=n_shards,
        )
        replicas = vocabulary.mapInArrow(
            partial(_init_model_shards, dimensions), PACKED_SCHEMA
        )
        schema = f"model struct<{PACKED_SCHEMA}>, uses struct<{PACKED_SCHEMA}>"
        for epoch in range(epochs):
            rate = INITIAL_LEARNING_RATE * (1 - epoch / epochs) ** (
                REGIONAL_RATE_DECAY if use_locality else 1
            )
            train = partial(fit, rate=rate, seed=(seed, epoch), is_first=epoch == 0)
            trained = in_blocks(
                corpus, repartition_by_block(replicas, n_blocks), train, PACKED_SCHEMA
            )
            by_shard = repartition_by_block(trained, n_shards).groupBy("block")
            model = by_shard.applyInArrow(
                lambda shard: _average_embeddings(dimensions, shard), schema
            )
            if epoch + 1 < epochs:
                replicas = scratch.save(model).mapInArrow(
                    partial(_distribute_embeddings, dimensions), PACKED_SCHEMA
                )
        sum_vectors, schema = (
            partial(_sum_embeddings, dimensions),
            "node bigint, vector array<float>",
        )
        return materialize(model.select("model").mapInArrow(sum_vectors, schema))


def node2vec(
    graph: Graph,
    length: int = 16,
    per_node: int = 10,
    p: float = 1.0,
    q: float = 1.0,
    window: int = 10,
    seed: int = 0,
    stitch: bool = False,
) -> DataFrame:
    """Return (node, vector) for every node of ``graph``, trained on its random walks.

    Set ``stitch`` to generate long unbiased walks in far fewer Spark jobs.
    """
    validate_bias_params(p, q, stitch)
    generate_walks = stitched_walks if stitch else partial(random_walks, p=p, q=q)
    return train_skipgram(
        generate_walks(graph, length, per_node, seed=seed), window=window, seed=seed
    )
