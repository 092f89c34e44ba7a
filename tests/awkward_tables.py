"""Small synthetic test tables covering malformed data, ties and other edge cases."""

import itertools
import random
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
BIG = 2**62
EDGE_CASE_TOKENS = [
    *'007 7 NA NaN null owl Owl #tag a,b a;b back\\ "quoted" o\'ka'.split(),
    "\N{LATIN SMALL LETTER E WITH ACUTE}",
    "e\N{COMBINING ACUTE ACCENT}",
    "zero\N{ZERO WIDTH SPACE}width",
    "\N{FULLWIDTH COMMERCIAL AT}wide",
    "\N{HERB}",
    "x" * 2000,
]
NODE_NAMES = [
    *EDGE_CASE_TOKENS,
    "",
    " padded ",
    "two\nlines",
    "cr\r\nlf",
    "\t",
    *(f"n{i}" for i in range(36)),
]
SEPARATORS = [
    " ",
    "\t",
    "  ",
    "\x1f",
    "\x85",
    "\N{NO-BREAK SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
]


def _generate_repeated_pairs(names, rng):
    """Generate two equal-sized cliques with pendant edges, self-loops and sub-threshold edges."""
    pair_counts = [(pair, 10) for pair in itertools.combinations(names[:6], 2)]
    pair_counts += [(pair, 31) for pair in itertools.combinations(names[6:12], 2)]
    pair_counts += [((names[0], names[12]), 12), ((names[6], names[13]), 55)]
    pair_counts += [((names[14], names[14]), 20), ((names[0], names[6]), 9)]
    pair_counts += [(pair, 11) for pair in itertools.combinations(names[15:18], 2)]
    pair_counts += [((names[1], names[18]), 1)]
    pairs = [rng.sample(pair, 2) for pair, count in pair_counts for _ in range(count)]
    return rng.sample(pairs, len(pairs))


def _generate_edge_lines(rng):
    lines = [
        rng.choice(["{}", " {}", "{} 3", "{}\r"]).format(
            rng.choice(SEPARATORS).join(pair)
        )
        for pair in _generate_repeated_pairs(EDGE_CASE_TOKENS, rng)
    ]
    file_names = [f"day{i // 200}.txt" for i in range(len(lines))]
    malformed = [
        None,
        "",
        " \t",
        "alone",
        "alone",
        "no\N{ZERO WIDTH SPACE}break",
        "a,b",
    ]
    return {
        "line_id": [BIG + 3 * i for i in range(len(lines) + len(malformed))],
        "file_name": file_names + ["broken.txt"] * len(malformed),
        "line": lines + malformed,
    }


def _generate_interactions(rng):
    names = [*NODE_NAMES[15:24], "new", "New", *NODE_NAMES[:8]]
    pairs = [
        *_generate_repeated_pairs(names, rng),
        (None, "owl"),
        ("owl", None),
        (None, None),
    ]
    month_end = datetime(2024, 1, 31, 23, 59, 59, tzinfo=UTC)
    rows = []
    for i, (src, dst) in enumerate(pairs):
        happened_at = month_end + timedelta(seconds=rng.choice([-90_000, 0, 1, 1]))
        received_at = happened_at + timedelta(hours=rng.choice([-2, 0, 0, 300]))
        row = BIG - i, src, dst, None if i % 40 == 0 else happened_at, received_at
        rows += [row] * rng.choice([1, 1, 3])
    names = "interaction_id", "src", "dst", "happened_at", "received_at"
    return dict(zip(names, zip(*rng.sample(rows, len(rows)))))


def _generate_graph(rng, ids):
    edges = {(rng.choice(ids[:45]), rng.choice(ids[:45])) for _ in range(150)}
    edges |= {(ids[0], neighbour) for neighbour in ids[1:30]}
    edges |= {
        (ids[50], ids[51]),
        (ids[51], ids[50]),
        (ids[52], ids[52]),
        (ids[53], BIG + 5),
    }
    src, dst = zip(*sorted(edges))
    communities = [None if i % 11 == 0 else BIG - i % 23 for i in range(len(ids))]
    nodes = {"node": ids, "name": NODE_NAMES, "community": communities}
    return nodes, {
        "src": src,
        "dst": dst,
        "weight": [rng.choice([0, 4, 10, 25]) for _ in src],
    }


def _generate_vectors(count, dimensions):
    rows = np.random.default_rng(dimensions).normal(size=(count, dimensions)).tolist()
    rows[1:8] = [rows[0]] * 7
    rows[9] = rows[8]
    rows[10:18] = [
        None,
        [],
        rows[12][:-1],
        [0.0] * dimensions,
        [0.1] * dimensions,
        *([invalid_value, *rows[15][1:]] for invalid_value in (NAN, -INF, None)),
    ]
    return pa.array(rows, pa.list_(pa.float32()))


def _generate_low_cardinality_vectors(count):
    """Generate vectors with constant and identical dimensions, plus duplicate and negated rows."""
    rows = np.random.default_rng(1).integers(0, 3, (count, 20)) * (np.arange(20) % 4)
    rows[:30], rows[30:33], rows[33:40] = rows[50], 0, -rows[60:67]
    rows[:, 1] = rows[:, 2]
    invalid_rows = [None, [1.0], [NAN] * 20]
    return pa.array(
        [*rows[:-3].astype(float).tolist(), *invalid_rows], pa.list_(pa.float32())
    )


def write_edge_case_tables(data_dir):
    rng = random.Random(5)
    ids = [-BIG, *range(-3, 3 * len(NODE_NAMES) - 9, 3), BIG]
    graph_nodes, graph_edges = _generate_graph(rng, ids)
    xs = [rng.gauss(0, 4) for _ in ids]
    xs[20:27] = [None, NAN, INF, 2.0, 2.0, 2.0, 900.0]
    labels = [
        (0, "first"),
        (1, "NA"),
        (None, "stray"),
        (0, 'second; "quoted"'),
        (2, " padded "),
        (2, None),
        (3, "NA"),
        (4, ""),
        (99, "gone"),
        (1, "NA"),
    ]
    walk_nodes = [None, *ids[:6], ids[50], ids[51], ids[52], ids[58], BIG + 5]
    walkers = [
        (n, *state)
        for n, state in enumerate([*itertools.product(walk_nodes, walk_nodes)] * 2)
    ]
    tables = {
        "edge_lines": _generate_edge_lines(rng),
        "interactions": _generate_interactions(rng),
        "graph_nodes": graph_nodes,
        "graph_edges": graph_edges,
        "map_nodes": {
            "node": ids[2:],
            "name": NODE_NAMES[:-2],
            "community": [i % 6 for i in range(58)],
            "degree": [rng.choice([0, 1, 2, 9]) for _ in range(58)],
            "colour": [f"#00{i % 4}0ff" for i in range(58)],
        },
        "node_vectors": {"node": ids[:-1], "vector": _generate_vectors(59, 20)},
        "map_layout": {
            "node": ids,
            "x": xs,
            "y": [1.0 if x == 2 else rng.random() for x in xs],
        },
        "kept_communities": {
            "community": [5, 4, 3, 2, 1, 0],
            "size_rank": pa.array(range(6), pa.int32()),
        },
        "community_labels": {
            "line_no": list(range(2, 12)),
            "community": [community for community, _ in labels],
            "community_label": [label for _, label in labels],
        },
        "walk_states": dict(zip(("walker_id", "prev_node", "cur_node"), zip(*walkers))),
        "coarse_vectors": {
            "vec_id": range(300),
            "vector": _generate_low_cardinality_vectors(300),
        },
        "embeddings": {
            "vec_id": ids[:40],
            "embedding": _generate_vectors(40, 64),
            "label": pa.array([None, 1] * 20, pa.int32()),
        },
        "events": {
            "user_id": [*[1, 2, BIG, None] * 60, 7],
            "event_type": [*["view", "u1", None] * 80, "view"],
        },
        "documents": {
            "doc_id": list(range(14)),
            "text": [None, "", "12 34", "one", *["The ÅR, the\nsea 7 år-sea"] * 10],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
