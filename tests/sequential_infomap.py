"""Sequential Infomap (map equation) search, used as a baseline for the distributed version."""

import random
from collections import Counter, defaultdict
from math import log2


def plogp(x):
    return x * log2(x) if x > 0 else 0.0


def codelength(edges, community):
    """Return the two-level map equation codelength, in bits per step, for unweighted ``edges``."""
    degree = Counter()
    volume = Counter()
    cut = Counter()
    for a, b in edges:
        for node, neighbour in ((a, b), (b, a)):
            degree[node] += 1
            volume[community[node]] += 1
            cut[community[node]] += community[node] != community[neighbour]
    total_volume = 2 * len(edges)
    return (
        plogp(sum(cut.values()) / total_volume)
        - 2 * sum(plogp(c / total_volume) for c in cut.values())
        - sum(plogp(d / total_volume) for d in degree.values())
        + sum(plogp((cut[m] + volume[m]) / total_volume) for m in volume)
    )


def _module_cost(cut, volume):
    return plogp(cut + volume) - 2 * plogp(cut)


def _move_units(edges, node_to_unit, unit_to_module, rng):
    """Greedily move units (groups of nodes) between modules to reduce the codelength."""
    adjacency = defaultdict(Counter)
    unit_volume = Counter()
    for a, b in edges:
        for unit, neighbour in (
            (node_to_unit[a], node_to_unit[b]),
            (node_to_unit[b], node_to_unit[a]),
        ):
            unit_volume[unit] += 1
            if unit != neighbour:
                adjacency[unit][neighbour] += 1
    module = dict(unit_to_module)
    volume, cut = Counter(), Counter()
    for unit, degree in unit_volume.items():
        volume[module[unit]] += degree
        cut[module[unit]] += sum(
            w for n, w in adjacency[unit].items() if module[n] != module[unit]
        )
    total_cut = sum(cut.values())
    order = sorted(unit_volume)
    for _ in range(10):
        rng.shuffle(order)
        moved = False
        for unit in order:
            weight_by_module = Counter()
            for neighbour, weight in adjacency[unit].items():
                weight_by_module[module[neighbour]] += weight
            source = module[unit]
            out_weight = sum(weight_by_module.values())
            degree = unit_volume[unit]
            source_cut_delta = 2 * weight_by_module[source] - out_weight
            removal_delta = _module_cost(
                cut[source] + source_cut_delta, volume[source] - degree
            )
            removal_delta -= _module_cost(cut[source], volume[source]) + plogp(
                total_cut
            )
            best = (-1e-9, source, 0)
            for target, weight in weight_by_module.items():
                target_cut_delta = out_weight - 2 * weight
                if target != source:
                    delta = removal_delta + plogp(
                        total_cut + source_cut_delta + target_cut_delta
                    )
                    delta += _module_cost(
                        cut[target] + target_cut_delta, volume[target] + degree
                    )
                    delta -= _module_cost(cut[target], volume[target])
                    best = min(best, (delta, target, target_cut_delta))
            _, target, target_cut_delta = best
            if target != source:
                cut[source] += source_cut_delta
                cut[target] += target_cut_delta
                volume[source] -= degree
                volume[target] += degree
                total_cut += source_cut_delta + target_cut_delta
                module[unit], moved = target, True
        if not moved:
            break
    return {node: module[unit] for node, unit in node_to_unit.items()}


def _merge_modules(edges, community, rng):
    while True:
        merged = _move_units(edges, community, {m: m for m in community.values()}, rng)
        if len(set(merged.values())) == len(set(community.values())):
            return merged
        community = merged


def _submodules(edges, community, rng):
    internal_edges = defaultdict(list)
    for a, b in edges:
        if community[a] == community[b]:
            internal_edges[community[a]].append((a, b))
    submodule = {node: node for node in community}
    for module_edges in internal_edges.values():
        submodule |= _merge_modules(
            module_edges, {n: n for edge in module_edges for n in edge}, rng
        )
    return submodule


def search(edges, seed=0):
    """Merge modules greedily, then alternate node and submodule moves until convergence."""
    rng = random.Random(seed)
    singletons = {node: node for edge in edges for node in edge}
    community = _merge_modules(edges, singletons, rng)
    while True:
        prev_codelength = codelength(edges, community)
        community = _merge_modules(
            edges, _move_units(edges, singletons, community, rng), rng
        )
        submodule = _submodules(edges, community, rng)
        submodule_to_module = {
            submodule[node]: module for node, module in community.items()
        }
        community = _merge_modules(
            edges, _move_units(edges, submodule, submodule_to_module, rng), rng
        )
        if prev_codelength - codelength(edges, community) < 1e-4 * prev_codelength:
            return min(
                community,
                dict.fromkeys(singletons, 0),
                key=lambda c: codelength(edges, c),
            )
