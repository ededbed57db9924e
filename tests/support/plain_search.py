"""Pure-Python reference graph algorithms built on breadth-first search."""

from collections import defaultdict


def successors(edges):
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    return adjacency


def distances(adjacency, start):
    """Return the shortest distance from ``start`` to each reachable vertex, using at least one edge."""
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        hops += 1
        frontier = {
            target for vertex in frontier for target in adjacency.get(vertex, ())
        } - distances.keys()
        distances |= dict.fromkeys(frontier, hops)
    return distances


def find_nearest_origins(edges, origins):
    """Map each reachable vertex to its minimum (hops, origin) pair."""
    adjacency, nearest = successors(edges), {}
    for origin in origins:
        for vertex, hops in (distances(adjacency, origin) | {origin: 0}).items():
            nearest[vertex] = min(nearest.get(vertex, (hops, origin)), (hops, origin))
    return nearest


def cycles(edges):
    """Map each vertex on a cycle to its strongly connected component."""
    adjacency = successors(edges)
    reachable = {vertex: distances(adjacency, vertex) for vertex in adjacency}
    return {
        v: {other for other in reachable[v] if v in reachable.get(other, ())}
        for v in reachable
        if v in reachable[v]
    }


def components(vertices, edges):
    """Map each vertex to the smallest vertex in its connected component, ignoring edge direction."""
    adjacency = successors([*edges, *((target, source) for source, target in edges)])
    component_ids = {}
    for vertex in sorted({*vertices, *adjacency}):
        if vertex not in component_ids:
            component_ids |= dict.fromkeys(
                [vertex, *distances(adjacency, vertex)], vertex
            )
    return component_ids
