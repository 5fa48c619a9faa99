"""Minimum-cost binary labelling of graph nodes, solved as a minimum s-t cut."""

from collections.abc import Iterable, Sequence


def find_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Flag the nodes on the source side of a minimum cut, choosing the smallest set on ties.

    A positive terminal capacity is the capacity from the source to that node, and a negative one
    the capacity from the node to the sink. Each edge holds two nodes and the cost of cutting it.

    Flow is pushed along shortest augmenting paths. When a breadth-first search cannot reach the
    sink, all nodes it visited are assigned to the source side and skipped by later searches.
    """
    supply = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in supply]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    def augment(path: list[int]) -> None:
        path_edges = list(zip(path, path[1:]))
        bottleneck = min(residual[tail][head] for tail, head in path_edges)
        flow = min(supply[path[0]], -supply[path[-1]], bottleneck)
        supply[path[0]] -= flow
        supply[path[-1]] += flow
        for tail, head in path_edges:
            residual[tail][head] -= flow
            residual[head][tail] += flow

    # Most flow crosses a single edge. Augment those paths first to avoid searches over long pages.
    for node, neighbours in enumerate(residual):
        for neighbour in neighbours:
            if supply[node] > 0 > supply[neighbour]:
                augment([node, neighbour])

    on_source_side = [False] * len(supply)
    for start in range(len(supply)):
        while supply[start] > 0 and not on_source_side[start]:
            parents, queue = {start: start}, [start]
            for node in queue:
                if supply[node] < 0:
                    augment(_reconstruct_path(node, parents))
                    break
                for neighbour, capacity in residual[node].items():
                    if (
                        capacity
                        and not on_source_side[neighbour]
                        and neighbour not in parents
                    ):
                        parents[neighbour] = node
                        queue.append(neighbour)
            else:
                for node in queue:
                    on_source_side[node] = True
    return on_source_side


def _reconstruct_path(node: int, parents: dict[int, int]) -> list[int]:
    path = [node]
    while parents[path[-1]] != path[-1]:
        path.append(parents[path[-1]])
    return path[::-1]
