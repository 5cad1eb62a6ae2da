"""Minimum-cost binary labelling of a small graph using maximum flow."""

from collections import deque
from collections.abc import Iterable, Sequence

Edge = tuple[int, int, int]


def solve_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[Edge]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut; ties go to the sink side.

    A positive terminal capacity connects the source to the node, and a negative one connects the
    node to the sink. An edge (u, v, capacity) adds to the cost if it crosses the cut.

    Flow is pushed from each node in turn along shortest augmenting paths. A search that cannot
    reach the sink has visited only source-side nodes, so later searches skip them.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    source_side = [False] * len(excess)

    def find_augmenting_path(start: int) -> list[tuple[int, int]]:
        """Return the path to the nearest deficit node, last edge first, or [] if unreachable."""
        predecessors = {start: start}
        queue = deque([start])
        while queue:
            node = queue.popleft()
            if excess[node] < 0:
                path = []
                while node != start:
                    path.append((predecessors[node], node))
                    node = predecessors[node]
                return path
            for neighbour, capacity in residual[node].items():
                if (
                    capacity
                    and neighbour not in predecessors
                    and not source_side[neighbour]
                ):
                    predecessors[neighbour] = node
                    queue.append(neighbour)
        for node in predecessors:
            source_side[node] = True
        return []

    for start in range(len(excess)):
        while (
            excess[start] > 0
            and not source_side[start]
            and (path := find_augmenting_path(start))
        ):
            end = path[0][1]
            flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in path))
            excess[start] -= flow
            excess[end] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
    return source_side
