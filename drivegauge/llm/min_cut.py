"""Optimal binary labelling of a graph's nodes, solved as a minimum cut with Dinic's algorithm."""

from collections.abc import Iterable, Sequence


def find_source_side(
    supply: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties go to the sink.

    A positive ``supply`` is the capacity from the source to a node; a negative one is the capacity
    from the node to the sink. ``edges`` are undirected ``(u, v, capacity)`` tuples.
    """
    network = _ResidualNetwork(supply, edges)
    while True:
        levels = network.levels()
        if all(network.supply[node] >= 0 for node in levels):
            return [node in levels for node in range(len(supply))]
        network.push_blocking_flow(levels)


class _ResidualNetwork:
    """A residual network. The arcs ``a`` and ``a ^ 1`` are the two directions of an edge."""

    def __init__(self, supply: Sequence[int], edges: Iterable[tuple[int, int, int]]):
        self.supply = list(supply)
        self._arcs: list[list[int]] = [[] for _ in supply]
        self._head: list[int] = []
        self._room: list[int] = []
        for u, v, capacity in edges:
            self._arcs[u].append(len(self._head))
            self._arcs[v].append(len(self._head) + 1)
            self._head += (v, u)
            self._room += (capacity, capacity)

    def levels(self) -> dict[int, int]:
        """Return the BFS level of each node that is still reachable from the source."""
        queue = [
            node
            for node, remaining_supply in enumerate(self.supply)
            if remaining_supply > 0
        ]
        levels = dict.fromkeys(queue, 0)
        for node in queue:
            for arc in self._arcs[node]:
                if self._room[arc] and (head := self._head[arc]) not in levels:
                    levels[head] = levels[node] + 1
                    queue.append(head)
        return levels

    def push_blocking_flow(self, levels: dict[int, int]) -> None:
        """Push flow through the level graph until no augmenting path reaches the sink."""
        level_graph = {
            node: [
                arc
                for arc in self._arcs[node]
                if levels.get(self._head[arc]) == level + 1
            ]
            for node, level in levels.items()
        }
        for start in levels:
            while self.supply[start] > 0 and (
                path := self._path_to_sink(start, level_graph)
            ):
                end = self._head[path[-1]]
                flow = min(
                    self.supply[start],
                    -self.supply[end],
                    *(self._room[arc] for arc in path),
                )
                self.supply[start] -= flow
                self.supply[end] += flow
                for arc in path:
                    self._room[arc] -= flow
                    self._room[arc ^ 1] += flow

    def _path_to_sink(self, start: int, level_graph: dict[int, list[int]]) -> list[int]:
        """Find an augmenting path by depth-first search.

        Saturated arcs and dead ends are pruned from ``level_graph`` in place.
        """
        path, node = [], start
        while self.supply[node] >= 0:
            arcs = level_graph[node]
            if arcs and self._room[arcs[-1]]:
                path.append(arcs[-1])
                node = self._head[arcs[-1]]
            elif arcs:
                arcs.pop()
            elif path:
                node = self._head[path.pop() ^ 1]
                level_graph[node].pop()
            else:
                break
        return path
