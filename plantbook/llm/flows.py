"""Dinic's maximum flow algorithm, with minimum cut and minimum-cost flow solvers built on it."""

from collections import deque
from math import inf

Adjacency = list[list[int]]


class FlowNetwork:
    """Flow network with integer capacities and costs. Nodes are numbered from 0, followed by `source` and `sink`."""

    def __init__(self, num_nodes: int):
        self.source, self.sink = num_nodes, num_nodes + 1
        self._leaving: Adjacency = [[] for _ in range(num_nodes + 2)]
        # Arcs are stored in pairs: `arc ^ 1` is the reverse arc.
        self._head: list[int] = []
        self._room: list[int] = []
        self._cost: list[int] = []

    def connect(
        self,
        tail: int,
        head: int,
        capacity: int,
        cost: int = 0,
        both_ways: bool = False,
    ) -> int:
        """Add an arc and return its index."""
        arc = len(self._head)
        self._leaving[tail].append(arc)
        self._leaving[head].append(arc + 1)
        self._head += (head, tail)
        self._room += (capacity, capacity if both_ways else 0)
        self._cost += (cost, -cost)
        return arc

    def flow(self, arc: int) -> int:
        """Return the flow on a directed arc."""
        return self._room[arc ^ 1]

    def minimum_cut(self) -> list[int]:
        """Return the sorted source-side nodes of a minimum cut, breaking ties by the smallest source side."""
        levels = self._saturate(self._leaving)
        return [node for node in range(self.source) if levels[node] >= 0]

    def send_at_least_cost(self) -> None:
        """Compute a minimum-cost maximum flow, saturating all lowest-cost augmenting paths in each iteration."""
        while (path_costs := self._path_costs())[self.sink] < inf:
            admissible_arcs = [
                [
                    arc
                    for arc in arcs
                    if path_costs[node] + self._cost[arc] == path_costs[self._head[arc]]
                ]
                for node, arcs in enumerate(self._leaving)
            ]
            self._saturate(admissible_arcs)

    def _saturate(self, adjacency: Adjacency) -> list[int]:
        """Push a maximum flow over the given arcs. Return each node's residual BFS level, or -1 if unreachable."""
        while (levels := self._levels(adjacency))[self.sink] >= 0:
            self._block(adjacency, levels)
        return levels

    def _levels(self, adjacency: Adjacency) -> list[int]:
        levels = [-1] * len(adjacency)
        levels[self.source] = 0
        queue = [self.source]
        for node in queue:
            for arc in adjacency[node]:
                if self._room[arc] and levels[head := self._head[arc]] < 0:
                    levels[head] = levels[node] + 1
                    queue.append(head)
        return levels

    def _block(self, adjacency: Adjacency, levels: list[int]) -> None:
        """Push a blocking flow through the level graph. The DFS is iterative because a path can span every node."""
        head, residual = self._head, self._room
        level_graph = [
            [arc for arc in arcs if levels[head[arc]] == level + 1]
            for arcs, level in zip(adjacency, levels)
        ]
        path: list[int] = []
        while level_graph[self.source]:
            node = head[path[-1]] if path else self.source
            if node == self.sink:
                bottleneck = min(residual[arc] for arc in path)
                for arc in path:
                    residual[arc] -= bottleneck
                    residual[arc ^ 1] += bottleneck
                path.clear()
            elif not level_graph[node]:
                level_graph[head[path.pop() ^ 1]].pop()
            elif residual[level_graph[node][-1]]:
                path.append(level_graph[node][-1])
            else:
                level_graph[node].pop()

    def _path_costs(self) -> list[float]:
        path_costs = [inf] * len(self._leaving)
        path_costs[self.source] = 0
        queue = deque([self.source])
        while queue:
            node = queue.popleft()
            for arc in self._leaving[node]:
                if (
                    self._room[arc]
                    and path_costs[node] + self._cost[arc]
                    < path_costs[head := self._head[arc]]
                ):
                    path_costs[head] = path_costs[node] + self._cost[arc]
                    queue.append(head)
        return path_costs
