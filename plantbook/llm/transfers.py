"""Plan resharding as a minimum-cost flow problem, using only shard sizes and never row data."""

from collections import defaultdict, deque
from collections.abc import Callable, Hashable, Iterator, Sequence
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple

from plantbook.llm.flows import FlowNetwork


class Transfer(NamedTuple):
    """An assignment of `size` bytes from shard `old` to shard `new`. If the two are equal, no data moves."""

    old: int
    new: int
    size: int


def allocate_capacities(total: int, weights: Sequence[float]) -> list[int]:
    """Return integer capacities proportional to `weights` that sum to `total`."""
    if not weights or min(weights) < 0 or not sum(weights):
        raise ValueError("shard weights must not be negative, and one must be positive")
    cumulative = list(accumulate(map(Fraction, weights), initial=0))
    return [
        total * upper // cumulative[-1] - total * lower // cumulative[-1]
        for lower, upper in pairwise(cumulative)
    ]


def plan_transfers(
    sizes: Sequence[int],
    capacities: Sequence[int],
    zone_of: Callable[[int], Hashable] | None = None,
) -> list[Transfer]:
    """Plan transfers from old shards with these `sizes` to new shards with these `capacities`, minimising bytes moved.

    Data that stays in place costs nothing. Moved data is routed through its zone's hub node and costs extra to cross
    zones, so ties are broken by the least cross-zone traffic. Hubs keep the network linear in the number of shards.
    Transfers are sorted by old shard, with each shard's in-place transfer first.
    """
    if sum(sizes) > sum(capacities):
        raise ValueError(f"{sum(sizes)} bytes do not fit into {sum(capacities)}")
    zones = [
        zone_of(shard) if zone_of else None
        for shard in range(max(len(sizes), len(capacities)))
    ]
    new_node_offset = len(sizes)
    cross_zone_node = len(sizes) + len(capacities)
    hubs = {
        zone: cross_zone_node + 1 + index
        for index, zone in enumerate(dict.fromkeys(zones))
    }

    network = FlowNetwork(cross_zone_node + 1 + len(hubs))
    for old, size in enumerate(sizes):
        network.connect(network.source, old, size)
    for new, size in enumerate(capacities):
        network.connect(new_node_offset + new, network.sink, size)
    for hub in hubs.values():
        network.connect(hub, cross_zone_node, sum(sizes), cost=1)
        network.connect(cross_zone_node, hub, sum(sizes))
    in_place_arcs = [
        network.connect(shard, new_node_offset + shard, sizes[shard])
        for shard in range(min(len(sizes), len(capacities)))
    ]
    outbound_arcs = [
        network.connect(old, hubs[zones[old]], size, cost=1)
        for old, size in enumerate(sizes)
    ]
    inbound_arcs = [
        network.connect(hubs[zones[new]], new_node_offset + new, size)
        for new, size in enumerate(capacities)
    ]
    network.send_at_least_cost()

    def group_flows_by_zone(arcs: list[int]) -> dict[Hashable, deque]:
        queues = defaultdict(deque)
        for shard, arc in enumerate(arcs):
            if network.flow(arc):
                queues[zones[shard]].append((shard, network.flow(arc)))
        return queues

    plan = [
        Transfer(shard, shard, network.flow(arc))
        for shard, arc in enumerate(in_place_arcs)
        if network.flow(arc)
    ]
    senders = group_flows_by_zone(outbound_arcs)
    receivers = group_flows_by_zone(inbound_arcs)
    for zone in hubs:
        plan += _match_transfers(senders[zone], receivers[zone])
    plan += _match_transfers(
        *(
            deque(entry for queue in side.values() for entry in queue)
            for side in (senders, receivers)
        )
    )
    return sorted(plan, key=lambda transfer: transfer.old)


def _match_transfers(senders: deque, receivers: deque) -> Iterator[Transfer]:
    """Match (shard, bytes) entries in order until one queue is empty, leaving any remainder in the other."""
    while senders and receivers:
        (old, supply), (new, demand) = senders.popleft(), receivers.popleft()
        yield Transfer(old, new, min(supply, demand))
        if supply > demand:
            senders.appendleft((old, supply - demand))
        elif demand > supply:
            receivers.appendleft((new, demand - supply))
