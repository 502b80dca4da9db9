"""Compute per-source word targets and allocate words to them using min-cost flow.

Both steps work on totals per source and per membership pattern, never on individual documents.
"""

from collections import defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
SourceSet = tuple[Source, ...]
Arc = tuple[SourceSet, Source]


def compute_capped_targets(
    weights: Mapping[Source, float], caps: Mapping[Source, int], total: float
) -> dict[Source, Fraction]:
    """Split ``total`` by weight, redistributing any excess over a source's cap to the others."""
    exact_weights = {source: Fraction(weights.get(source, 0)) for source in caps}
    if total < 0 or any(weight < 0 for weight in exact_weights.values()):
        raise ValueError("neither the total nor a weight may be negative")
    targets = dict.fromkeys(caps, Fraction(0))
    remaining_total = Fraction(total)
    remaining_weight = sum(exact_weights.values())
    for source in sorted(
        filter(exact_weights.get, caps),
        key=lambda name: caps[name] / exact_weights[name],
    ):
        targets[source] = min(
            Fraction(caps[source]),
            remaining_total * exact_weights[source] / remaining_weight,
        )
        remaining_total -= targets[source]
        remaining_weight -= exact_weights[source]
    return targets


def allocate_words(
    sizes: Mapping[SourceSet, int], quotas: Mapping[Source, int], epochs: int
) -> dict[Arc, int]:
    """Return the word count each pattern supplies to each of its sources, using min-cost max-flow.

    A pattern has one incoming arc per epoch, with capacity equal to its size, and each epoch costs
    more per word than the previous one. All other arcs have zero cost, so the shortest augmenting
    path always starts at the earliest epoch that still has a path. Augmenting epoch by epoch is
    therefore the successive shortest path algorithm, and is optimal for any convex repetition cost.
    """
    flow: dict[Source, dict[SourceSet, int]] = defaultdict(lambda: defaultdict(int))
    demand = dict(quotas)
    for _ in range(epochs):
        for pattern, supply in sizes.items():
            while supply and (path := _find_augmenting_path(pattern, flow, demand)):
                reverse_arcs = [
                    (supplier, source)
                    for (_, source), (supplier, _) in zip(path, path[1:])
                ]
                deficit_source = path[-1][1]
                bottleneck = min(
                    supply,
                    demand[deficit_source],
                    *(flow[source][supplier] for supplier, source in reverse_arcs),
                )
                for arcs, delta in ((path, bottleneck), (reverse_arcs, -bottleneck)):
                    for supplier, source in arcs:
                        flow[source][supplier] += delta
                supply -= bottleneck
                demand[deficit_source] -= bottleneck
    arcs = ((pattern, source) for pattern in sizes for source in pattern)
    return {
        (pattern, source): words
        for pattern, source in arcs
        if (words := flow[source][pattern])
    }


def _find_augmenting_path(
    start: SourceSet,
    flow: Mapping[Source, Mapping[SourceSet, int]],
    demand: Mapping[Source, int],
) -> list[Arc]:
    """Search breadth-first for a path to a source below its quota and return its forward arcs.

    Each arc replaces flow that the next pattern on the path supplied to the same source.
    """
    queue, visited = deque([(start, [])]), {start}
    while queue:
        pattern, prefix = queue.popleft()
        for source in pattern:
            path = [*prefix, (pattern, source)]
            if demand[source]:
                return path
            if source not in visited:
                suppliers = [
                    supplier
                    for supplier, words in flow[source].items()
                    if words and supplier not in visited
                ]
                visited.update([source, *suppliers])
                queue.extend((supplier, path) for supplier in suppliers)
    return []
