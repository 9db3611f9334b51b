"""Compute per-source token targets for a mix and allocate the tokens that meet them.

Both steps work on totals per membership pattern, the JSON list of a document's sources. Each
connected component of overlapping sources is a separate flow problem, solved within one task.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Callable, Hashable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    from_json,
    greatest,
    least,
    lit,
    to_json,
    when,
)

from faunalake.operators.components import connected_components
from faunalake.operators.kernels import register_module_by_value
from faunalake.scratch import materialize, materialize_with_metrics

Source = Hashable
Pattern = tuple[Source, ...]

STEPS_PER_EPOCH = 16


def with_targets(sources: DataFrame, total_tokens: float, max_epochs: int) -> DataFrame:
    """Add each source's `target`: its share of `total_tokens` by `weight`, treating null as 0.

    Targets are capped at `max_epochs` times `source_size`; the excess is redistributed by weight.
    """
    sources = materialize(sources)
    weight = greatest(
        col("weight").cast("decimal(28,12)"), lit(0)
    )  # Decimal sums are order-independent.
    cap = max_epochs * col("source_size")
    share, prev_n_capped = lit(0.0), -1
    while True:
        is_capped = cap <= share
        n_capped, capped_tokens, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap.cast("double"), share))
        share = (
            weight.cast("double")
            * (total_tokens - (capped_tokens or 0))
            / float(uncapped_weight)
        )
        prev_n_capped = n_capped


def allocate_tokens(
    supplies: DataFrame, add_targets: Callable[[DataFrame], DataFrame], max_epochs: int
) -> DataFrame:
    """Return `pattern, supply, source, source_size, target, drawn` for each pattern-source pair.

    `supplies` has one `pattern, supply` row per pattern. `drawn` is the `min_cost_flow` allocation.
    """
    exploded_source = explode(from_json("pattern", "array<string>")).alias("source")
    # Use the single-source pattern as the join key, since it is non-null even for a null source.
    arcs = supplies.select("*", exploded_source).withColumn(
        "node", to_json(array("source"))
    )
    arcs, metrics = materialize_with_metrics(
        arcs, overlaps=count_if(col("node") != col("pattern"))
    )
    source_sizes = arcs.groupBy("node", "source").agg(
        F.sum("supply").alias("source_size")
    )
    sources = add_targets(source_sizes).select("node", "source_size", "target")
    if metrics["overlaps"]:
        first_node = to_json(F.slice(from_json("pattern", "array<string>"), 1, 1))
        edges = arcs.select(col("node").alias("a"), first_node.alias("b"))
        sources = sources.join(connected_components(edges), "node")
    else:
        sources = sources.withColumn("component", col("node"))

    def solve(network: pa.Table) -> pa.Table:
        return _solve_allocation(network, max_epochs)

    networks = arcs.join(sources, "node")
    output_schema = networks.withColumn(
        "drawn", lit(0).cast("long")
    ).schema.toNullable()
    return (
        networks.groupBy("component")
        .applyInArrow(solve, output_schema)
        .drop("node", "component")
    )


def min_cost_flow(
    supplies: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Source, Counter]:
    """Return the tokens allocated to each source from each pattern, as a min-cost maximum flow.

    A pattern's capacity is `max_epochs` times its supply, split into steps of increasing cost per
    token, so repetition is spread as evenly as the overlaps allow. These are the only arcs with a
    cost, so the shortest augmenting path always starts at the cheapest step with residual capacity.
    Once a pattern has no augmenting path, it never has one again.
    """
    flow = defaultdict(Counter)
    unmet_demand = Counter(quotas)
    used_supply = Counter()

    def try_saturate(pattern: Pattern, capacity: int) -> bool:
        while residual := capacity - used_supply[pattern]:
            path = _find_augmenting_path(pattern, flow, unmet_demand)
            if not path:
                return False
            reverse_arcs = [
                (source, supplier) for (_, source), (supplier, _) in zip(path, path[1:])
            ]
            bottleneck = min(
                residual,
                unmet_demand[path[-1][1]],
                *[flow[s][supplier] for s, supplier in reverse_arcs],
            )
            for supplier, source in path:
                flow[source][supplier] += bottleneck
            for source, supplier in reverse_arcs:
                flow[source][supplier] -= bottleneck
            used_supply[pattern] += bottleneck
            unmet_demand[path[-1][1]] -= bottleneck
        return True

    active_patterns = list(supplies)
    for step in range(1, max_epochs * STEPS_PER_EPOCH + 1):
        active_patterns = [
            p
            for p in active_patterns
            if try_saturate(p, supplies[p] * step // STEPS_PER_EPOCH)
        ]
    return flow


def _solve_allocation(network: pa.Table, max_epochs: int) -> pa.Table:
    network = network.sort_by([("pattern", "ascending"), ("node", "ascending")])
    arcs = network.to_pylist()
    patterns = defaultdict(tuple)
    for arc in arcs:
        patterns[arc["pattern"]] += (arc["node"],)
    flow = min_cost_flow(
        {patterns[arc["pattern"]]: arc["supply"] for arc in arcs},
        {arc["node"]: round(arc["target"]) for arc in arcs},
        max_epochs,
    )
    allocations = [flow[arc["node"]][patterns[arc["pattern"]]] for arc in arcs]
    return network.append_column("drawn", pa.array(allocations, pa.int64()))


def _find_augmenting_path(
    start: Pattern, flow: Mapping[Source, Counter], unmet_demand: Counter
) -> list[tuple[Pattern, Source]]:
    """Return the forward arcs of a path from `start` to a source with unmet demand, or `[]`.

    Each later pattern is reached over a reverse arc, which cancels its flow to the previous source.
    """
    queue = deque([(start, [])])
    seen_patterns = {start}
    seen_sources = set()
    while queue:
        pattern, path = queue.popleft()
        for source in pattern:
            if unmet_demand[source] > 0:
                return [*path, (pattern, source)]
        for source in (source for source in pattern if source not in seen_sources):
            seen_sources.add(source)
            neighbors = [
                p
                for p, amount in flow[source].items()
                if amount and p not in seen_patterns
            ]
            seen_patterns.update(neighbors)
            queue.extend(
                (neighbor, [*path, (pattern, source)]) for neighbor in neighbors
            )
    return []


register_module_by_value(__name__)
