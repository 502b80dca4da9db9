"""K-means with many restarts that share each pass over the data.

One run of k-means often ends in a poor local optimum, and the usual random seeding depends on how
the rows are split. Here all restarts advance together, one aggregation per step, and draw their
seeds from hashes of the row ids. Only the centres are collected.
"""

import json
import warnings
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    count,
    expr,
    from_json,
    get,
    lit,
    min_by,
    posexplode,
    sqrt,
)

Centres = list[list[float]]

RESTARTS = 32
MAX_STEPS = 50

# A restart has settled once a step lowers its cost by less than this share.
TOLERANCE = 0.002

_NEAREST = "int(array_position(distances, array_min(distances))) - 1"


@dataclass(frozen=True)
class _Grouping:
    """The clusters that ``centres`` draw, their ``means``, and the squared distances to those."""

    centres: Centres
    means: Centres
    cost: float
    settled: bool


def with_clusters(
    rows: DataFrame, id_column: str, vector: str, k: int, restarts: int = RESTARTS
) -> DataFrame:
    """Add each row's ``cluster``, from 0, and its ``distance`` to the mean of that cluster.

    All ``k`` clusters occur if there are that many distinct vectors. ``rows`` is read once per
    step, so it should be checkpointed or cached. A warning tells if the best run has not settled.
    """
    best = _Grouping([], [], float("inf"), True)
    running = _seeds(rows, id_column, vector, k, restarts)
    for _ in range(MAX_STEPS):
        if not running:
            break
        groupings = _step(rows, vector, running)
        best = min(
            [best, *groupings], key=lambda grouping: float(f"{grouping.cost:.9g}")
        )
        running = [
            sorted(grouping.means) for grouping in groupings if not grouping.settled
        ]
    if not best.settled and running:
        warnings.warn(
            f"k-means has not settled after {MAX_STEPS} steps", RuntimeWarning, 2
        )

    return (
        rows.withColumns(
            {"centres": _constant(best.centres, 2), "means": _constant(best.means, 2)}
        )
        .withColumn("distances", _squared_distances(vector, "centres"))
        .withColumn("cluster", expr(_NEAREST))
        .withColumn(
            "distance", sqrt(get(_squared_distances(vector, "means"), "cluster"))
        )
        .select(*rows.columns, "cluster", "distance")
    )


def _seeds(
    rows: DataFrame, id_column: str, vector: str, k: int, restarts: int
) -> list[Centres]:
    """K-means++ for every restart; a weighted draw is a race of exponential clocks."""
    seeds: list[Centres] = [[] for _ in range(restarts)]
    for draw in range(k):
        uniform = (
            f"(pmod(xxhash64({id_column}, restart, {draw}), {2**40}) + 1) / {2**40 + 1}"
        )
        drawn = (
            _against(rows, vector, seeds)
            .withColumn("weight", expr("coalesce(array_min(distances), 1d)"))
            .filter("weight > 0")
            .groupBy("restart")
            .agg(min_by(vector, expr(f"-ln({uniform}) / weight")))
        )
        for restart, centre in drawn.collect():
            seeds[restart].append(centre)
    return [sorted(centres) for centres in seeds if centres]


def _step(rows: DataFrame, vector: str, running: list[Centres]) -> list[_Grouping]:
    """Assign the rows to every restart's centres. Restarts that lose a cluster drop out."""
    mean = ", ".join(f"avg({vector}[{index}])" for index in range(len(running[0][0])))
    clusters = (
        _against(rows, vector, running)
        .groupBy("restart", expr(_NEAREST).alias("cluster"))
        .agg(
            count("*").alias("size"),
            F.sum(array_min("distances")).alias("cost"),
            expr(f"array({mean}) AS mean"),
        )
    )
    found = {(row.restart, row.cluster): row for row in clusters.collect()}
    groupings = []
    for restart, centres in enumerate(running):
        members = [found.get((restart, cluster)) for cluster in range(len(centres))]
        if all(members):
            cost = sum(member.cost for member in members)
            gain = sum(
                member.size * (new - old) ** 2
                for member, centre in zip(members, centres)
                for new, old in zip(member.mean, centre)
            )
            means = [member.mean for member in members]
            groupings.append(
                _Grouping(centres, means, cost - gain, gain <= TOLERANCE * cost)
            )
    return groupings


def _against(rows: DataFrame, vector: str, running: list[Centres]) -> DataFrame:
    """One row per row and ``restart``, with the squared ``distances`` to that restart's centres."""
    paired = rows.select(
        "*", posexplode(_constant(running, 3)).alias("restart", "centres")
    )
    return paired.withColumn("distances", _squared_distances(vector, "centres"))


def _constant(numbers: list, depth: int) -> Column:
    """Nested lists as one literal; ``lit`` would make a call into the JVM for every number."""
    return from_json(
        lit(json.dumps(numbers)), "array<" * depth + "double" + ">" * depth
    )


def _squared_distances(vector: str, centres: str) -> Column:
    squares = f"zip_with({vector}, centre, (a, b) -> (a - b) * (a - b))"
    return expr(
        f"transform({centres}, centre -> aggregate({squares}, 0d, (a, b) -> a + b))"
    )
