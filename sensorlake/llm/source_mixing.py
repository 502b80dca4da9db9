"""Mix sources to target weights, where a document may belong to several sources.

Word counts are aggregated by membership pattern (a document's set of sources), and a min-cost flow
allocates each pattern's words to the source quotas with as little repetition as possible. Each
pattern's documents are then arranged in a seeded order that repeats once per epoch, and its sources
are assigned consecutive word ranges of that sequence.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import groupby
from math import inf
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    broadcast,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from sensorlake.llm.source_flow import (
    SourceSet,
    Source,
    compute_capped_targets,
    allocate_words,
)
from sensorlake.llm.tables import join_by_id, deduplicate_by_id
from sensorlake.llm.words import WORD_PATTERN
from sensorlake.session import checkpoint

# Number of slices used to compute cumulative word counts. Each pattern gets a share proportional
# to its size.
NUM_SLICES = 1 << 14

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

_PLAN_SCHEMA = """pattern string, pattern_size long, slices long, stretches
    array<struct<source string, source_size long, target double, start long, end long>>"""
_OFFSETS_SCHEMA = pa.schema(
    {"pattern": pa.string(), "slice": pa.int64(), "offset": pa.int64()}
)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    epochs: int = 3,
    seed: int = 0,
    most_patterns: int = 100_000,
) -> DataFrame:
    """Compute how many copies of each document the mix includes, and for which of its sources.

    The ``source`` column is a name or an array of names. ``weights`` maps names to weights, or is a
    callable that builds that mapping from the names in code point order. The sources share
    ``budget`` times the total word count, each capped at ``epochs`` times its own word count.
    Returns one row per ``doc_id`` with its ``size`` in words, its ``copies``, and ``uses``: each
    ``source`` with its ``source_size``, ``target`` and ``copies``. Each pattern meets its
    allocation to a source to within one document. If overlapping sources make the targets jointly
    infeasible, as many words as possible are allocated.

    A null source or an empty array is treated as the source None, which sorts last. A source
    without a weight is allocated nothing. A null or empty text has size 0 and is sampled like its
    neighbours in the seeded order. Rows with a null id are dropped, duplicate ids are deduplicated
    by keeping the greatest text, and other columns are ignored. The flow is solved on the driver,
    so more than ``most_patterns`` distinct patterns raise a ``ValueError``.
    """
    membership_df = _get_source_membership(docs)
    pattern_sizes = (
        membership_df.groupBy("pattern").sum("size").limit(most_patterns + 1).collect()
    )
    if len(pattern_sizes) > most_patterns:
        raise ValueError(
            f"the documents have more than {most_patterns} combinations of sources"
        )
    plan_rows = _plan_source_ranges(dict(pattern_sizes), weights, budget, epochs)
    plan_df = docs.sparkSession.createDataFrame(plan_rows, _PLAN_SCHEMA)

    slice_counts_df = broadcast(plan_df.select("pattern", "slices"))
    boundaries = {
        pattern: {end % max(size, 1) for *_, end in source_ranges}
        for pattern, size, _, source_ranges in plan_rows
    }
    offsets_df = _assign_word_offsets(
        membership_df.join(slice_counts_df, "pattern"), boundaries, seed
    )
    uses = transform(
        "stretches", lambda source_range: _compute_source_usage(source_range, epochs)
    )
    return (
        offsets_df.join(broadcast(plan_df), "pattern")
        .withColumn("uses", uses)
        .selectExpr(
            "doc_id",
            "size",
            "aggregate(uses.copies, 0, (total, copies) -> total + copies) AS copies",
            "uses",
        )
    )


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return the mixed corpus with all columns, replicating documents according to ``plan_mix``."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    copies_df = (
        plan_mix(docs, weights, **options)
        .filter("copies > 0")
        .select("doc_id", "copies")
    )
    sampled_df = join_by_id(
        docs.select("doc_id", struct("*").alias("row")), copies_df, "doc_id", "inner"
    )
    return sampled_df.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )


def pack_slices(sizes: Sequence[int], boundaries: Iterable[int]) -> list[int]:
    """Pack slices between the source range ``boundaries`` and return each slice's start offset.

    A slice that would cross a boundary is deferred in favour of later slices that still fit, so one
    long document doesn't make a source overshoot its target by much.
    """
    starts = [0] * len(sizes)
    offset = 0
    pending = range(len(sizes))
    for boundary in [*sorted(boundaries), inf]:
        deferred = []
        for index in pending:
            if offset + sizes[index] <= boundary:
                starts[index], offset = offset, offset + sizes[index]
            else:
                deferred.append(index)
        pending = deferred
    return starts


def _get_source_membership(docs: DataFrame) -> DataFrame:
    """Return each document's word count (``size``) and sources as a JSON array (``pattern``)."""
    docs = deduplicate_by_id(docs.select("doc_id", "text", "source"), "doc_id", "text")
    is_array = docs.select("source").dtypes[0][1].startswith("array")
    sources = (col("source") if is_array else array("source")).cast("array<string>")
    pattern = to_json(array_sort(array_distinct(sources)))
    word_count = regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN))
    return checkpoint(
        docs.select(
            "doc_id",
            when(F.size(sources) > 0, pattern).otherwise("[null]").alias("pattern"),
            word_count.cast("long").alias("size"),
        )
    )


def _plan_source_ranges(
    pattern_sizes: Mapping[str, int], weights: Weights, budget: float, epochs: int
) -> list[tuple]:
    """Build one plan row per pattern, with the word range allocated to each of its sources."""
    patterns: dict[str, SourceSet] = {
        key: tuple(json.loads(key)) for key in sorted(pattern_sizes)
    }
    source_sizes: dict[Source, int] = {}
    for key, pattern in patterns.items():
        for source in pattern:
            source_sizes[source] = source_sizes.get(source, 0) + pattern_sizes[key]
    if callable(weights):
        weights = weights(
            sorted(source_sizes, key=lambda source: (source is None, source))
        )

    total_words = sum(pattern_sizes.values())
    caps = {source: epochs * size for source, size in source_sizes.items()}
    targets = compute_capped_targets(weights, caps, budget * total_words)
    quotas = {source: round(target) for source, target in targets.items()}
    flow = allocate_words(
        {patterns[key]: pattern_sizes[key] for key in patterns}, quotas, epochs
    )

    rows = []
    for key, pattern in patterns.items():
        source_ranges, end = [], 0
        for source in pattern:
            start = end
            end = end + flow.get((pattern, source), 0)
            source_ranges.append(
                (source, source_sizes[source], float(targets[source]), start, end)
            )
        rows.append(
            (
                key,
                pattern_sizes[key],
                NUM_SLICES * pattern_sizes[key] // max(total_words, 1) + 1,
                source_ranges,
            )
        )
    return rows


def _assign_word_offsets(
    membership_df: DataFrame, boundaries: Mapping[str, set[int]], seed: int
) -> DataFrame:
    """Order each pattern's documents by seeded hash and compute their ``middle`` word offsets."""
    hashed_df = membership_df.withColumn(
        "order", xxhash64(lit(seed), col("doc_id").cast("string"))
    )
    sliced_df = hashed_df.withColumn("slice", pmod("order", "slices"))
    running_total = F.sum("size").over(
        Window.partitionBy("pattern", "slice").orderBy("order", "doc_id")
    )
    return (
        sliced_df.withColumn("reach", running_total)
        .join(
            broadcast(_compute_slice_offsets(sliced_df, boundaries)),
            ["pattern", "slice"],
        )
        .selectExpr(
            "doc_id", "pattern", "size", "offset + reach - size + size DIV 2 AS middle"
        )
    )


def _compute_slice_offsets(
    sliced_df: DataFrame, boundaries: Mapping[str, set[int]]
) -> DataFrame:
    """Compute each slice's starting word offset within its pattern.

    The number of rows collected is bounded by ``NUM_SLICES`` plus the number of patterns.
    """
    slice_sizes_df = sliced_df.groupBy("pattern", "slice").sum("size")
    offsets = []
    for pattern, rows in groupby(
        sorted(slice_sizes_df.collect()), itemgetter("pattern")
    ):
        _, slice_ids, sizes = zip(*rows)
        for slice_id, start in zip(slice_ids, pack_slices(sizes, boundaries[pattern])):
            offsets.append({"pattern": pattern, "slice": slice_id, "offset": start})
    return sliced_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(offsets, _OFFSETS_SCHEMA)
    )


def _compute_source_usage(source_range: Column, epochs: int) -> Column:
    """Count one copy for each epoch in which the document's midpoint is in the source's range."""
    midpoint = least("middle", col("pattern_size") - 1)
    offsets = (midpoint + epoch * col("pattern_size") for epoch in range(epochs))
    in_range = (
        offset.between(source_range.start, source_range.end - 1).cast("int")
        for offset in offsets
    )
    return source_range.dropFields("start", "end").withField(
        "copies", sum(in_range, lit(0))
    )
