"""Text scoring with a byte-level context-mixing model and a word-level unigram baseline.

A single pass counts all words and byte n-grams in the training texts; both tables stay distributed
and grow with the corpus. The n-grams are aggregated into a hash table of bit counts, then split
into shards. Each shard trains the mixer online, and the resulting parameters are averaged
(McDonald, Hall and Mann 2010). Scoring doesn't update the model, so texts are scored independently.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, log10

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    pmod,
    posexplode,
    rint,
    shiftleft,
    xxhash64,
)

from sensorlake.llm.context_mixing import (
    CONTEXTS,
    MAX_COUNT,
    Mixer,
    hash_bit_contexts,
    compute_gram_costs,
    train_mixer_online,
    text_grams,
    init_mixer,
)
from sensorlake.llm.tables import get_document_texts
from sensorlake.llm.words import RaggedArray, sizes_to_bounds, chunks, word_hashes
from sensorlake.operators.joins import salted_join
from sensorlake.session import checkpoint

# Each distinct n-gram is processed once per chunk, so larger chunks avoid more repeated work.
CHUNK_BYTES = 1 << 21

GRAMS_PER_PARTITION = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """The byte model's ``table`` and ``mixer``, and the ``count`` of every hashed ``word``."""

    table: np.ndarray
    mixer: Mixer
    word_counts: DataFrame
    texts: int
    words: int
    distinct_words: int

    @property
    def tokens(self) -> int:
        """The number of training tokens: all words plus one end-of-text token per text."""
        return self.words + self.texts

    @property
    def distinct_tokens(self) -> int:
        return self.distinct_words + bool(self.texts)


def train_language_model(
    docs: DataFrame, table_bits: int = 24, epochs: int = 2
) -> LanguageModel:
    """Train a model on the full, ASCII-lowercased texts, treating null texts as empty.

    The hash table grows with the corpus up to ``2 ** table_bits`` four-byte cells; beyond that,
    collisions increase but no context is dropped. The result doesn't depend on partitioning.
    Rows with a null id are dropped, and duplicate ids keep the maximum text.
    """
    texts = get_document_texts(docs)
    partial_counts = texts.mapInArrow(
        _count_words_and_grams, "is_word boolean, key long, count long"
    )
    counts = checkpoint(
        partial_counts.groupBy("is_word", "key").agg(F.sum("count").alias("count"))
    )
    n_words, n_distinct_words, n_distinct_grams = counts.selectExpr(
        "coalesce(sum(IF(is_word, count, 0)), 0)",
        "count_if(is_word)",
        "count_if(NOT is_word)",
    ).first()

    grams = counts.filter("NOT is_word").selectExpr("key AS gram", "count")
    table = _build_bit_count_table(
        grams, 1 << min((8 * CONTEXTS * n_distinct_grams).bit_length(), table_bits)
    )
    mixer = init_mixer()
    if n_distinct_grams:
        broadcast_table = docs.sparkSession.sparkContext.broadcast(table)
        for _ in range(epochs):
            mixer = _train_pass(
                grams,
                ceil(n_distinct_grams / GRAMS_PER_PARTITION),
                broadcast_table,
                mixer,
            )
        broadcast_table.destroy()
    word_counts = counts.filter("is_word").selectExpr("key AS word", "count")
    return LanguageModel(
        table, mixer, word_counts, texts.count(), n_words, n_distinct_words
    )


def score_texts(
    docs: DataFrame, model: LanguageModel, common_words: int = 1 << 20
) -> DataFrame:
    """Score each full text, including its end-of-text token.

    Returns one row per ``doc_id`` with the byte model's log10 probability (``score``) and
    ``bits_per_byte``. ``n_tokens`` counts the words plus the end-of-text token, ``n_known`` counts
    those seen in training, and ``base_score`` is the unigram log10 probability of all tokens with
    add-one smoothing.

    Counts are broadcast for words with a relative training frequency above ``1 / common_words``,
    which limits the broadcast to ``common_words`` words. All others are looked up with a join.
    Null texts are treated as empty, and a model trained on no data scores eight bits per byte. Rows
    with a null id are dropped, duplicate ids keep the maximum text, and other columns are ignored.
    """
    is_common = col("count") > model.words // common_words
    common_counts = model.word_counts.filter(is_common).toArrow().sort_by("word")
    arrays = (
        model.table,
        common_counts["word"].to_numpy(),
        common_counts["count"].to_numpy(),
    )
    broadcast_arrays = docs.sparkSession.sparkContext.broadcast(arrays)
    schema = (
        "doc_id long, bytes long, bits double, "
        "words long, known long, logs double, rare array<long>"
    )
    score_fn = partial(_score_batches, shared=broadcast_arrays, mixer=model.mixer)
    scored = checkpoint(get_document_texts(docs).mapInArrow(score_fn, schema))

    rare_words = scored.select("doc_id", posexplode("rare").alias("place", "word"))
    rare_stats = (
        salted_join(rare_words, model.word_counts.filter(~is_common), ["word"], "inner")
        .groupBy("doc_id")
        .agg(
            count("*").alias("rare_known"),
            _exact_sum(F.log10(col("count") + 1)).alias("rare_logs"),
        )
    )
    n_tokens = col("words") + 1
    log_count_sum = col("logs") + col("rare_logs") + log10(model.texts + 1)
    return (
        scored.join(rare_stats, "doc_id", "left")
        .fillna(0, ["rare_known", "rare_logs"])
        .select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (col("known") + col("rare_known") + min(model.texts, 1)).alias("n_known"),
            (
                log_count_sum
                - n_tokens * log10(model.tokens + model.distinct_tokens + 1)
            ).alias("base_score"),
            (col("bits") * -log10(2)).alias("score"),
            (col("bits") / col("bytes")).alias("bits_per_byte"),
        )
    )


def _exact_sum(values: Column) -> Column:
    """Sum in fixed point with 13 decimal places, so the result is independent of row order."""
    return (
        F.sum(rint(values * 1e13).cast("long").cast("decimal(20,0)")).cast("double")
        / 1e13
    )


def _count_words_and_grams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, CHUNK_BYTES):
        for is_word, tokenize in ((True, word_hashes), (False, text_grams)):
            keys, counts = np.unique(
                tokenize(chunk["text"]).values.view(np.int64), return_counts=True
            )
            yield pa.record_batch(
                {"is_word": np.full(len(keys), is_word), "key": keys, "count": counts}
            )


def _build_bit_count_table(grams: DataFrame, n_cells: int) -> np.ndarray:
    """Count zero and one bits per hash cell, collecting at most one row per cell to the driver."""

    def count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bits, _, slots = hash_bit_contexts(batch["gram"].to_numpy(), n_cells)
            weights = np.repeat(batch["count"].to_numpy(), 8)
            unique_cells, inverse = np.unique(slots.ravel(), return_inverse=True)
            zeros, ones = (
                np.bincount(inverse, np.tile(weights * (bits == bit), CONTEXTS))
                for bit in (0, 1)
            )
            yield pa.record_batch({"cell": unique_cells, "zeros": zeros, "ones": ones})

    partial_counts = grams.mapInArrow(
        count_bits, "cell long, zeros double, ones double"
    )
    totals = partial_counts.groupBy("cell").agg(
        F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones")
    )
    scale = greatest(greatest("zeros", "ones") / MAX_COUNT, lit(1))
    zeros, ones = (rint(col(name) / scale).cast("long") for name in ("zeros", "ones"))
    packed = totals.select(shiftleft("cell", 32) + shiftleft(zeros, 16) + ones)
    table = np.zeros(n_cells, np.uint32)
    for chunk in packed.toArrow().column(0).chunks:
        table[chunk.to_numpy() >> 32] = chunk.to_numpy().astype(np.uint32)
    return table


def _train_pass(
    grams: DataFrame, n_shards: int, table: Broadcast, initial_mixer: Mixer
) -> Mixer:
    """Train the mixer independently on each shard of the n-grams and average the parameters."""

    def train_shard(shard: pa.Table) -> pa.Table:
        mixer = train_mixer_online(
            shard["gram"].to_numpy(),
            shard["count"].to_numpy(),
            table.value,
            initial_mixer,
        )
        params = np.concatenate([mixer.weights.ravel(), mixer.corrections], dtype=float)
        return pa.table({"parameter": np.arange(len(params)), "value": params})

    sharded_grams = grams.withColumn("lane", pmod(xxhash64("gram"), lit(n_shards)))
    shard_params = sharded_grams.groupBy("lane").applyInArrow(
        train_shard, "parameter long, value double"
    )
    totals = shard_params.groupBy("parameter").agg(
        _exact_sum(col("value")).alias("value")
    )
    means = (
        totals.toArrow().sort_by("parameter")["value"].to_numpy() / n_shards
    ).astype(np.float32)
    weights, corrections = np.split(means, [initial_mixer.weights.size])
    return Mixer(weights.reshape(initial_mixer.weights.shape), corrections)


def _score_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, mixer: Mixer
) -> Iterator[pa.RecordBatch]:
    table, common_words, common_counts = shared.value
    for chunk in chunks(batches, CHUNK_BYTES):
        grams = text_grams(chunk["text"])
        encoded = pa.array(grams.values).dictionary_encode()
        costs = compute_gram_costs(encoded.dictionary.to_numpy(), table, mixer)[
            encoded.indices.to_numpy()
        ]

        hashes, bounds = word_hashes(chunk["text"])
        words = hashes.view(np.int64)
        counts = _lookup_word_counts(words, common_words, common_counts)
        rare_sizes = RaggedArray((counts == 0).astype(np.int64), bounds).sums()
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "bytes": grams.sizes(),
                "bits": RaggedArray(costs, grams.bounds).sums(),
                "words": np.diff(bounds),
                "known": np.diff(bounds) - rare_sizes,
                "logs": RaggedArray(np.log10(counts + 1), bounds).sums(),
                "rare": pa.ListArray.from_arrays(
                    sizes_to_bounds(rare_sizes), words[counts == 0]
                ),
            }
        )


def _lookup_word_counts(
    words: np.ndarray, vocabulary: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Look up each word's count in the sorted ``vocabulary``, returning 0 for unknown words."""
    if not len(vocabulary):
        return np.zeros(len(words), np.int64)
    unique_words, inverse = np.unique(words, return_inverse=True)
    indices = np.minimum(np.searchsorted(vocabulary, unique_words), len(vocabulary) - 1)
    return np.where(vocabulary[indices] == unique_words, counts[indices], 0)[inverse]
