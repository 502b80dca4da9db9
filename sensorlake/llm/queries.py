"""Entry points that run each corpus operator with production settings, given a session and folder."""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    crc32,
    inline,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
)

from sensorlake.llm.decontamination import measure_contamination
from sensorlake.llm.jaccard_join import jaccard_join
from sensorlake.llm.language_model import score_texts, train_language_model
from sensorlake.llm.nearest_neighbours import build_index, search
from sensorlake.llm.quality_ranking import (
    LOW_QUALITY_THRESHOLD,
    Ranker,
    fit_to_labels,
    classify_quality,
)
from sensorlake.llm.sharding import assign_shards, rendezvous_shard
from sensorlake.llm.source_flow import Source
from sensorlake.llm.source_mixing import plan_mix
from sensorlake.llm.substring_dedup import remove_duplicate_passages
from sensorlake.llm.tables import read_table
from sensorlake.llm.url_filter import ALLOW, BLOCK, classify_urls, count_page_words
from sensorlake.llm.warc import read_pages, write_archive
from sensorlake.session import scratch_folder

SHARDS = 16

URL_RULES = [
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
]


def assign_fold(num_folds: int) -> Column:
    """Assign each document to a train/test fold based only on its id."""
    return crc32(col("doc_id").cast("string")) % num_folds


def cycling_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the weights 1, 2, 3 to the sources in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def train_quality_ranker(spark: SparkSession, folder: str) -> Ranker:
    """Fit a ranker on the corpus labels, holding out one fifth of them."""
    labels = read_table(spark, folder, "labels").filter(assign_fold(5) != 0)
    return fit_to_labels(read_table(spark, folder, "documents"), labels)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding."""
    embeddings = read_table(spark, folder, "embeddings")
    return search(build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), k=20)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words taken from each document for a corpus-sized mix of up to three epochs."""
    plan_df = plan_mix(read_table(spark, folder, "documents"), cycling_weights)
    return plan_df.select("doc_id", "size", inline("uses")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip pages through a new WARC archive and return each payload's size and digest."""
    archive_dir = scratch_folder(spark)
    index = write_archive(read_table(spark, folder, "pages"), archive_dir)
    return read_pages(index, archive_dir).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added."""
    docs = read_table(spark, folder, "documents").selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'key' AS law",
    )
    new_shard = rendezvous_shard("doc_id", SHARDS + 1)
    return assign_shards(docs, SHARDS, tie_break=()).withColumn(
        "grown_shard", new_shard
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's high-quality probability and whether it passes the quantile filter."""
    classified_df = classify_quality(
        read_table(spark, folder, "documents"), train_quality_ranker(spark, folder)
    )
    return classified_df.select(
        "doc_id",
        (assign_fold(5) == 0).alias("held_out"),
        "score",
        (col("score") >= LOW_QUALITY_THRESHOLD).cast("int").alias("predicted"),
        "strength",
        "kept",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Check if each page's URL is allowed, segmenting host names using all pages' word counts."""
    pages = read_table(spark, folder, "pages")
    rules = spark.range(1).select(inline(array(*map(_rule_to_struct, URL_RULES))))
    classified_df = classify_urls(
        pages.select("page_id", "url"), rules, count_page_words(pages)
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_chance", "host_words"
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents linked to it."""
    return jaccard_join(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    contamination_df = measure_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return remove_duplicate_passages(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model trained on six sevenths of the documents."""
    docs = read_table(spark, folder, "documents")
    held_out = assign_fold(7) == 2
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def _rule_to_struct(rule: tuple[str, str, str]) -> Column:
    field_names = "verdict", "host", "path"
    return struct(*(lit(value).alias(name) for value, name in zip(rule, field_names)))
