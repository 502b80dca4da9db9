"""From raw documents to shards of training data: filter, deduplicate, decontaminate, mix and shard.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT

The corpus directory contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each
stage reads the previous stage's full output and preserves all columns, whatever their names. Up to
the mixing stage, rows with a null ``doc_id`` are dropped and duplicate IDs keep the maximum text.
Null texts are treated as empty, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from sensorlake.llm.decontamination import drop_contaminated
from sensorlake.llm.jaccard_join import drop_near_duplicates
from sensorlake.llm.quality_ranking import drop_low_quality
from sensorlake.llm.queries import SHARDS, cycling_weights, train_quality_ranker
from sensorlake.llm.sharding import assign_shards, write_shards
from sensorlake.llm.source_mixing import mix_sources
from sensorlake.llm.tables import read_table
from sensorlake.session import scratch_folder, session_builder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a ranker trained on the corpus labels; keep all if unlabeled."""
    return drop_low_quality(docs, train_quality_ranker(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, and all documents without words."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample the sources, including null, to weights that cycle through 1, 2, 3."""
    return mix_sources(docs, cycling_weights)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row a ``shard`` and a ``slot`` within it, including duplicates and null IDs."""
    return assign_shards(docs, SHARDS, tie_break=())


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result in the shared scratch directory."""
    scratch_dir = scratch_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}.parquet")
        docs = read_table(spark, scratch_dir, name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(session_builder().getOrCreate(), args.corpus), args.output)


if __name__ == "__main__":
    main()
