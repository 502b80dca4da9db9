"""Tests for the corpus operator CLI."""

import pytest
from pyspark.errors import AnalysisException

from sensorlake.llm.__main__ import main
from sensorlake.llm.queries import document_shards
from tests.llm.corpus import collect_by_id, make_df


def test_writes_result_and_fails_if_output_exists(spark, tmp_path):
    corpus_dir = str(tmp_path / "corpus")
    output_dir = str(tmp_path / "output")
    make_df(spark, [(1, "one"), (2, None)]).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    main(["document_shards", corpus_dir, output_dir])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["document_shards", corpus_dir, output_dir])
    assert collect_by_id(spark.read.parquet(output_dir)) == collect_by_id(
        document_shards(spark, corpus_dir)
    )
