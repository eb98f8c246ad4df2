from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error

from chainsift.errors import SetupError
from chainsift.llm.stages import run_stages
from chainsift.sources.folders import materialize
from tests.llm.support import generate_text, make_document_table


def write_corpus(path: Path, num_docs: int) -> str:
    """Write documents with an extra column that collides with Spark's hidden `_metadata` column."""
    docs = make_document_table((n, generate_text(n)) for n in range(num_docs))
    pq.write_table(
        docs.append_column("_metadata", docs["text"]), path / "documents.parquet"
    )
    return str(path)


def evens(spark, docs, corpus):
    return docs.filter(col("doc_id") % 2 == 0)


def thirds(spark, docs, corpus):
    return docs.filter(col("doc_id") % 3 == 0)


def failing(spark, docs, corpus):
    return docs.withColumn("text", raise_error(lit("a staged failure")).cast("string"))


def test_rerun_resumes_from_failed_stage(spark, tmp_path, folder):
    corpus = write_corpus(tmp_path, 20)
    with pytest.raises(Exception, match="a staged failure"):
        run_stages(spark, [("first", evens), ("second", failing)], corpus, folder)
    assert list(folder.committed()) == ["first"]

    result_df = run_stages(
        spark, [("first", failing), ("second", thirds)], corpus, folder
    )
    assert sorted(row.doc_id for row in result_df.collect()) == [0, 6, 12, 18]


def test_rejects_saved_results_when_stages_or_corpus_change(spark, tmp_path, folder):
    corpus = write_corpus(tmp_path, 20)
    stages = [("first", evens), ("second", thirds)]
    run_stages(spark, stages, corpus, folder)
    with pytest.raises(SetupError, match="second"):
        run_stages(spark, stages[1:], corpus, folder)
    with pytest.raises(SetupError, match="first"):
        run_stages(spark, stages, write_corpus(tmp_path, 30), folder)


@pytest.mark.parametrize("size", [0, 5])
def test_scratch_tables_are_deleted_after_stage_output_is_written(
    spark, tmp_path, folder, size
):
    scratch_files = []

    def materialize_stage(spark, docs, corpus):
        materialized_df = materialize(docs)
        scratch_files.extend(
            Path(urlparse(file).path) for file in materialized_df.inputFiles()
        )
        return materialized_df

    result_df = run_stages(
        spark, [("only", materialize_stage)], write_corpus(tmp_path, size), folder
    )
    assert (
        result_df.count() == size
        and scratch_files
        and not any(file.exists() for file in scratch_files)
    )
