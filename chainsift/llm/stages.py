"""Sequential pipeline stages, checkpointed so that a failed run resumes at the failed stage."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from chainsift.errors import SetupError
from chainsift.llm.corpus import read_table
from chainsift.sources.folders import Folder, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_ORIGIN = "_origin"


def _fingerprint_table_files(table: DataFrame) -> str:
    """Hash a table's file names, sizes and modification times without reading any data columns."""
    metadata = table.metadataColumn("_metadata")
    file_hash = xxhash64(
        metadata["file_name"], metadata["file_size"], metadata["file_modification_time"]
    )
    (checksum,) = (
        table.select(file_hash.alias("file")).distinct().agg(bit_xor("file")).first()
    )
    return f"{(checksum or 0) % 2**64:016x}"


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    corpus: str,
    work_dir: Folder,
    extra_inputs: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Run the stages in order on the corpus's ``documents`` and return the final output.

    Each output is committed to ``work_dir`` as a Parquet checkpoint named after its stage, and the
    stage's scratch tables are cleaned up before the next one starts. Committed stages are skipped;
    a stage that failed partway through is rerun.

    ``extra_inputs`` maps a stage name to the tables it reads besides the documents. If their files
    change, that stage and all downstream stages are rerun, and the old checkpoints are retained.

    Raises ``SetupError`` if a checkpoint came from different document files or upstream stages.
    Changes to a stage's code or configuration are not detected and require a new ``work_dir``.
    """
    docs = read_table(spark, corpus, "documents")
    lineage = _fingerprint_table_files(docs)
    fingerprints = []
    for stage_name, stage in stages:
        tables = (extra_inputs or {}).get(stage_name, ())
        fingerprints += [
            _fingerprint_table_files(read_table(spark, corpus, table))
            for table in tables
        ]
        checkpoint_name = "-".join([stage_name, *fingerprints])
        if checkpoint_name not in work_dir.committed():
            with scratch_scope(), work_dir.committing(checkpoint_name) as attempt:
                stage(spark, docs, corpus).write.parquet(attempt.path)
                (attempt / _ORIGIN).write_text(lineage)
        checkpoint = work_dir.committed()[checkpoint_name]
        if (checkpoint / _ORIGIN).read_text() != lineage:
            raise SetupError(
                f"{checkpoint.path} was made from other documents or by other stages"
            )
        docs = spark.read.parquet(checkpoint.path)
        lineage = f"{lineage}/{checkpoint_name}"
    return docs
