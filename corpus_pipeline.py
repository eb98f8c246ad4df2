"""Five-stage pipeline that converts raw documents into the token ids of a training mixture.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All but
the last return input rows unmodified, including any extra columns. Every stage treats null text as
an empty string and returns an empty result for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from chainsift.llm.corpus import read_table
from chainsift.llm.decontamination import drop_contaminated, split_items
from chainsift.llm.language import fit_languages, filter_by_language_score, load_pieces
from chainsift.llm.mixing import sample_mixture
from chainsift.llm.near_duplicates import drop_near_duplicates
from chainsift.llm.recipes import document_token_count, build_pretraining_recipe
from chainsift.llm.stages import run_stages
from chainsift.llm.token_store import write_token_store
from chainsift.session import build_session
from chainsift.sources.folders import resolve_output_folder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no confident match to one of the corpus's languages.

    Each row is classified by its text alone, even if it is a duplicate or has a null id or ``lang``.
    """
    return filter_by_language_score(docs, fit_languages(docs, load_pieces()))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id. Null-id rows are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item. An empty benchmark drops no rows."""
    return drop_contaminated(docs, split_items(read_table(spark, sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows according to the recipe. A null language or source forms its own group."""
    return sample_mixture(
        docs, build_pretraining_recipe(), document_token_count()
    ).select("document.*")


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write token ids for all rows, including duplicates, and read back positions and checksums."""
    return write_token_store(docs, output).checksums()


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixture", mix_sources),
    ("token_ids", encode_tokens),
]

_EXTRA_TABLES = {"decontamination": ["benchmark"]}


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, work: str | None = None
) -> DataFrame:
    """Run the stages on ``documents``, each reading the previous stage's materialized output.

    The token store is written to ``output`` and intermediate results to ``work``; both default to
    scratch directories. Reusing the ``work`` directory of an earlier run resumes after its last
    completed stage. If the benchmark has changed since that run, the pipeline restarts from the
    deduplicated documents.
    """
    *selection_stages, (_, encode) = STAGES
    docs = run_stages(
        spark,
        selection_stages,
        sf_dir,
        resolve_output_folder(spark, work),
        _EXTRA_TABLES,
    )
    return encode(spark, docs, sf_dir, output)


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="folder of the tables")
    parser.add_argument("output", help="new folder for the token store")
    parser.add_argument(
        "--work", help="folder that keeps each stage's result, to resume from"
    )
    args = parser.parse_args()
    checksums = run(build_session(), args.corpus, args.output, args.work)
    checksums.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
