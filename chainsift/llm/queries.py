"""Queries that run each operator over a full corpus with production settings.

Each query takes a session and a directory containing ``documents.parquet`` and, where needed,
``labels.parquet`` and ``benchmark.parquet``. Models exclude one fold from training and flag it as
``held_out``, so every run can also be used for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat_ws,
    lit,
    sha2,
    size,
    struct,
    transform,
    zeroifnull,
)

from chainsift.llm.corpus import is_in_fold, read_table
from chainsift.llm.decontamination import find_leaks, split_items
from chainsift.llm.language import fit_languages, identify_languages, load_pieces
from chainsift.llm.mixing import sample_mixture
from chainsift.llm.near_duplicates import find_duplicate_classes
from chainsift.llm.personal_data import BASE_RECOGNIZERS, find_personal_data
from chainsift.llm.quality import fit_quality, score_quality
from chainsift.llm.recipes import document_token_count, build_pretraining_recipe
from chainsift.llm.token_counts import count_tokens, load_automaton
from chainsift.llm.token_store import write_token_store
from chainsift.llm.toxicity import fit_toxicity, score_toxicity
from chainsift.operators.keyed import lookup
from chainsift.sources.folders import materialize


def _load_training_labels(
    spark: SparkSession, data: str, name: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, data, "labels").filter(~held_out)
    return labels.select("doc_id", col(name).cast("int").alias("label"))


def _classify_scores(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def token_ids(spark: SparkSession, data: str, output: str | None = None) -> DataFrame:
    """Write the corpus to a token store and read back each document's offset and checksum."""
    return write_token_store(read_table(spark, data, "documents"), output).checksums()


def line_quality(spark: SparkSession, data: str) -> DataFrame:
    """Score each document's quality from its line-level predictions."""
    docs = read_table(spark, data, "documents")
    held_out = is_in_fold(1, folds=3)
    model = fit_quality(docs, _load_training_labels(spark, data, "quality", held_out))
    return _classify_scores(score_quality(docs, model), held_out)


def language_id(spark: SparkSession, data: str) -> DataFrame:
    """Predict the most likely language of each document."""
    docs = read_table(spark, data, "documents")
    held_out = is_in_fold(2, folds=4)
    predictions = identify_languages(
        docs, fit_languages(docs.filter(~held_out), load_pieces())
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_counts(spark: SparkSession, data: str) -> DataFrame:
    """Count the words and greedily matched WordPiece tokens in each document."""
    return count_tokens(read_table(spark, data, "documents"), load_automaton())


def toxicity(spark: SparkSession, data: str) -> DataFrame:
    """Score each document's toxicity as the maximum over its windows."""
    docs = read_table(spark, data, "documents")
    held_out = is_in_fold(0, folds=5)
    model = fit_toxicity(docs, _load_training_labels(spark, data, "toxic", held_out))
    return _classify_scores(score_toxicity(docs, model), held_out)


def decontamination(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and highest score."""
    docs = read_table(spark, data, "documents")
    leaks = find_leaks(docs, split_items(read_table(spark, data, "benchmark")))
    item_ids = array_sort(collect_set("item_id")).cast("array<string>")
    leaks_by_doc = leaks.groupBy(struct("doc_id").alias("document")).agg(
        array_join(item_ids, ",").alias("items"), F.max("score").alias("score")
    )
    doc_keys = docs.select(struct("doc_id").alias("document"))
    return lookup(doc_keys, leaks_by_doc, ["document"]).select(
        "document.doc_id",
        col("score").isNotNull().alias("contaminated"),
        zeroifnull("score").alias("score"),
        coalesce("items", lit("")).alias("items"),
    )


def near_duplicates(spark: SparkSession, data: str) -> DataFrame:
    """Cluster near-duplicate documents and flag all but the first in each cluster."""
    clusters = find_duplicate_classes(read_table(spark, data, "documents"))
    return clusters.withColumn(
        "is_duplicate", ~col("doc_id").eqNullSafe(col("class_id"))
    )


def personal_data(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base kinds."""

    def filter_spans(*kind_names: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kind_names))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    base_kinds = [kind.name for kind in BASE_RECOGNIZERS]
    return find_personal_data(read_table(spark, data, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(name)).cast("bigint").alias(f"n_{name}")
            for name in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        zeroifnull(array_max("spans.score")).alias("score"),
    )


def source_mixture(spark: SparkSession, data: str) -> DataFrame:
    """Sample the pretraining mixture, returning one row per occurrence of a sampled document."""
    docs = read_table(spark, data, "documents")
    n_tokens = document_token_count().alias("n_tokens")
    doc_sizes = materialize(docs.select("doc_id", "lang", "source", n_tokens))
    sampled = sample_mixture(doc_sizes, build_pretraining_recipe(), col("n_tokens"))
    return sampled.select("document.*", col("path")[0].alias("domain"), "epoch")
