"""Helpers for small test corpora. All texts are synthetic, and some are deliberate edge cases."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni nu ma mi mu sa si su".split(),
    "bb": "ber gen ock sch öl pfe wor ßen dro eck blö hof".split(),
}

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "score label lot size hub bucket buckets digest class_id word bits document path epoch epochs"
    " tokens budget cut_off times shard ids start spans counts found item item_id n stays _route"
).split()


def generate_text(seed: int, num_words: int = 60, lang: str = "aa") -> str:
    """Generate sentences of synthetic words, three sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[i : i + 7]).capitalize() + "." for i in range(0, num_words, 7)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "aa", "web"),
    (3, " \n\t ", "aa", None),
    (4, "12 + 34 = 46 !", None, "web"),
    (5, "Ünï😀çode and 日本語の文 \x00 İß\r\nend ", "bb", "web"),
    (6, generate_text(6, 60_000), "aa", "books"),
    (7, "ka" * 100_000, "aa", "web"),
    (8, generate_text(8), "aa", "web"),
    (8, generate_text(8), "aa", "web"),
    (None, generate_text(9, lang="bb"), "bb", "web"),
    (-(2**63), generate_text(10), "aa", "web"),
    (2**63 - 1, generate_text(11, lang="bb"), "bb", "books"),
]


def make_document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build a table from (doc_id, text, lang, source) tuples. Omitted fields are null."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def documents(spark, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_document_table(rows)).repartition(3)


def make_edge_case_documents(spark) -> DataFrame:
    """Build documents with nulls, blank and very long texts, duplicates, extreme IDs and conflicting column names."""
    return documents(spark, EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("own"))
    )


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def compute_holdout_recall(
    scores: DataFrame, data_dir: str, label_col: str
) -> dict[int, float]:
    """Return the per-class recall on held-out documents."""
    labels = {row["doc_id"]: row[label_col] for row in read_rows(data_dir, "labels")}
    rows = [row for row in scores.collect() if row.held_out and row.doc_id in labels]
    hits_by_label = {
        label: [row.predicted == label for row in rows if labels[row.doc_id] == label]
        for label in (0, 1)
    }
    return {label: sum(hits) / len(hits) for label, hits in hits_by_label.items()}
