"""Bounded, stratified sampling of labelled documents for classifier training."""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from chainsift.llm.corpus import sanitize_text
from chainsift.operators.unions import union_all
from chainsift.sources.folders import materialize

_LABELS = 0, 1


@dataclass(frozen=True)
class SamplingConfig:
    """Per-label limits for a training sample.

    ``documents`` caps the sample size and ``text_bytes`` caps the text used for gradient descent.
    Sampling depends only on the ids and ``seed``, not on how the rows are partitioned.
    """

    documents: int = 10_000
    text_bytes: int = 4 << 20
    seed: int = 0

    def draw(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Sample labelled documents, returning ``label``, ``lot``, ``text`` and ``size``.

        ``lot`` is the seeded id hash that orders the sample. Labels other than 0 and 1, conflicting
        labels and labels with no matching document are skipped. For duplicate ids, the
        lexicographically smallest text is used.
        """
        sample_key = xxhash64(col("doc_id").cast("bigint"), lit(self.seed))
        eligible = materialize(
            labels.filter(col("label").isin(*_LABELS))
            .groupBy("doc_id")
            .agg(
                F.min("label").cast("int").alias("label"),
                F.max("label").alias("highest"),
            )
            .filter(col("label") == col("highest"))
            .join(docs.select("doc_id").distinct(), "doc_id")
            .select("doc_id", "label", sample_key.alias("lot"))
        )
        strata = (eligible.filter(col("label") == label) for label in _LABELS)
        sample = union_all(
            [stratum.orderBy("lot").limit(self.documents) for stratum in strata]
        )
        return materialize(
            docs.select("doc_id", "text")
            .join(broadcast(sample), "doc_id")
            .groupBy("label", "lot")
            .agg(F.min(sanitize_text()).alias("text"))
            .withColumn("size", octet_length("text"))
        )

    def fetch(self, sample: DataFrame) -> tuple[pa.Array, np.ndarray]:
        """Collect deduplicated, shuffled texts and labels to the driver.

        Documents are selected in ``lot`` order, up to ``text_bytes`` per label.
        """
        sample = sample.filter(col("size") <= self.text_bytes)
        bytes_by_label, cutoffs = Counter(), {}
        for sample_key, label, size in sorted(
            sample.select("lot", "label", "size").collect()
        ):
            bytes_by_label[label] += size
            if bytes_by_label[label] <= self.text_bytes:
                cutoffs[label] = sample_key
        in_budget = (
            col("lot") <= lit([cutoffs.get(label) for label in _LABELS])[col("label")]
        )
        table = sample.filter(in_budget).select("text", "label").toArrow()
        table = table.group_by(["text", "label"]).aggregate([])
        table = table.sort_by([("text", "ascending"), ("label", "ascending")])
        table = table.take(np.random.default_rng(self.seed).permutation(len(table)))
        return table["text"].combine_chunks(), table["label"].to_numpy()
