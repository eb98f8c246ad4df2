"""Balanced range partitioning on ``doc_id``, computed from the id column alone.

``repartitionByRange`` would evaluate the upstream plan twice, once for sampling, and does not
expose its partition boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    get,
    lit,
    split,
    when,
    xxhash64,
    zeroifnull,
)

_SAMPLES_PER_RANGE = 32


def _doc_sort_key() -> Column:
    return coalesce(col("doc_id").cast("bigint"), lit(-(2**63)))


@dataclass(frozen=True)
class IdRanges:
    """Id ranges defined by ascending, inclusive upper ``bounds``. Null ids sort first."""

    bounds: Sequence[int]

    @classmethod
    def of(cls, docs: DataFrame, n_ranges: int | None = None) -> "IdRanges":
        """Estimate bounds for about ``n_ranges`` ranges from a sample of the ids.

        Defaults to one range per shuffle partition. Small inputs produce fewer ranges.
        """
        n_ranges = n_ranges or int(
            docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        ids = docs.select(_doc_sort_key().alias("id"))
        n_rows, max_id = ids.agg(count("*"), zeroifnull(F.max("id"))).first()
        sample_modulus = max(n_rows // (n_ranges * _SAMPLES_PER_RANGE), 1)
        sample = ids.filter(xxhash64("id") % sample_modulus == 0).distinct()
        sampled_ids = sorted(row.id for row in sample.collect())
        step = max(len(sampled_ids) // n_ranges + 1, _SAMPLES_PER_RANGE)
        return cls(sorted({*sampled_ids[step - 1 :: step], max_id}))

    def __len__(self) -> int:
        return len(self.bounds)

    def _bound(self, index: Column) -> Column:
        # Catalyst folds this into one literal. A list would go to the JVM element by element.
        bounds = split(lit(",".join(map(str, self.bounds))), ",").cast("array<bigint>")
        return get(bounds, index)

    def number(self) -> Column:
        """Return each row's zero-based range index, found by binary search."""
        steps = [1 << bit for bit in reversed(range(len(self).bit_length()))]
        return aggregate(
            lit(steps),
            lit(0),
            lambda index, step: when(
                self._bound(index + step - 1) < _doc_sort_key(), index + step
            ).otherwise(index),
        )

    def ends_range(self) -> Column:
        """Return whether a row's id is the upper bound of its range."""
        return self._bound(self.number()) == _doc_sort_key()
