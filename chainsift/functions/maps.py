"""Functions for the map columns of wallet documents. All operate within a single row."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_intersect,
    array_max,
    coalesce,
    create_map,
    lit,
    map_keys,
    map_values,
    map_zip_with,
    size,
    transform,
    zeroifnull,
)

from chainsift.functions.text import whole_number


def total(numbers: Column) -> Column:
    """Sum an integer array, treating null elements and a null array as 0."""
    zero = lit(0).cast("bigint")
    return zeroifnull(aggregate(numbers, zero, lambda acc, n: acc + zeroifnull(n)))


def largest_integer_key(mapping: Column | str) -> Column:
    """Return the numerically largest key of 1 to 18 digits, or null if there is none."""
    return array_max(transform(map_keys(mapping), lambda key: whole_number(key)))


def present_keys(mapping: Column | str, keys: Sequence[str]) -> Column:
    """Return the ``keys`` that exist in the map, in the order given."""
    return array_intersect(lit(list(keys)), map_keys(mapping))


def merge_maps(
    left: Column, right: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Merge two maps, applying ``combine`` to each key's values. Null maps are treated as empty."""
    left, right = (coalesce(mapping, create_map()) for mapping in (left, right))
    return map_zip_with(left, right, lambda _, v1, v2: combine(v1, v2))


def sum_by_inner_key(nested_map: Column | str) -> Column:
    """Sum the counts in a map of maps by inner key, treating nulls as 0."""

    def add_counts(acc: Column, inner_map: Column) -> Column:
        return merge_maps(
            acc, inner_map, lambda v1, v2: zeroifnull(v1) + zeroifnull(v2)
        )

    return aggregate(
        map_values(nested_map), create_map().cast("map<string,bigint>"), add_counts
    )


def count_inner_entries(nested_map: Column | str) -> Column:
    """Count the entries across all inner maps of a map of maps."""
    return total(transform(array_compact(map_values(nested_map)), size))
