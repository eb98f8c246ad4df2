"""Near-duplicate detection using DartMinHash LSH with exact verification.

1. Exact duplicates are removed, and each distinct text is hashed to one bucket per band.
2. Each bucket with multiple members picks its most connected member as its hub. Buckets with the
   same hub form a candidate group, so any two colliding documents share a group.
3. Each group is split into blocks of bounded size, and the hub is replicated to each block. Members
   similar to the hub join its class; only the others are compared with the rest of their block.
4. Each task emits at most one edge per document. Duplicate classes are the connected components.
5. If a multi-block group still contains multiple classes, shingle counts are used to prune members
   that overlap too little with other classes to match. The rest are compared across blocks.

Groups of duplicates and texts that share a template therefore take linear time. A candidate pair is
skipped only if it provably adds no link. Only the last step can be quadratic, when many texts are
just below the similarity threshold and have no unique shingles.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    first,
    floor,
    least,
    lit,
    log,
    min_by,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from chainsift.llm.corpus import TEXT_OVERHEAD, per_text, sanitize_text
from chainsift.llm.id_filter import split_by_ids
from chainsift.llm.kernels.arrays import distinct, mix64
from chainsift.llm.kernels.darts import WeightedSets
from chainsift.llm.kernels.words import Words, not_space
from chainsift.operators.graph import connected_components
from chainsift.operators.keyed import lookup
from chainsift.sources.folders import materialize

# Compute signatures in small chunks: even the shortest text needs a thousand DartMinHash darts.
_CHUNK_BYTES = 1 << 18

# Members with weights within about 2% of each other are binned together when pruning candidates.
_WEIGHT_STEP = 1.02

_EDGES_SCHEMA = "src bigint, dst bigint"
_SHARED_SHINGLES_SCHEMA = "hub bigint, block bigint, shingle array<bigint>"
_SHINGLE_COMPONENTS_SCHEMA = f"{_SHARED_SHINGLES_SCHEMA}, shard bigint, least array<bigint>, greatest array<bigint>"
_OVERLAP_BOUNDS_SCHEMA = "hub bigint, doc_id bigint, weight double, reach double"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Two texts match if the weighted Jaccard similarity of their shingles is at least ``threshold``.
    A shingle is ``shingle_words`` consecutive whitespace-separated words, case-folded and weighted
    by frequency. A shorter text is a single shingle. With the default ``bands`` and ``band_rows``,
    the LSH false negative rate is 1 in 17,000 at similarity 0.8, and 1 in four million at 0.85.
    Each task compares blocks of about ``block_bytes`` of text.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    seed: int = 0
    block_bytes: int = 1 << 19

    def _shingles(self, texts: pa.Array) -> WeightedSets:
        return WeightedSets.counting(
            *Words.caseless(texts, not_space).shingles(self.shingle_words)
        )

    def buckets(self, texts: pa.Array) -> pa.ListArray:
        signatures = self._shingles(texts).signatures(
            self.bands * self.band_rows, self.seed
        )
        keys = mix64(signatures.view(np.uint64)).reshape(-1, self.band_rows).sum(axis=1)
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * self.bands, keys.view(np.int64)
        )

    def links(self, block: pa.Table) -> pa.Table:
        """Return edges that merge the components of similar documents in a block.

        Documents are compared with the hub, then with each ``guest`` that didn't match the hub.
        """
        components = block["component"].to_numpy()
        similarities = self._shingles(block["text"].combine_chunks()).comparer()
        roots = components.copy()
        is_probe = block["guest"].to_numpy()

        def merge_similar(member: int) -> np.ndarray:
            is_similar = similarities(member) >= self.threshold
            roots[np.isin(roots, roots[is_similar])] = roots[is_similar].min()
            return is_similar

        for hub in np.flatnonzero(pc.equal(block["doc_id"], block["hub"])):
            is_probe = is_probe & ~merge_similar(hub)
        for probe in np.flatnonzero(is_probe):
            merge_similar(probe)
        return pa.table({"src": components, "dst": roots}).filter(components != roots)

    def holders(self, block: pa.Table) -> pa.Table:
        """Return a block's distinct shingles and their min and max component, grouped by shard."""
        shingles, _, doc_idx = self._shingles(block["text"].combine_chunks())
        shards = shingles % block["blocks"][0].as_py()
        shingle_components = (
            block.select(["hub", "block", "component"])
            .take(doc_idx)
            .append_column("shard", [shards.view(np.int64)])
            .append_column("shingle", [shingles.view(np.int64)])
            .group_by(["hub", "block", "shard", "shingle"], use_threads=False)
            .aggregate([("component", "min"), ("component", "max")])
            .rename_columns({"component_min": "least", "component_max": "greatest"})
        )
        return _collect_lists_by_key(shingle_components, ["hub", "block", "shard"])

    def reaches(self, block: pa.Table, shared_shingles: pa.Table) -> pa.Table:
        """Compute each member's ``weight`` and ``reach``, an upper bound on the weight of a match.

        A member can overlap with a text in another component only on ``shared_shingles``.
        """
        shingles, weights, doc_idx = self._shingles(block["text"].combine_chunks())
        is_shared = np.isin(
            shingles.view(np.int64), pc.list_flatten(shared_shingles["shingle"])
        )
        weight = np.bincount(doc_idx, weights)
        overlap = np.bincount(doc_idx, weights * is_shared)
        max_match_weight = np.ceil(overlap / self.threshold) + overlap - weight
        members = block.select(["hub", "doc_id"])
        return members.append_column("weight", [weight]).append_column(
            "reach", [max_match_weight]
        )


def _collect_lists_by_key(table: pa.Table, keys: list[str]) -> pa.Table:
    """Group by ``keys`` and collect every other column into a list."""
    renames = {f"{name}_list": name for name in table.column_names if name not in keys}
    grouped = table.group_by(keys, use_threads=False)
    return grouped.aggregate(
        [(name, "list") for name in renames.values()]
    ).rename_columns(renames)


def _find_shared_shingles(shard: pa.Table) -> pa.Table:
    """Return the shingles in a shard that occur in multiple components, grouped by block."""
    flattened = {
        name: pc.list_flatten(shard[name]) for name in ("shingle", "least", "greatest")
    }
    codes, unique_idx = distinct(flattened["shingle"].to_numpy())
    min_id = flattened["least"].to_numpy()
    max_id = flattened["greatest"].to_numpy()
    is_shared = (
        np.bincount(codes, (min_id != max_id) | (min_id != min_id[unique_idx][codes]))
        > 0
    )
    blocks = shard.select(["hub", "block"]).take(
        pc.list_parent_indices(shard["shingle"])
    )
    shared = blocks.append_column("shingle", flattened["shingle"]).filter(
        is_shared[codes]
    )
    return _collect_lists_by_key(shared, ["hub", "block"])


def _text_digest() -> Column:
    return unhex(sha2(sanitize_text(), 256)).alias("digest")


def _bucket_distinct_texts(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the ``digest``, minimum ``doc_id`` and LSH ``buckets`` of each distinct text."""
    buckets = per_text(config.buckets, "array<bigint>", chunk_bytes=_CHUNK_BYTES)
    return materialize(
        docs.select(
            col("doc_id").cast("bigint"), _text_digest(), buckets.alias("buckets")
        )
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), first("buckets").alias("buckets"))
    )


def _build_candidate_groups(distinct_docs: DataFrame) -> DataFrame:
    """Return a (``hub``, ``doc_id``) row for each candidate group member, including the hub."""
    doc_buckets = distinct_docs.select(
        "doc_id", explode("buckets").alias("bucket")
    ).dropna()
    shared_buckets = doc_buckets.groupBy("bucket").count().filter(col("count") > 1)
    collisions = materialize(lookup(doc_buckets, shared_buckets, ["bucket"], "inner"))
    hubs = (
        collisions.groupBy("doc_id")
        .agg(F.sum("count").alias("contacts"), collect_list("bucket").alias("buckets"))
        .withColumn("bucket", explode("buckets"))
        .groupBy("bucket")
        .agg(F.max(struct("contacts", "doc_id"))["doc_id"].alias("hub"))
    )
    return materialize(
        lookup(collisions, hubs, ["bucket"], "inner").select("hub", "doc_id").distinct()
    )


def _join_texts(groups: DataFrame, docs: DataFrame) -> DataFrame:
    candidate_docs = split_by_ids(
        docs.select(col("doc_id").cast("bigint"), "text"), groups
    )[0]
    texts = candidate_docs.groupBy("doc_id").agg(F.min(sanitize_text()).alias("text"))
    texts_with_size = texts.withColumn("size", octet_length("text") + TEXT_OVERHEAD)
    return materialize(groups.join(texts_with_size, "doc_id"))


def _count_blocks(
    members: DataFrame, output_col: str, config: SimilarityConfig
) -> DataFrame:
    num_blocks = ceil(F.sum("size") / config.block_bytes)
    return members.groupBy("hub").agg(least(num_blocks, count("*")).alias(output_col))


def _assign_blocks(members: DataFrame, block_col: str, replicate: Column) -> DataFrame:
    """Replace the block count in ``block_col`` with a block id hashed from ``doc_id``.

    Rows where ``replicate`` is true are copied to every block instead.
    """
    hashed_id = array(pmod(xxhash64("doc_id"), col(block_col)))
    all_ids = sequence(lit(0), col(block_col) - 1)
    return members.withColumn(
        block_col, explode(when(replicate, all_ids).otherwise(hashed_id))
    )


def _filter_multi_component_groups(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Keep multi-component groups, flagging members outside the hub's component as ``guest``."""
    labeled = members.join(
        components.withColumnRenamed("vertex", "doc_id"), "doc_id", "left"
    )
    labeled = labeled.withColumn("component", coalesce("component", "doc_id"))
    hub_component = F.max(when(col("doc_id") == col("hub"), col("component"))).alias(
        "home"
    )
    is_multi_component = (F.min("component") != F.max("component")).alias("several")
    groups = (
        labeled.groupBy("hub").agg(hub_component, is_multi_component).filter("several")
    )
    joined = lookup(labeled, groups, ["hub"], "inner")
    return joined.select(
        *labeled.columns, (col("component") != col("home")).alias("guest")
    )


def _prune_by_overlap_bound(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Keep the members that could match a member of another component.

    A pair can match only if each one's ``weight`` is at most the other's ``reach``. A group's
    shingles are counted in as many shards as it has blocks. Each block deduplicates its shingles
    before the shuffle.
    """
    assigned = _assign_blocks(
        members.withColumn("blocks", col("block")), "block", lit(False)
    )
    blocks = assigned.groupBy("hub", "block")
    shingles = blocks.applyInArrow(
        lambda block: config.holders(block), _SHINGLE_COMPONENTS_SCHEMA
    )
    shared_shingles = shingles.groupBy("hub", "shard").applyInArrow(
        _find_shared_shingles, _SHARED_SHINGLES_SCHEMA
    )
    bounds = materialize(
        blocks.cogroup(shared_shingles.groupBy("hub", "block")).applyInArrow(
            lambda block, shared: config.reaches(block, shared), _OVERLAP_BOUNDS_SCHEMA
        )
    )
    binned_bounds = (
        bounds.groupBy("hub", floor(log(_WEIGHT_STEP, "weight")))
        .agg(
            struct(
                F.min("weight").alias("weight"), F.max("reach").alias("reach")
            ).alias("best")
        )
        .groupBy("hub")
        .agg(collect_list("best").alias("partners"))
    )
    candidates = lookup(bounds, binned_bounds, ["hub"]).filter(
        exists(
            "partners",
            lambda p: (p.weight <= col("reach")) & (col("weight") <= p.reach),
        )
    )
    return members.join(candidates, ["hub", "doc_id"], "left_semi")


def _links_across_blocks(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Find edges by comparing each block of ``guest`` rows with every block in its group."""
    probes = members.filter("guest")
    block_counts = _count_blocks(members, "block", config).join(
        _count_blocks(probes, "visit", config), "hub"
    )

    def replicate(df: DataFrame, hash_col: str, fanout_col: str) -> DataFrame:
        joined = lookup(df.drop("block"), block_counts, ["hub"], "inner")
        return _assign_blocks(
            _assign_blocks(joined, hash_col, lit(False)), fanout_col, lit(True)
        )

    targets = members.withColumn("guest", lit(False))
    pairs = replicate(targets, "block", "visit").unionByName(
        replicate(probes, "visit", "block")
    )
    return pairs.groupBy("hub", "block", "visit").applyInArrow(
        lambda table: config.links(table), _EDGES_SCHEMA
    )


def _find_similarity_components(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of each ``vertex`` that matches another member of its group."""
    block_counts = _count_blocks(members, "block", config).filter(col("block") > 1)
    singletons = members.withColumns({"component": col("doc_id"), "guest": lit(True)})
    joined = lookup(singletons, block_counts, ["hub"]).fillna({"block": 1})
    blocks = _assign_blocks(joined, "block", col("doc_id") == col("hub")).groupBy(
        "hub", "block"
    )
    components = connected_components(
        blocks.applyInArrow(lambda table: config.links(table), _EDGES_SCHEMA)
    )

    unresolved = materialize(
        _filter_multi_component_groups(
            lookup(members, block_counts, ["hub"], "inner"), components
        )
    )
    if not unresolved.isEmpty():
        unresolved = materialize(_prune_by_overlap_bound(unresolved, config))
    if unresolved.filter("guest").isEmpty():
        return components
    merges = connected_components(_links_across_blocks(unresolved, config))
    relabeled = lookup(components, merges.toDF("component", "merged"), ["component"])
    relabeled = relabeled.select(
        "vertex", coalesce("merged", "component").alias("component")
    )
    return materialize(relabeled.union(merges.join(components, "vertex", "left_anti")))


def find_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the minimum id in its connected component.

    Null, empty and blank texts are duplicates of each other. Rows that share an id are treated as
    one document and compared using their lexicographically smallest text. A row with a null id only
    inherits the class of its exact duplicates, or gets a null class if none of them has an id.
    Texts are never truncated. Extra columns are ignored. Empty input produces empty output.
    """
    distinct_docs = _bucket_distinct_texts(docs, config)
    components = _find_similarity_components(
        _join_texts(_build_candidate_groups(distinct_docs), docs), config
    )
    class_ids = components.groupBy("component").agg(F.min("vertex").alias("class_id"))
    labeled = lookup(components, class_ids, ["component"], "inner").withColumnRenamed(
        "vertex", "doc_id"
    )
    classes = distinct_docs.join(labeled, "doc_id", "left").select(
        "digest", coalesce("class_id", "doc_id").alias("class_id")
    )
    return lookup(docs.select("doc_id", _text_digest()), classes, ["digest"]).drop(
        "digest"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id, unchanged, in each class from ``find_duplicate_classes``.

    If multiple rows share that id, one is kept. Rows with a null id can't be identified and are all
    kept. Only texts that are candidates for removal are shuffled.
    """
    is_canonical = bool_or(col("doc_id") == col("class_id")).alias("stays")
    classes = find_duplicate_classes(docs, config)
    id_stats = classes.groupBy("doc_id").agg(is_canonical, count("*").alias("n"))
    duplicate_ids = materialize(id_stats.filter(~col("stays") | (col("n") > 1)))
    duplicate_docs, passthrough_docs = split_by_ids(docs, duplicate_ids)
    deduplicated = (
        duplicate_docs.select("doc_id", struct("*").alias("document"))
        .groupBy("doc_id")
        .agg(min_by("document", xxhash64("document.text")).alias("document"))
        .join(duplicate_ids.filter(~col("stays")), "doc_id", "left_anti")
    )
    return passthrough_docs.union(deduplicated.select("document.*"))
