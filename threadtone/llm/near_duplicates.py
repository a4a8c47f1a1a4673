"""Near-duplicate detection using similarity sketches, LSH banding and exact verification of full shingle sets.

Candidate pairs are never materialized as rows, and bucket sizes are not capped. Texts that share a bucket are shuffled
into *tiles*, groups small enough for one task, which emit a spanning forest of verified matches. There are three passes:

1. Each text is assigned to one tile, keyed by the smallest node in any of its buckets. This resolves nearly all groups.
2. Oversized buckets that still span several groups are hash-partitioned into tiles, which merges the fragments of a
   very large group at linear cost. Texts that share too few shingles with other groups to match any are then pruned.
3. In every unresolved bucket, each text is compared with all texts outside its group, one pair of blocks at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    isnull,
    least,
    left,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from threadtone.llm.batches import (
    to_list_array,
    map_groups,
    map_text,
    to_struct_array,
    text_or_empty,
)
from threadtone.llm.components import connected_components, merge_components
from threadtone.llm.frames import SideTable, unique_column_names
from threadtone.llm.shingles import (
    band_keys,
    shingle_sets,
    similarity_sketches,
    spanning_links,
)
from threadtone.sources.storage import materialize

# A tile's cost is quadratic in its number of texts, so this fixed overhead is added to each text's size.
_TEXT_OVERHEAD_BYTES = 2048
# Sentinel ``side`` for texts that share enough shingles to match some text, but cannot match each other.
_WEAK = -1
_MEMBER_COLUMNS = ("node", "weight", "home", "component", "side")


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of ``shingle_words``-word shingles have Jaccard similarity of at least ``percent``.

    Texts are compared if their sketches agree in any of ``bands`` bands of ``band_size`` values. With the defaults, the
    false negative rate at the threshold is about one in eight million. A tile holds two blocks of ``block_bytes``.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_size: int = 5
    block_bytes: int = 2 << 20


@dataclass(frozen=True)
class NearDuplicates:
    """Near-duplicate groups. ``grouped`` maps each ``digest`` with duplicates to its ``group`` and ``component_id``."""

    rows: DataFrame
    grouped: SideTable

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept`` per input row."""
        component_id = coalesce("component_id", "doc_id")
        is_kept = component_id.eqNullSafe(col("doc_id"))
        joined = self.grouped.join_to(self.rows, "digest", "doc_id", "left")
        return joined.select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            is_kept.alias("kept"),
        )

    def keep_first(self, docs: DataFrame) -> DataFrame:
        """Deduplicate the original input ``docs``, keeping exactly one row per group even if that row is repeated."""
        digest_col, group_col, first_id_col = unique_column_names(
            docs, "digest", "group", "first"
        )
        group_lookup = SideTable(
            self.grouped.rows.toDF(digest_col, group_col, first_id_col),
            self.grouped.size,
        )
        joined = group_lookup.join_to(
            docs.withColumn(digest_col, _digest()), digest_col, "doc_id", "left"
        )
        representatives = joined.filter(
            isnotnull(group_col) & col(first_id_col).eqNullSafe(col("doc_id"))
        ).dropDuplicates([group_col])
        return (
            joined.filter(col(group_col).isNull())
            .unionByName(representatives)
            .drop(digest_col, group_col, first_id_col)
        )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> NearDuplicates:
    """Group the rows of ``docs`` into connected components by full-text similarity.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one shingle forms a single
    shingle. Null, empty and blank texts match nothing. Matching depends only on text, so rows with duplicate ids are
    evaluated independently. Null ids sort last.
    """
    weight = (octet_length("text") + _TEXT_OVERHEAD_BYTES).alias("weight")
    sketches = docs.select(
        "doc_id", _digest().alias("digest"), weight, _sketch(config).alias("sketch")
    )
    rows = materialize(sketches.select("doc_id", "digest", "weight", "sketch.*"))
    nodes = materialize(
        rows.filter(col("n_shingles") > 0)
        .groupBy("digest", "weight", "buckets")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    members = _bucket_members(nodes)
    candidate_nodes = SideTable.store(
        nodes.join(members, "node", "left_semi").select("digest", "node")
    )
    texts = docs.select(
        "doc_id", _digest().alias("digest"), text_or_empty("text").alias("text")
    )
    candidates = materialize(
        candidate_nodes.join_to(texts, "digest", "doc_id")
        .select("node", "text")
        .distinct()
    )
    components = _Verifier(members, candidates, config).components()

    labelled_nodes = nodes.join(components, "node", "left").withColumn(
        "group", coalesce("component", "node")
    )
    groups = labelled_nodes.groupBy("group").agg(
        F.min("doc_id").alias("component_id"), F.sum("copies").alias("size")
    )
    duplicates = SideTable.store(groups.filter(col("size") > 1)).join_to(
        labelled_nodes, "group", "node"
    )
    return NearDuplicates(
        rows, SideTable.store(duplicates.select("digest", "group", "component_id"))
    )


def _digest() -> Column:
    return unhex(left(sha2(text_or_empty("text"), 256), lit(32)))


def _sketch(config: SimilarityConfig) -> Column:
    def sketch_texts(texts: pa.Array) -> pa.Array:
        shingles = shingle_sets(texts, config.shingle_words)
        keys = band_keys(
            similarity_sketches(shingles, config.bands * config.band_size), config.bands
        )
        return to_struct_array(
            n_shingles=shingles.sizes,
            buckets=to_list_array(keys.ravel(), np.full(len(texts), config.bands)),
        )

    return map_text("text", sketch_texts, "n_shingles long, buckets array<long>")


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, its ``first`` node, ``node`` and ``weight``, deduplicating buckets with identical members."""
    entries = nodes.select("node", "weight", explode("buckets").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.min("node").alias("first"), bit_xor(xxhash64("node")).alias("roster"))
        .filter(col("roster") != xxhash64("first"))
        .groupBy("first", "roster")
        .agg(F.min("bucket").alias("bucket"))
    )
    return materialize(
        SideTable.store(shared_buckets.drop("roster")).join_to(
            entries, "bucket", "node"
        )
    )


@dataclass(frozen=True)
class _Verifier:
    """Builds verified components from bucket ``members``. ``candidates`` holds the ``text`` of each member ``node``."""

    members: DataFrame
    candidates: DataFrame
    similarity: SimilarityConfig

    def components(self) -> DataFrame:
        initial_members = materialize(
            self.members.groupBy("node", "weight").agg(F.min("first").alias("bucket"))
        )
        bucket_totals = SideTable.store(
            initial_members.groupBy("bucket").agg(F.sum("weight").alias("total"))
        )
        singletons = initial_members.withColumn("component", col("node"))
        initial_assignments = SideTable.store(
            self._scatter(bucket_totals.join_to(singletons, "bucket", "node"))
        )
        components = connected_components(self._links(initial_assignments))

        members_with_tile = self.members.join(
            initial_assignments.rows.select(
                "node", xxhash64("bucket", "block").alias("home")
            ),
            "node",
        )
        members = _with_sides(members_with_tile, components)
        buckets = _find_unresolved_buckets(members)
        if oversized := self._crowded(buckets):
            assignments = SideTable.store(
                self._scatter(oversized.join_to(members, "bucket", "node"))
            )
            components = merge_components(components, self._links(assignments))
            members = _with_sides(members, components)
            buckets = _find_unresolved_buckets(members)
            if oversized := self._crowded(buckets):
                oversized_members, other_members = (
                    oversized.join_to(members, "bucket", "node", how)
                    for how in ("left_semi", "left_anti")
                )
                members = materialize(
                    other_members.unionByName(
                        self._thin_out(materialize(oversized_members))
                    )
                )
                buckets = _find_unresolved_buckets(members)
        if not buckets.size:
            return components
        pair_assignments = SideTable.store(
            self._block_pairs(self._pooled(members, buckets))
        )
        return merge_components(components, self._links(pair_assignments))

    def _crowded(self, buckets: SideTable) -> SideTable | None:
        """Return the buckets with more than one block of text outside their main side, or None if there are none."""
        oversized = buckets.rows.filter(
            col("total") - col("largest") > self.similarity.block_bytes
        )
        return SideTable(oversized, size) if (size := oversized.count()) else None

    def _pooled(self, members: DataFrame, buckets: SideTable) -> DataFrame:
        """Return the members of the unresolved ``buckets``, joined with their bucket statistics.

        A group collides in most bands with texts just below the threshold. Buckets with the same main side are
        therefore merged into one *pool*, holding that entire side and their other members, if that shuffles less text.
        """
        non_main_members = buckets.join_to(members, "bucket", "node").filter(
            col("side") != col("main")
        )
        pool_entries = non_main_members.select("main", *_MEMBER_COLUMNS).union(
            members.select("side", *_MEMBER_COLUMNS)
        )
        pooled_members = materialize(
            pool_entries.toDF("bucket", *_MEMBER_COLUMNS).distinct()
        )
        unpooled_buckets = buckets.rows.withColumns(
            {"pool": col("main"), "is_pool": lit(False)}
        )
        pooled_buckets = _find_unresolved_buckets(pooled_members).rows.withColumns(
            {"pool": col("bucket"), "is_pool": lit(True)}
        )
        shuffle_bytes = col("total") * ceil(
            (col("total") - col("largest")) / self.similarity.block_bytes
        ).cast("double")
        bytes_saved = F.sum(
            when(col("is_pool"), -shuffle_bytes).otherwise(shuffle_bytes)
        )
        options = unpooled_buckets.union(pooled_buckets)
        selected_buckets = options.join(
            options.groupBy("pool").agg((bytes_saved > 0).alias("is_pool")),
            ["pool", "is_pool"],
        )
        return SideTable.store(selected_buckets).join_to(
            members.unionByName(pooled_members), "bucket", "node"
        )

    def _scatter(self, members: DataFrame) -> DataFrame:
        """Hash-partition each bucket's members into as many tiles as its ``total`` weight requires."""
        block = _assign_block(ceil(col("total") / (2 * self.similarity.block_bytes)))
        return members.select(
            "node", "component", "bucket", *map(block.alias, ("block", "low", "high"))
        )

    def _block_pairs(self, members: DataFrame) -> DataFrame:
        """Assign blocks so that every pair of bucket members shares a tile, unless both are on the main side."""
        main_blocks = ceil(col("largest") / self.similarity.block_bytes)
        other_blocks = ceil(
            (col("total") - col("largest")) / self.similarity.block_bytes
        )
        is_main = col("side") == col("main")
        assignment = {
            "block": when(is_main, _assign_block(main_blocks)).otherwise(
                main_blocks + _assign_block(other_blocks)
            ),
            "low": when(is_main, main_blocks).otherwise(0),
            "high": main_blocks + other_blocks - 1,
        }
        fits_one_tile = col("total") <= 2 * self.similarity.block_bytes
        assignment_cols = (
            when(fits_one_tile, 0).otherwise(value).alias(name)
            for name, value in assignment.items()
        )
        return members.select("node", "component", "bucket", *assignment_cols)

    def _links(self, assignments: SideTable) -> DataFrame:
        """Return verified edges between components.

        Each ``node`` is replicated to the tiles that pair its ``block`` with every block from ``low`` to ``high``.
        """
        config = self.similarity

        def verify_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tile = pa.Table.from_batches(batches)
            shingles = shingle_sets(tile["text"].combine_chunks(), config.shingle_words)
            if edges := spanning_links(shingles, config.percent):
                src, dst = np.unique(
                    tile["component"].to_numpy()[np.array(edges)], axis=0
                ).T
                yield pa.record_batch({"one": src, "other": dst})

        tile_id = xxhash64(
            "bucket", least("block", "partner"), greatest("block", "partner")
        )
        partner_blocks = explode(sequence("low", "high"))
        replicated = assignments.join_to(self.candidates, "node", "node").withColumn(
            "partner", partner_blocks
        )
        tiles = replicated.select(tile_id.alias("tile"), "component", "text")
        return map_groups(
            tiles, "tile", verify_tile, "one long, other long", ["component"]
        )

    def _thin_out(self, members: DataFrame) -> DataFrame:
        """Prune members that cannot match another side, and put those that cannot match each other on one side.

        A shingle found on no other side lowers its text's similarity to every text on those sides. If such shingles use
        over half of the mismatch budget allowed by the threshold, the text can only match one that uses less than half.
        """
        shingle_words = self.similarity.shingle_words
        percent = self.similarity.percent

        def hash_shingles(texts: pa.Array) -> pa.Array:
            shingles = shingle_sets(texts, shingle_words)
            return to_list_array(shingles.elements.view(np.int64), shingles.sizes)

        texts = SideTable.store(members.select("node", "side").distinct()).join_to(
            self.candidates, "node", "node"
        )
        shingle_hash = explode_outer(map_text("text", hash_shingles, "array<long>"))
        node_shingles = texts.select("node", "side", shingle_hash.alias("shingle"))
        shared_shingles = (
            node_shingles.groupBy("shingle")
            .agg((F.min("side") != F.max("side")).alias("shared"))
            .filter("shared")
        )
        mismatch_budget = (100 - percent) * count("shared")
        mismatch_cost = percent * count_if(isnull("shared"))
        eligible_nodes = (
            SideTable.store(shared_shingles)
            .join_to(node_shingles, "shingle", "node", "left")
            .groupBy("node")
            .agg(
                (mismatch_cost <= mismatch_budget).alias("is_able"),
                (2 * mismatch_cost > mismatch_budget).alias("is_weak"),
            )
            .filter("is_able")
        )
        side = when(col("is_weak"), _WEAK).otherwise(col("side"))
        return (
            members.join(eligible_nodes, "node")
            .withColumn("side", side)
            .drop("is_able", "is_weak")
        )


def _with_sides(members: DataFrame, components: DataFrame) -> DataFrame:
    """Set each member's ``component`` and ``side``. Texts on the same ``side`` do not need to be compared."""
    component = coalesce("component", "node")
    labelled_members = (
        members.drop("component")
        .join(components, "node", "left")
        .withColumns({"component": component, "side": component})
    )
    return materialize(labelled_members.select("bucket", *_MEMBER_COLUMNS))


def _find_unresolved_buckets(members: DataFrame) -> SideTable:
    """Return the buckets whose members span multiple sides and multiple first-pass tiles (``home``).

    Each row has the bucket's ``total`` weight, its heaviest side (``main``) and that side's weight (``largest``).
    """
    buckets = (
        members.groupBy("bucket", "side")
        .agg(
            F.sum("weight").alias("largest"),
            F.min("home").alias("low"),
            F.max("home").alias("high"),
        )
        .groupBy("bucket")
        .agg(
            F.sum("largest").alias("total"),
            F.max(struct("largest", col("side").alias("main"))).alias("top"),
            ((count("*") > 1) & (F.min("low") != F.max("high"))).alias("is_open"),
        )
    )
    return SideTable.store(buckets.filter("is_open").select("bucket", "total", "top.*"))


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("bucket", "node"), n_blocks)
