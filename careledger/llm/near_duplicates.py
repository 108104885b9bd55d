"""Near-duplicate detection with MinHash LSH, for duplicate clusters of any size.

1. Sketch every text and collapse texts with identical shingle sets into one node.
2. Treat nodes that share an LSH bucket as candidates. A bucket's head is its most central node, and its leader is
   the most central head among that node's buckets. Buckets with the same leader form one candidate group, so each
   text is shuffled about once instead of once per band.
3. Split each candidate group into task-sized blocks, replicating the leader to each. Filter pairs by signature
   and verify them on the full shingle sets. Each block emits only the edges needed to merge its components.
4. For groups with multiple blocks, run a second pass on members outside the largest component. Compare them with
   members that share a rare shingle and with members small enough to match without sharing one.
5. Compute connected components from the edges with the large-star/small-star algorithm.

Bucket sizes are not capped and candidate pairs are never materialised.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careledger.llm.columns import let, packed
from careledger.llm.minhash import (
    SimilarityConfig,
    buckets,
    merge_connected_groups,
    sketch,
)
from careledger.operators.components import connected_components
from careledger.operators.joins import (
    find_hot_keys_from_counts,
    lookup_join,
    salted_join,
    union_tables,
)
from careledger.operators.sieve import split_by_bloom_filter
from careledger.runtime.scratch import materialize, create_scratch_folder

# Target number of shingles per block. Each text adds a fixed overhead, which also bounds the texts per block.
BLOCK_SHINGLES = 1_000_000
SHINGLES_PER_TEXT = 1000

# In a multi-block candidate group, a shingle is rare if at most this fraction of the members (rounded up) contain it.
RARE_SHARE = 0.02

# Members of multi-block groups are also joined on size class. This is the ratio between consecutive classes.
SIZE_CLASS_RATIO = 1.02

CheckpointFn = Callable[[DataFrame, str], DataFrame]


def label_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Label each row with its component, returning only ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and rows with that id are marked as kept. Null
    texts and texts without words never match. Matching uses only the text, even if ids are duplicated or null; a
    component with only null ids gets a null ``component_id``. Texts are never truncated, and the similarity threshold
    is inclusive. Other input columns are ignored. Empty input returns an empty result.
    """
    rows = _with_representatives(docs, similarity, block_shingles)
    doc_id = F.col("identity.doc_id")
    component_id = F.col("keeper.doc_id")
    is_kept = doc_id.eqNullSafe(component_id)
    return rows.select(
        doc_id, "n_shingles", component_id.alias("component_id"), is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep exactly one row per ``label_near_duplicates`` component, plus all rows without words.

    The row with the smallest id is kept, nulls last. Ties are broken by text hash, and exact duplicates are reduced
    to one row. All input columns are preserved, regardless of their names.
    """
    non_empty = _with_representatives(docs, similarity, block_shingles).filter(
        "n_shingles > 0"
    )
    counts = non_empty.groupBy(
        "identity", (F.col("identity") == F.col("keeper")).alias("stays")
    ).count()
    duplicates = materialize(
        counts.filter("NOT stays OR count > 1").drop("count"), "surplus"
    )

    candidates, non_duplicates = split_by_bloom_filter(
        packed(docs, (), identity=_row_identity()), duplicates, "identity"
    )
    result = non_duplicates.unionByName(
        lookup_join(candidates, duplicates, ["identity"], "left_anti")
    )
    repeated_representatives = duplicates.filter("stays")
    if not repeated_representatives.isEmpty():
        deduplicated = lookup_join(
            candidates, repeated_representatives, ["identity"], "left_semi"
        ).dropDuplicates(["identity"])
        result = result.unionByName(deduplicated)
    return result.select("row.*")


def _row_identity() -> Column:
    """Build a composite key that distinguishes rows with duplicate or null ids. It sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("is_unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def _with_representatives(
    docs: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return each row's ``identity``, ``n_shingles`` and ``keeper``, the smallest identity in its component."""
    with create_scratch_folder(docs.sparkSession, "near-duplicates") as scratch:
        checkpoint = partial(materialize, within=scratch)
        texts = docs.select(_row_identity().alias("identity"), "text")
        sketched = texts.select(
            "identity", sketch(F.col("text"), similarity).alias("sketch")
        )
        sketches = checkpoint(sketched.select("identity", "sketch.*"), "sketches")
        by_fingerprint = sketches.filter("n_shingles > 0").groupBy(
            "fingerprint", "n_shingles"
        )
        nodes = by_fingerprint.agg(
            F.min("identity").alias("identity"), F.first("signature").alias("signature")
        )
        nodes = checkpoint(
            nodes.withColumn("node", F.monotonically_increasing_id()), "nodes"
        )

        members = _build_candidate_groups(nodes, similarity, checkpoint)
        candidate_keys = checkpoint(
            nodes.join(members, "node", "left_semi").select("identity", "node"),
            "wanted",
        )
        prefiltered, _ = split_by_bloom_filter(texts, candidate_keys, "identity")
        candidates = prefiltered.dropDuplicates(["identity"]).join(
            candidate_keys, "identity"
        )
        shingle_sets = candidates.select(
            "node",
            sketch(F.col("text"), similarity, with_shingles=True).alias("sketch"),
        )
        shingle_sets = checkpoint(
            shingle_sets.select("node", "sketch.signature", "sketch.shingles"), "sets"
        )
        components = _CandidateMatcher(
            shingle_sets, similarity, block_shingles, checkpoint
        ).components(members)

        labelled = checkpoint(
            _with_component_labels(
                nodes.select("node", "fingerprint", "identity"), components
            ),
            "labelled",
        )
        representatives = labelled.groupBy("label").agg(
            F.min("identity").alias("keeper")
        )
        lookup = lookup_join(
            labelled, representatives, ["label"], "inner", ["node"]
        ).select("fingerprint", "keeper")
        joined = lookup_join(
            sketches.drop("signature", "shingles"),
            lookup,
            ["fingerprint"],
            spread_by=["identity"],
        )
        representative = F.coalesce("keeper", "identity").alias("keeper")
        return materialize(
            joined.select("identity", "n_shingles", representative), "rows"
        )


def _build_candidate_groups(
    nodes: DataFrame, similarity: SimilarityConfig, keep: CheckpointFn
) -> DataFrame:
    """Return ``leader`` and ``node`` rows such that any two nodes in the same LSH bucket share a leader."""
    banded = nodes.select(
        "node",
        "n_shingles",
        F.explode(buckets(F.col("signature"), similarity)).alias("bucket"),
    )
    shared_buckets = keep(
        banded.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    join_on_bucket = partial(
        salted_join, keys=["bucket"], how="inner", spread_by=["node"]
    )
    hot_keys = find_hot_keys_from_counts(shared_buckets, ["bucket"], "count")
    centrality = F.sum("count").over(Window.partitionBy("node"))
    prefiltered, _ = split_by_bloom_filter(banded, shared_buckets, "bucket")
    ranked = keep(
        join_on_bucket(prefiltered, shared_buckets, hot_left=hot_keys).withColumn(
            "centrality", centrality
        ),
        "ranked",
    )
    rank_key = F.struct("centrality", "node")
    heads = ranked.groupBy("bucket").agg(F.max(rank_key).alias("head"))
    with_heads = keep(
        join_on_bucket(ranked, heads, hot_left=hot_keys)
        .drop("bucket", "count")
        .distinct(),
        "headed",
    )
    leaders = (
        with_heads.groupBy(rank_key).agg(F.max("head").node).toDF("head", "leader")
    )
    return keep(
        lookup_join(with_heads, leaders, ["head"], "inner", ["node"])
        .drop("head")
        .distinct(),
        "members",
    )


def _with_component_labels(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return (
        nodes.join(components, "node", "left")
        .withColumn("label", F.coalesce("component", "node"))
        .drop("component")
    )


class _CandidateMatcher:
    """Finds matches within candidate groups, given the full shingle sets of all members."""

    def __init__(
        self,
        shingle_sets: DataFrame,
        similarity: SimilarityConfig,
        block_shingles: int,
        keep: CheckpointFn,
    ):
        self.sets = shingle_sets
        self.similarity = similarity
        self.keep = keep
        self.blocks_needed = F.least(
            F.ceil(F.sum(F.col("n_shingles") + SHINGLES_PER_TEXT) / block_shingles),
            F.count("*"),
        )

    def components(self, members: DataFrame) -> DataFrame:
        """Return the ``component`` of each ``node`` that has at least one match."""
        size_aggs = [self.blocks_needed.alias("blocks"), F.count("*").alias("members")]
        group_sizes = self.keep(members.groupBy("leader").agg(*size_aggs), "blocks")
        members = lookup_join(members, group_sizes, ["leader"], "inner", ["node"])
        block_id = F.explode(
            F.when(
                F.col("node") == F.col("leader"), _all_block_ids("blocks")
            ).otherwise(F.array(_assigned_block_id("blocks")))
        )
        block_rows = members.withColumn("block", block_id).withColumn(
            "label", F.col("node")
        )
        block_rows = lookup_join(
            block_rows, self.sets, ["node"], "inner", spread_by=["block"]
        )
        components = connected_components(
            self._links(
                _with_join_roles(block_rows, asks=True, answers=True), "leader", "block"
            )
        )
        if group_sizes.filter("blocks > 1").isEmpty():
            return components
        multi_block_members = self.keep(
            _with_component_labels(
                members.filter("blocks > 1").drop("blocks"), components
            ),
            "crowd",
        )
        return connected_components(
            components.union(self._links_between_blocks(multi_block_members))
        )

    def _links_between_blocks(self, members: DataFrame) -> DataFrame:
        """Match probe rows against build rows in each ``cell``, partitioning large cells into a grid of blocks."""
        cell_keys = ["leader", "cell"]
        shingle_sets = self.keep(
            split_by_bloom_filter(self.sets, members, "node")[0], "crowd-sets"
        )
        rare_counts = self._rare_shingles(members, shingle_sets)
        by_shingle = members.join(
            rare_counts.filter("owners > 1").select("node", *cell_keys),
            ["leader", "node"],
        )
        build_rows = members.withColumn(
            "cell", _size_class(F.col("n_shingles"))
        ).unionByName(by_shingle)
        probe_rows = self.keep(self._guests(members, rare_counts), "guests")
        build_blocks = build_rows.groupBy(*cell_keys).agg(
            self.blocks_needed.alias("host_blocks")
        )
        probe_blocks = probe_rows.groupBy(*cell_keys).agg(
            self.blocks_needed.alias("guest_blocks")
        )
        grids = self.keep(build_blocks.join(probe_blocks, cell_keys), "grids")

        def assign_blocks(
            df: DataFrame, partition_col: str, replicate_col: str
        ) -> DataFrame:
            with_grid = lookup_join(df, grids, cell_keys, "inner", ["node"])
            return with_grid.withColumn(
                partition_col, _assigned_block_id(partition_col)
            ).withColumn(replicate_col, F.explode(_all_block_ids(replicate_col)))

        probe_side = _with_join_roles(
            assign_blocks(probe_rows, "guest_blocks", "host_blocks"),
            asks=True,
            answers=False,
        )
        build_side = _with_join_roles(
            assign_blocks(build_rows, "host_blocks", "guest_blocks"),
            asks=False,
            answers=True,
        )
        block_rows = probe_side.unionByName(build_side).join(shingle_sets, "node")
        return self._links(block_rows, *cell_keys, "guest_blocks", "host_blocks")

    def _rare_shingles(self, members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Count each member's rare shingles per ``cell``. Shingles found in the same set of members share a cell."""
        exploded = members.join(shingle_sets, "node").withColumn(
            "shingle", F.explode(let(F.col("shingles"), _group_scoped_shingle_keys))
        )
        frequencies = exploded.groupBy("shingle", "members").agg(
            F.count("*").alias("owners"), F.bit_xor(F.xxhash64("node")).alias("cell")
        )
        rare = self.keep(
            frequencies.filter(
                F.col("owners") <= F.ceil(F.col("members") * RARE_SHARE)
            ).drop("members"),
            "rare",
        )
        prefiltered, _ = split_by_bloom_filter(
            exploded.select("leader", "node", "shingle"), rare, "shingle"
        )
        grouped = lookup_join(
            prefiltered, rare, ["shingle"], "inner", ["node"]
        ).groupBy("leader", "node", "owners", "cell")
        return self.keep(grouped.count(), "stakes")

    def _guests(self, members: DataFrame, rare_counts: DataFrame) -> DataFrame:
        """Return probe rows: members outside their group's largest component, once per cell that may hold a match.

        This is prefix filtering. At Jaccard threshold t, a match needs an overlap of t / (1 + t) of the combined set
        sizes, so the more of a member's shingles a candidate lacks, the smaller it must be. Rare-shingle cells are
        probed rarest first, until no feasible size remains for a candidate outside the probed cells. If feasible
        sizes remain after the last cell, their size classes are probed too.
        """
        member_keys = ["leader", "node"]
        percent = self.similarity.percent
        size = F.col("n_shingles")
        min_size = F.ceil(size * percent / 100)
        max_size = (
            F.floor((size - F.coalesce("lacked", F.lit(0))) * (100 + percent) / percent)
            - size
        )

        component_sizes = members.groupBy("leader", "label").count().groupBy("leader")
        largest_components = self.keep(
            component_sizes.agg(F.max(F.struct("count", "label")).label.alias("label")),
            "largest",
        )
        probe_members = lookup_join(
            members, largest_components, ["leader", "label"], "left_anti", ["node"]
        )

        prefix_window = (
            Window.partitionBy(*member_keys)
            .orderBy("owners", "cell")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_counts = rare_counts.withColumn(
            "lacked", F.sum("count").over(prefix_window)
        ).filter("owners > 1")
        by_shingle = probe_members.join(prefix_counts, member_keys).filter(
            min_size <= max_size
        )
        with_totals = probe_members.join(
            rare_counts.groupBy(*member_keys).agg(F.sum("count").alias("lacked")),
            member_keys,
            "left",
        )
        size_classes = F.explode(
            F.sequence(_size_class(min_size), _size_class(max_size))
        )
        by_size = with_totals.filter(min_size <= max_size).withColumn(
            "cell", size_classes
        )
        return union_tables(by_shingle, by_size).select(*members.columns, "cell")

    def _links(self, block_rows: DataFrame, *block_keys: str) -> DataFrame:
        percent = self.similarity.percent
        min_agreement = self.similarity.min_agreement

        def merge(block: pa.Table) -> pa.Table:
            return merge_connected_groups(block, percent, min_agreement)

        return block_rows.groupBy(*block_keys).applyInArrow(
            merge, "label long, merged_into long"
        )


def _with_join_roles(df: DataFrame, asks: bool, answers: bool) -> DataFrame:
    return df.withColumns({"asks": F.lit(asks), "answers": F.lit(answers)})


def _group_scoped_shingle_keys(shingles: Column) -> Column:
    """Unpack a binary shingle set into an array of hash keys scoped to the group's ``leader``."""
    offsets = F.sequence(F.lit(1), F.length(shingles), F.lit(8))
    return F.transform(
        offsets, lambda offset: F.xxhash64("leader", F.substring(shingles, offset, 8))
    )


def _assigned_block_id(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), block_count_col)


def _all_block_ids(block_count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(block_count_col) - 1)


def _size_class(size: Column) -> Column:
    return F.floor(F.log(SIZE_CLASS_RATIO, size))
