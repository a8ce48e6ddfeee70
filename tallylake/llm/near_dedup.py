"""Group near-duplicate documents using LSH banding over HyperMinHash sketches.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no
   further work.
2. Nodes that match on a band of registers share a bucket. Each is compared only with the
   bucket's pivot (its smallest node): first by the collision-corrected Jaccard estimate and, if
   that passes, on the full sets. This connects a near-duplicate group in time linear in its size.
3. Buckets that still contain unconnected nodes are split into tiles of bounded weight, and pairs
   that could merge two groups are compared tile by tile. Bucket size is never capped, and no task
   emits more edges than it has nodes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tallylake.llm import identity, tasks
from tallylake.llm.similarity import (
    SKETCH_WITH_DIGEST_SCHEMA,
    SKETCH_WITH_SHINGLES_SCHEMA,
    JaccardMatcher,
)
from tallylake.operators.frames import deduplicate_by_key
from tallylake.operators.graphs import connected_components
from tallylake.operators.joins import broadcast_if_small, lookup
from tallylake.sources.storage import scratch_table

# Fixed overhead added to each node's shingle count, which bounds the number of nodes per tile.
_NODE_WEIGHT = 2000
_TILE_WEIGHT = 1_000_000

# Sentinel ``party`` value shared by all groups in a bucket that are too small for dedicated tiles.
_MIXED_LABELS = -1


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    least_percent: int = 80,
    tile_weight: int = _TILE_WEIGHT,
) -> DataFrame:
    """Assign each document to its connected component in the near-duplicate graph.

    Each ``text`` is split on ASCII whitespace, with A-Z lowercased, and converted to a set of
    shingles; a text shorter than the shingle size forms a single shingle. Every edge is verified
    on the full sets of 64-bit shingle hashes. The false negative rate for a pair exactly at the
    threshold is 1 in 100,000.

    Returns one row per input row. Texts that are null or have no words never match. Rows that
    share a ``doc_id`` are treated as separate documents, and ``component_id`` is null only if
    every id in the group is null. Other columns are ignored.

    Args:
        shingle_words: Number of words per shingle.
        least_percent: Minimum Jaccard similarity for an edge, as a percentage.
        tile_weight: Roughly half the number of shingles that a task compares at a time.

    Returns:
        ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group) and ``kept``
        (whether ``doc_id`` equals ``component_id``).
    """
    grouped = _with_canonical_rank(
        docs, JaccardMatcher(shingle_words, least_percent), tile_weight
    )
    return grouped.selectExpr(
        "doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "doc_id <=> keeper.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    least_percent: int = 80,
    tile_weight: int = _TILE_WEIGHT,
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept. If several rows share that id, only one is kept.
    """
    grouped = _with_canonical_rank(
        docs, JaccardMatcher(shingle_words, least_percent), tile_weight
    )
    duplicate_keys = broadcast_if_small(
        grouped.filter("has_others")
        .groupBy(*identity.DOCUMENT_KEY)
        .agg(
            bool_or(_document_rank() == col("keeper")).alias("is_keeper"),
            count("*").alias("rows"),
        )
        .filter("rows > 1 OR NOT is_keeper")
    )
    deduplicated = identity.join_on_document_key(docs, duplicate_keys, "left_anti")
    if not (repeated_canonical_keys := duplicate_keys.filter("is_keeper")).isEmpty():
        canonical_copies = identity.join_on_document_key(
            docs, repeated_canonical_keys, "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            deduplicate_by_key(canonical_copies, identity.DOCUMENT_KEY)
        )
    return deduplicated.select("row.*")


def find_candidate_groups(
    docs: DataFrame, within: str, shingle_words: int = 5, least_percent: int = 80
) -> DataFrame:
    """Transitively group documents that share an LSH band and a value of the ``within`` column.

    For each such value, the edges are a superset of those in ``find_near_duplicate_groups``.
    They are not verified, so no shingle sets are stored or shuffled, but texts with only about
    50% overlap may also be grouped. Use this to weight documents, not to drop them. Texts with
    no words are never grouped.

    Returns:
        One row per distinct text in a multi-row group: the ``content_hash`` of ``within`` and
        ``text``, a numeric ``group`` id, and the group's row count as ``group_size``.
    """
    texts = docs.select(*identity.key_columns((within, "text")), within, "text")
    sketch_fn = JaccardMatcher(shingle_words, least_percent).sketch_with_digest
    buckets = transform("buckets", lambda bucket: xxhash64(within, bucket)).alias(
        "buckets"
    )
    nodes = (
        tasks.with_arrow_columns(texts, sketch_fn, ["text"], SKETCH_WITH_DIGEST_SCHEMA)
        .filter("n_shingles > 0")
        .select(
            monotonically_increasing_id().alias("node"),
            *identity.DOCUMENT_KEY,
            "n_shingles",
            buckets,
        )
    )
    members = _get_bucket_members(scratch_table(nodes))
    components = _find_components(
        members.filter("node <> pivot").selectExpr("node AS a", "pivot AS b")
    )
    labelled = _relabel_by_component(
        members.select("node", "content_hash").distinct(), components, "node"
    )
    group_sizes = labelled.groupBy(col("label").alias("group")).agg(
        count("*").alias("group_size")
    )
    labels = labelled.groupBy("content_hash").agg(F.min("label").alias("group"))
    return lookup(labels, broadcast_if_small(group_sizes), "group", "inner")


def _with_canonical_rank(
    docs: DataFrame, matcher: JaccardMatcher, tile_weight: int
) -> DataFrame:
    """Return each document's key, shingle count and the rank of its group's canonical document."""
    sketches = _compute_sketches(docs, matcher)
    members = _get_bucket_members(sketches.filter("node = number AND n_shingles > 0"))
    shingle_sets = _build_candidate_shingle_sets(docs, members, matcher)
    pivot_components = _find_components(
        _find_pivot_edges(members, shingle_sets, matcher)
    )
    non_pivots = _relabel_by_component(
        members.filter("node <> pivot"), pivot_components, "node"
    )
    final_components = _find_components(
        _find_remaining_edges(non_pivots, shingle_sets, matcher, tile_weight)
    )

    labelled = _relabel_by_component(
        _relabel_by_component(sketches, pivot_components, "node"),
        final_components,
        "label",
    )
    groups = labelled.groupBy("label").agg(
        F.min(_document_rank()).alias("keeper"), count("*").alias("n")
    )
    canonical_ranks = broadcast_if_small(groups.filter("n > 1").drop("n"))
    return lookup(labelled, canonical_ranks, "label").select(
        *identity.DOCUMENT_KEY,
        "n_shingles",
        col("keeper").isNotNull().alias("has_others"),
        coalesce("keeper", _document_rank()).alias("keeper"),
    )


def _document_rank() -> Column:
    return struct(col("doc_id").isNull().alias("has_no_id"), *identity.DOCUMENT_KEY)


def _compute_sketches(docs: DataFrame, matcher: JaccardMatcher) -> DataFrame:
    """Return each document's key, sketch, row id (``number``) and ``node``.

    ``node`` is the smallest row id among documents with the same non-empty shingle set.
    """
    texts = docs.select(*identity.key_columns(), "text")
    sketch_fn = matcher.sketch_with_digest
    sketches = tasks.with_arrow_columns(
        texts, sketch_fn, ["text"], SKETCH_WITH_DIGEST_SCHEMA
    ).drop("text")
    materialized = scratch_table(
        sketches.withColumn("number", monotonically_increasing_id())
    )
    digest_groups = (
        materialized.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("number").alias("node"), count("*").alias("n"))
    )
    joined = lookup(
        materialized,
        broadcast_if_small(digest_groups.filter("n > 1").drop("n")),
        "digest",
    )
    return joined.withColumn("node", coalesce("node", "number"))


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of each multi-node bucket, with its smallest node as ``pivot``.

    Buckets with identical membership are deduplicated, keeping the one from the first band.
    """
    banded = nodes.select(
        "node", *identity.DOCUMENT_KEY, "n_shingles", explode("buckets").alias("bucket")
    )
    membership_hash = bit_xor(xxhash64("node")).alias("roster")
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), count("*").alias("n"), membership_hash)
        .filter("n > 1")
        .groupBy("pivot", "roster")
        .agg(F.min("bucket").alias("bucket"))
    )
    pivots = broadcast_if_small(shared_buckets.drop("roster"))
    return scratch_table(lookup(banded, pivots, "bucket", "inner"))


def _build_candidate_shingle_sets(
    docs: DataFrame, members: DataFrame, matcher: JaccardMatcher
) -> DataFrame:
    """Materialize sketches and shingle sets only for the nodes that share a bucket."""
    candidate_keys = broadcast_if_small(
        members.select(*identity.DOCUMENT_KEY, "node").distinct()
    )
    candidate_docs = identity.join_on_document_key(docs, candidate_keys, "inner")
    texts = deduplicate_by_key(candidate_docs.select("node", "row.text"), ["node"])
    shingle_sets = tasks.with_arrow_columns(
        texts, matcher.sketch_with_set, ["text"], SKETCH_WITH_SHINGLES_SCHEMA
    )
    return scratch_table(shingle_sets.drop("text"))


def _find_pivot_edges(
    members: DataFrame, shingle_sets: DataFrame, matcher: JaccardMatcher
) -> DataFrame:
    def filter_pairs(
        pairs: DataFrame, predicate: tasks.BatchFunction, *columns: str
    ) -> DataFrame:
        for side in ("a", "b"):
            features = shingle_sets.select(
                col("node").alias(side), struct(*columns).alias(f"of_{side}")
            )
            pairs = lookup(pairs, features, side, "inner")
        input_columns = [
            f"of_{side}.{column}" for column in columns for side in ("a", "b")
        ]
        evaluated = tasks.with_arrow_columns(
            pairs, predicate, input_columns, "passes boolean"
        )
        return evaluated.filter("passes").select("a", "b")

    candidates = members.selectExpr("node AS a", "pivot AS b").distinct()
    likely_matches = filter_pairs(
        candidates, matcher.estimate, "registers", "n_shingles"
    )
    return filter_pairs(likely_matches, matcher.verify, "shingles")


def _find_remaining_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    matcher: JaccardMatcher,
    tile_weight: int,
) -> DataFrame:
    """Find edges between distinct component labels that still share a bucket."""
    tile_plans = broadcast_if_small(_plan_bucket_tiles(members, tile_weight))
    eligible_tile_groups = F.filter(
        "parties", lambda group: group["party"].isin(col("label"), _MIXED_LABELS)
    )
    assigned_tile_group = array_max(eligible_tile_groups)
    assignments = (
        lookup(members, tile_plans, "bucket", "inner")
        .select(
            "bucket",
            "node",
            "label",
            assigned_tile_group.alias("own"),
            inline("parties"),
        )
        .filter((col("party") == _MIXED_LABELS) | (col("party") != col("own.party")))
        .withColumn("tile", xxhash64("own.party", pmod(xxhash64("node"), "own.tiles")))
        .withColumn("visited", explode(sequence(lit(0).cast("long"), col("tiles") - 1)))
        .withColumn("visited", xxhash64("party", "visited"))
        .selectExpr(
            *("bucket", "node", "label", "tile"),
            "xxhash64(least(tile, visited), greatest(tile, visited)) AS meeting",
            "tile = visited AS is_one_tile",
        )
    )
    tile_pair_rows = lookup(assignments, shingle_sets, "node", "inner").repartition(
        "bucket", "meeting"
    )
    sorted_rows = tile_pair_rows.sortWithinPartitions("bucket", "meeting")
    return tasks.map_partitions(sorted_rows, matcher.bridges, "a long, b long")


def _plan_bucket_tiles(members: DataFrame, tile_weight: int) -> DataFrame:
    """Compute the tile groups (``parties``) and their tile counts for each multi-label bucket.

    A label whose weight exceeds ``tile_weight`` gets a dedicated tile group, whose tiles do not
    need to be compared with each other.
    """
    label_weights = members.groupBy("bucket", "label").agg(
        F.sum(col("n_shingles") + _NODE_WEIGHT).alias("weight"),
        count("*").alias("nodes"),
    )
    tile_group = (
        when(col("weight") > tile_weight, col("label"))
        .otherwise(_MIXED_LABELS)
        .alias("party")
    )
    tile_groups = label_weights.groupBy("bucket", tile_group).agg(
        least(ceil(F.sum("weight") / tile_weight), F.sum("nodes")).alias("tiles"),
        count("*").alias("labels"),
    )
    tile_plans = tile_groups.groupBy("bucket").agg(
        collect_list(struct("party", "tiles")).alias("parties"),
        F.sum("labels").alias("labels"),
    )
    return tile_plans.filter("labels > 1").drop("labels")


def _find_components(edges: DataFrame) -> DataFrame:
    return broadcast_if_small(connected_components(edges))


def _relabel_by_component(
    df: DataFrame, components: DataFrame, node_column: str
) -> DataFrame:
    """Set ``label`` to the smallest node in the component containing each row's ``node_column``."""
    joined = lookup(df, components.withColumnRenamed("node", node_column), node_column)
    return joined.withColumn("label", coalesce("least", node_column)).drop("least")
