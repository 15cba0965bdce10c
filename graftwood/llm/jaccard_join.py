"""An exact Jaccard self-join on word shingles using signature trees, and near-duplicate removal built on it.

Identical sets are deduplicated before the join. Sets with the same anchor form a family, which is partitioned into
trees of bounded size. A dual-tree traversal returns one row per linked set rather than one per pair.

Prefix filtering prunes tree pairs before any tree is shuffled. With shingles sorted rarest first, the overlap of two
sets is bounded by the shingles from their first common one onward. Each root therefore stores its sets' rarest
shingles, each with the maximum candidate size that this bound allows. Two trees are compared only if they share such a
shingle and each has a set within the other's size bound, so documents that share only boilerplate produce no candidate
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from graftwood.folders import checkpoint, scratch_table
from graftwood.functions.names import column_named
from graftwood.limits import Limit
from graftwood.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    parent_indices,
    concat_ranges,
)
from graftwood.llm.batches import (
    Columns,
    to_record_batch,
    flatten_lists,
    to_list_array,
    map_groups,
)
from graftwood.llm.components import connected_components
from graftwood.llm.in_place import join_preserving_order
from graftwood.llm.shingles import max_candidate_size, min_overlap, shingle_sets
from graftwood.llm.signature_tree import (
    Leaves,
    links_between,
    links_within,
    label_components,
)
from graftwood.llm.tiles import tiled_join
from graftwood.operators.lookups import join_lookup

# Target shingle count per signature tree. Each set adds a fixed overhead of _SET_WEIGHT.
TREE_SHINGLES = Limit("spark.graftwood.llm.treeShingles", 2**19)
_SET_WEIGHT = 256
_BUNDLES_PER_TREE = 8
_ANCHOR_COLUMNS = ("close_anchor", "n_close", "leads")

_LINKS_SCHEMA = pa.schema(
    {"digest": pa.binary(), "linked_to": pa.binary(), "n_links": pa.int64()}
)
_LEAVES_SCHEMA = pa.schema(
    {
        "digests": pa.list_(pa.binary()),
        "copies": pa.list_(pa.int64()),
        "sizes": pa.list_(pa.int64()),
        "vocabulary": pa.binary(),
        "bits": pa.binary(),
    }
)
_TREE_KEY = ["family", "tree"]
_TREE_HEADER_COLUMNS = [*_TREE_KEY, "settled", "prefix"]
# Aggregates over a tree's sets whose prefix contains the shingle: the minimum set size, the maximum candidate size, and
# whether any set could match one at least as large as itself, assuming this is their first common shingle.
_PREFIX_SCHEMA = pa.schema(
    {
        "shingle": pa.int64(),
        "smallest": pa.int64(),
        "reach": pa.int64(),
        "leads": pa.bool_(),
    }
)
_TREES_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in _TREE_KEY),
        ("settled", pa.bool_()),
        ("prefix", pa.list_(pa.struct(_PREFIX_SCHEMA))),
        ("links", pa.list_(pa.struct(_LINKS_SCHEMA))),
        *_LEAVES_SCHEMA,
    ]
)


@dataclass(frozen=True)
class SimilaritySettings:
    """Two documents are linked if the Jaccard similarity of their ``width``-word shingles is at least ``percent``."""

    width: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and percent must be from 1 to 100"
            )


def jaccard_join(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    count_links: bool = True,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` and, optionally, ``n_links`` to other rows.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle width yields one shingle.
    A null or blank text has no shingles and no links. ``component_id`` is the minimum id in the connected component, or
    null if all its ids are null. Links depend only on the text, so duplicate rows are linked and a shared id has no
    effect. Texts are never truncated, so task memory grows with text length. Other columns are ignored.

    Counting links takes time proportional to the number of tree pairs in a cluster of distinct near duplicates. Without
    ``count_links``, a large cluster is first linked through a hub tree, and trees known to be connected are not
    compared.
    """
    clustered = _cluster_documents(
        docs.select(col(doc_id).alias("doc_id"), col(text).alias("text")),
        similarity,
        count_links,
    )
    return clustered.select(
        col("doc_id").alias(doc_id),
        "n_shingles",
        "component_id",
        *["n_links"] * count_links,
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row per connected component of :func:`jaccard_join`.

    The row with the smallest id is kept, with nulls last. Ties are broken by text hash and then by row hash, so only
    one of several duplicate rows remains. Rows without words belong to no component and are all kept. Only rows with a
    duplicate id and text are shuffled with all their columns; the rest are joined to their keep/drop flags in place.
    """
    key_columns = ["doc_id", "text_hash"]
    keyed = docs.select(
        col(doc_id).alias("doc_id"),
        xxhash64(text).alias("text_hash"),
        col(text).alias("text"),
        struct(*map(column_named, docs.columns)).alias("row"),
    )
    clustered = _cluster_documents(
        keyed.drop("row"), similarity, count_links=False
    ).filter(col("component").isNotNull())
    sort_key = struct(col("doc_id").isNull().alias("is_last"), *key_columns)
    member_counts = clustered.groupBy("component", *key_columns).count()
    keep_flags = (
        join_lookup(
            member_counts,
            clustered.groupBy("component").agg(F.min(sort_key).alias("best")),
            ["component"],
        )
        .withColumn("stays", sort_key.eqNullSafe(col("best")))
        .filter(~col("stays") | (col("count") > 1))
        .select(*key_columns, "stays")
    )
    flagged = join_preserving_order(keyed.drop("text"), (keep_flags, key_columns))
    deduplicated = (
        flagged.filter("stays")
        .groupBy(*key_columns)
        .agg(min_by("row", xxhash64(to_json("row"))).alias("row"))
    )
    return (
        flagged.filter(col("stays").isNull())
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _cluster_documents(
    docs: DataFrame, similarity: SimilaritySettings, count_links: bool
) -> DataFrame:
    """Return the rows without their text, adding ``n_shingles``, ``component``, ``component_id`` and ``n_links``."""
    with shingle_sets(docs, similarity.width, similarity.percent) as sets:
        doc_metadata = checkpoint(
            sets.drop("shingles", "anchor", *_ANCHOR_COLUMNS, "row_no")
        )
        classes = checkpoint(
            sets.filter(col("digest").isNotNull())
            .groupBy(
                "digest", "n_shingles", *_ANCHOR_COLUMNS, col("anchor").alias("family")
            )
            .agg(
                count("*").alias("copies"),
                F.min("doc_id").alias("first_id"),
                F.min("row_no").alias("row_no"),
            )
            .withColumns(
                {"weight": col("n_shingles") + _SET_WEIGHT, "settled": lit(False)}
            )
        )
        find_links = _all_links if count_links else _connecting_links
        links = find_links(sets, classes, similarity.percent)
    link_counts = links.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
    classes = checkpoint(
        _with_components(classes, links).join(link_counts, "digest", "left")
    )
    component_ids = classes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = join_lookup(classes, component_ids, ["component"]).select(
        "digest",
        "component",
        "component_id",
        (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
    )
    empty_docs = doc_metadata.filter(col("digest").isNull()).withColumns(
        {"component_id": col("doc_id"), "n_links": lit(0)}
    )
    return join_lookup(
        doc_metadata.filter(col("digest").isNotNull()), component_lookup, ["digest"]
    ).unionByName(empty_docs, True)


def _with_components(classes: DataFrame, links: DataFrame) -> DataFrame:
    components = connected_components(
        links.select("digest", "linked_to")
    ).withColumnRenamed("node", "digest")
    return classes.join(components, "digest", "left").withColumn(
        "component", coalesce("component", "digest")
    )


def _all_links(sets: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    with _materialize_trees(sets, classes, percent) as trees:
        return _traverse(trees, _candidate_pairs(trees), percent)


def _connecting_links(sets: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Return enough links to connect every component.

    Trees in large families are first compared through their hubs. Each resulting component larger than one tree becomes
    its own family, marked ``settled``: its trees are already connected and need not be compared with each other.
    """
    tree_capacity = TREE_SHINGLES.of(sets.sparkSession)

    def find_oversized_groups(df: DataFrame, key: str) -> DataFrame:
        return (
            df.groupBy(key)
            .agg(F.sum("weight").alias("total"))
            .filter(col("total") > tree_capacity)
        )

    large_families = checkpoint(find_oversized_groups(classes, "family"))
    if large_families.isEmpty():
        return _all_links(sets, classes, percent)
    with _materialize_trees(
        sets, join_lookup(classes, large_families, ["family"], "left_semi"), percent
    ) as trees:
        hub_links = _traverse(trees, _pairs_with_hubs(trees), percent)
    connected = checkpoint(_with_components(classes, hub_links))
    is_large_component = col("total").isNotNull()
    regrouped = join_lookup(
        connected, find_oversized_groups(connected, "component"), ["component"], "left"
    ).withColumns(
        {
            "settled": is_large_component,
            "family": when(is_large_component, xxhash64("component")).otherwise(
                col("family")
            ),
        }
    )
    return hub_links.union(_all_links(sets, regrouped, percent))


@contextmanager
def _materialize_trees(
    sets: DataFrame, classes: DataFrame, percent: int
) -> Iterator[DataFrame]:
    """Yield a temporary table of the signature trees for ``classes``, each with the links among its own sets.

    When a family spans several trees, the first trees are reserved for sets flagged ``leads``, so the remaining trees
    need not be compared with each other. Sets with the same close anchor are assigned in bundles, which co-locates them
    in few trees and limits the number of candidate pairs.
    """
    tree_capacity = TREE_SHINGLES.of(sets.sparkSession)
    is_leading = col("leads")
    weight = col("weight")
    tree_counts = (
        classes.groupBy("family")
        .agg(
            F.sum(weight).alias("total"),
            zeroifnull(F.sum(when(is_leading, weight))).alias("leading"),
        )
        .filter(col("total") > tree_capacity)
        .select(
            "family",
            ceil(col("leading") / tree_capacity).alias("n_leading"),
            ceil((col("total") - col("leading")) / tree_capacity).alias("n_other"),
        )
    )
    n_bundles = ceil(col("n_close") * weight * _BUNDLES_PER_TREE / tree_capacity)
    bundle_hash = xxhash64("close_anchor", pmod(xxhash64("digest"), n_bundles))
    bucket = when(is_leading, pmod(bundle_hash, "n_leading")).otherwise(
        col("n_leading") + pmod(bundle_hash, "n_other")
    )
    tree_id = zeroifnull(bucket).alias("tree")
    assignments = join_lookup(classes, tree_counts, ["family"], "left").select(
        "row_no", "copies", "family", "settled", tree_id
    )
    candidates = sets.filter(col("digest").isNotNull()).select(
        "row_no", "digest", "n_shingles", "shingles"
    )
    members = join_preserving_order(candidates, (assignments, ["row_no"])).filter(
        col("tree").isNotNull()
    )
    trees = map_groups(
        members,
        ["family", "tree"],
        lambda group: _build_tree(group, percent),
        _TREES_SCHEMA,
    )
    with scratch_table(trees, "signature-trees") as materialized:
        yield materialized


def _pairs_with_hubs(trees: DataFrame) -> DataFrame:
    """Pair each tree with its family's first tree (the hub), and pair the hubs of related families with each other.

    Near duplicates that lack their cluster's anchor form separate families. Unless they are connected in this pass, all
    their trees would later have to be compared with every tree in the main family.
    """
    roots = trees.select("family", struct(*_TREE_KEY).alias("root"))
    hubs = roots.groupBy("family").agg(F.min("root").alias("one"))
    spoke_pairs = (
        join_lookup(roots, hubs, ["family"])
        .select("one", col("root").alias("other"))
        .filter("one < other")
    )
    hub_trees = join_lookup(
        trees.select(*_TREE_HEADER_COLUMNS),
        hubs.select("one.family", "one.tree"),
        _TREE_KEY,
        "left_semi",
    )
    return spoke_pairs.union(_candidate_pairs(hub_trees))


def _candidate_pairs(trees: DataFrame) -> DataFrame:
    """Return the keys (``one``, ``other``) of distinct trees that pass the prefix filter and still need comparing.

    For each shingle, trees flagged ``leads`` are indexed by bucket (``camp``), and all trees probe that index. A
    ``settled`` family is already connected, so it gets a separate bucket that its own trees do not probe, and pairs
    within it are never generated. All other trees share one bucket.
    """
    bucket = struct(
        "settled", when(col("settled"), col("family")).otherwise(0).alias("family")
    )
    entries = trees.withColumn("camp", bucket).select(
        struct(*_TREE_KEY).alias("root"), "camp", inline("prefix")
    )
    shingle_flags = entries.groupBy("shingle").agg(
        ((count("*") > 1) & bool_or("leads")).alias("is_contested")
    )
    entries = checkpoint(
        join_lookup(
            entries,
            shingle_flags.filter("is_contested").select("shingle"),
            ["shingle"],
            "left_semi",
        )
    )
    bounds = struct("root", "smallest", "reach")
    index_side = entries.filter("leads").select("shingle", "camp", bounds.alias("host"))
    probe_side = entries.select("shingle", "camp", bounds.alias("guest"))
    if not entries.filter("camp.settled").isEmpty():
        replicated_probes = tiled_join(
            probe_side.drop("camp"), index_side.drop("host").distinct(), ["shingle"]
        )
        probe_side = replicated_probes.filter(
            "NOT camp.settled OR camp.family != guest.root.family"
        )
    return (
        tiled_join(index_side, probe_side, ["shingle", "camp"])
        .filter(
            "host.root != guest.root AND guest.smallest <= host.reach AND host.smallest <= guest.reach"
        )
        .select(
            least("host.root", "guest.root").alias("one"),
            greatest("host.root", "guest.root").alias("other"),
        )
        .distinct()
    )


def _traverse(trees: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Return the links within each tree and between the two trees of each pair."""
    pair_members = pairs.select(
        struct("one", "other").alias("pair"), inline(array("one", "other"))
    )
    replicated = _replicate_per_pair(
        trees.select(*_TREE_KEY, *_LEAVES_SCHEMA.names),
        checkpoint(pair_members.select(*_TREE_KEY, "pair")),
    )
    cross_tree_links = map_groups(
        replicated, ["pair"], lambda pair: _link_trees(pair, percent), _LINKS_SCHEMA
    )
    return checkpoint(trees.select(inline("links")).union(cross_tree_links))


def _replicate_per_pair(trees: DataFrame, pair_members: DataFrame) -> DataFrame:
    """Replicate each tree once for every ``pair`` it belongs to.

    A hub is paired with every tree in its family, which causes skew. To avoid making all n copies in one task, a tree
    is salted into sqrt(n) buckets (``relay``), each of which makes about sqrt(n) copies.
    """
    skewed_trees = (
        pair_members.groupBy(*_TREE_KEY)
        .agg(floor(sqrt(count("*"))).alias("n_relays"))
        .filter("n_relays > 1")
    )
    salted_pairs = (
        join_lookup(pair_members, skewed_trees, _TREE_KEY, "left")
        .groupBy(*_TREE_KEY, pmod(xxhash64("pair"), "n_relays").alias("relay"))
        .agg(collect_list("pair").alias("pairs"))
    )
    salted_trees = join_lookup(trees, salted_pairs, _TREE_KEY).repartition(
        *_TREE_KEY, "relay"
    )
    return salted_trees.select(*trees.columns, explode("pairs").alias("pair"))


def _build_tree(members: pa.Table, percent: int) -> Columns:
    shingles, lengths = flatten_lists(members["shingles"])
    sizes = np.asarray(members["n_shingles"])
    prefix = _build_prefix(shingles, lengths, sizes, percent)
    leaves, order = Leaves.arrange(shingles, lengths, sizes)
    digests = members["digest"].take(order).to_pylist()
    copies = np.asarray(members["copies"])[order]
    links = (
        _summarize_links(*np.nonzero(links_within(leaves, percent)), digests, copies)
        if len(digests) > 1
        else {}
    )
    return {name: members[name][:1] for name in ("family", "tree", "settled")} | {
        "prefix": to_list_array(prefix, np.array([len(prefix)])),
        "links": [list(zip(*links.values()))],
        "digests": [digests],
        "copies": [copies],
        "sizes": [leaves.sizes],
        "vocabulary": [leaves.vocabulary.tobytes()],
        "bits": [leaves.bits.tobytes()],
    }


def _build_prefix(
    shingles: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, percent: int
) -> pa.Array:
    """Build the ``_PREFIX_SCHEMA`` entries from each set's shared shingles, which must be sorted rarest first."""
    prefix_lengths = lengths - min_overlap(sizes, percent) + 1
    set_indices = parent_indices(prefix_lengths)
    positions = concat_ranges(0, prefix_lengths)
    prefix_shingles = shingles[lengths_to_offsets(lengths)[set_indices] + positions]
    order = np.argsort(prefix_shingles)
    set_sizes = sizes[set_indices[order]]
    max_sizes = max_candidate_size(
        set_sizes, (lengths[set_indices] - positions)[order], percent
    )
    run_starts = np.flatnonzero(is_run_start(prefix_shingles[order]))
    entries = {
        "shingle": prefix_shingles[order[run_starts]],
        "smallest": np.minimum.reduceat(set_sizes, run_starts),
        "reach": np.maximum.reduceat(max_sizes, run_starts),
        "leads": np.logical_or.reduceat(max_sizes >= set_sizes, run_starts),
    }
    return to_record_batch(_PREFIX_SCHEMA, entries).to_struct_array()


def _link_trees(pair: pa.Table, percent: int) -> Columns:
    left, right = pair.to_pylist()
    left_indices, right_indices = np.nonzero(
        links_between(_deserialize_leaves(left), _deserialize_leaves(right), percent)
    )
    copies = np.array(left["copies"] + right["copies"])
    return _summarize_links(
        left_indices,
        right_indices + len(left["digests"]),
        left["digests"] + right["digests"],
        copies,
    )


def _deserialize_leaves(tree: dict) -> Leaves:
    bits = np.frombuffer(tree["bits"], np.uint8).reshape(len(tree["sizes"]), -1)
    return Leaves(
        np.frombuffer(tree["vocabulary"], np.int64), bits, np.array(tree["sizes"])
    )


def _summarize_links(
    src: np.ndarray, dst: np.ndarray, digests: list[bytes], copies: np.ndarray
) -> Columns:
    """Return each linked set with its number of linked documents and the representative set of its component."""
    n_links = np.bincount(src, copies[dst], len(copies)) + np.bincount(
        dst, copies[src], len(copies)
    )
    linked_indices = np.flatnonzero(n_links)
    return {
        "digest": [digests[i] for i in linked_indices],
        "linked_to": [
            digests[i] for i in label_components(len(copies), src, dst)[linked_indices]
        ],
        "n_links": n_links[linked_indices].astype(np.int64),
    }
