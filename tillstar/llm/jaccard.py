"""Exact Jaccard similarity join on word shingles, using prefix filters under multiple global orderings.

Under any global ordering, two similar sets must share a shingle in their prefixes. Rong et al.,
"Efficient and Scalable Processing of String Similarity Join" (2013), intersect this filter across
several orderings before verifying a pair. The orderings used here are:

1. Shingles in a fixed slice of the hash range that are unique to one document, then the rest. This
   is cheap to count and prunes most documents, so their sets are never shuffled.
2. Ascending exact frequency. These prefixes determine which sets are compared in the same task.
3. Two permutations of the hashes, applied to each pair within the task.

The full list of pairs is never materialized. Identical sets are deduplicated, and tasks return only
spanning links or counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    nullif,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillstar.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    NULL_ID_SENTINEL,
    join_findings,
    select_keyed_texts,
    unused_column_prefix,
)
from tillstar.llm.shingles import Tile, prefix_length, iter_shingle_sets
from tillstar.llm.words import iter_text_batches
from tillstar.operators.graphs import connected_components
from tillstar.operators.joins import balanced_join
from tillstar.storage.scratch import Workspace, materialize

# Fraction of shingles covered by the first ordering's hash slice, beyond what a prefix requires.
_SLICE_MARGIN = Fraction(15, 100)

# Fixed overhead per set, measured in shingles. This bounds the number of pairs per task.
_SET_OVERHEAD_COST = 800

_LINK_ARROW_SCHEMA = pa.schema(
    {"a": pa.int64(), "b": pa.int64(), "similarity": pa.float64()}
)


@dataclass(frozen=True)
class JaccardJoinResult:
    """The result of `jaccard_join`.

    `links` holds verified id pairs (`a`, `b`, `similarity`). It does not list every similar pair,
    but any two similar documents are connected by a path.
    """

    docs: DataFrame
    classes: DataFrame
    links: DataFrame

    def labelled(self) -> DataFrame:
        """Return the documents with `n_shingles`, `component_id` (minimum connected id) and `n_links`, if counted."""
        label_cols = [name for name in self.classes.columns if name not in KEY_COLUMNS]
        return join_findings(
            self.docs,
            self.classes,
            lambda cols: {name: cols[name] for name in label_cols},
        )

    def deduplicated(self) -> DataFrame:
        """Return the documents with the minimum id in each component, plus those with a null id."""
        flag_col = unused_column_prefix(self.docs, "surplus")
        duplicates = self.classes.where("component_id != doc").select(KEY_COLUMNS)
        flagged = join_findings(
            self.docs, duplicates, lambda cols: {flag_col: cols["doc"].isNotNull()}
        )
        return flagged.where(~col(flag_col)).drop(flag_col)


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 250_000,
    count_links: bool = False,
) -> JaccardJoinResult:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Words are split on ASCII whitespace, with A-Z lowercased; shingles are compared by 64-bit hash.
    A text with too few words forms a single shingle. A text that is null or has no words has no
    shingles and is never linked. A task holds about twice `block_shingles` shingles, or a few
    whole sets.

    `count_links` adds `n_links`, the exact number of other documents similar to each one, counting
    duplicate rows once. This requires comparing every pair of distinct near-duplicates, so it is
    quadratic in the cluster size, whereas finding only the components is linear.

    The threshold is inclusive. Rows with the same id share a component, so duplicate rows are kept
    or dropped together. A row with a null id is never linked and has a null component. Other
    columns pass through, and empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    with Workspace(docs.sparkSession, "jaccard", release_shuffles=True) as workspace:
        sets = workspace.store(
            _sets(select_keyed_texts(docs), shingle_words, exact_threshold)
        )
        candidates = sets.where("digest IS NOT NULL")
        unique_sets = workspace.store(
            candidates.groupBy("digest").agg(
                F.min("doc").alias("doc"), first("shingles").alias("shingles")
            )
        )
        ranked = workspace.store(
            _rank_shingles_by_frequency(unique_sets, exact_threshold, workspace)
        )
        assignments = _assign_cells(ranked, exact_threshold, workspace)
        members = workspace.store(assignments.drop("place").distinct())

        block_counts = members.groupBy("cell").agg(
            ceil(F.sum("weight") / block_shingles).alias("blocks")
        )
        split_cells, n_split_cells = workspace.store_counted(
            block_counts.where("blocks > 1")
        )
        verified_links = _find_verified_links(
            _assign_blocks(members, split_cells), ranked, exact_threshold
        )
        links = materialize(
            verified_links.union(_link_exact_duplicates(candidates, unique_sets)),
            "links",
        )
        components = connected_components(links)
        if n_split_cells:
            split_members = _with_component_labels(
                members.join(split_cells.select("cell"), "cell"), components
            )
            tiles = _build_block_pairs(
                workspace.store(split_members), block_shingles, workspace
            )
            cross_block_links = materialize(
                _find_verified_links(tiles, ranked, exact_threshold), "links"
            )
            if not cross_block_links.isEmpty():
                links = links.union(cross_block_links)
                components = connected_components(
                    components.toDF("a", "b").union(cross_block_links.select("a", "b"))
                )

        doc_stats = sets.select(*KEY_COLUMNS, "n_shingles", "digest").distinct()
        if count_links:
            digest_counts = workspace.store(
                doc_stats.where("digest IS NOT NULL").groupBy("digest").count()
            )
            doc_stats = _with_link_counts(
                doc_stats,
                digest_counts,
                _count_neighbours(
                    assignments, split_cells, ranked, digest_counts, exact_threshold
                ),
                workspace,
            )
        labelled = _with_component_labels(doc_stats.drop("digest"), components)
        classes = labelled.withColumn(
            "component_id", nullif("component", lit(NULL_ID_SENTINEL))
        ).drop("component")
        return JaccardJoinResult(docs, materialize(classes, "classes"), links)


def _sets(texts: DataFrame, shingle_words: int, threshold: Fraction) -> DataFrame:
    """Compute `n_shingles` per row, plus `shingles` and `digest` unless the first ordering prunes the row."""
    slice_end = np.uint64(min(int((1 - threshold + _SLICE_MARGIN) * 2**64), 2**64 - 1))

    def extract_slice_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in iter_text_batches(batch["text"]):
                sliced_sets = [
                    shingles[shingles <= slice_end]
                    for shingles in iter_shingle_sets(chunk, shingle_words)
                ]
                yield pa.record_batch(
                    {
                        "owner": batch["owner"][rows],
                        "shingles": _to_arrow_lists(sliced_sets),
                    }
                )

    def build_full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in iter_text_batches(batch["text"]):
                sets = list(iter_shingle_sets(chunk, shingle_words))
                sizes = np.array([len(shingles) for shingles in sets])
                prune_mask = batch["private"][rows].fill_null(
                    0
                ).to_numpy() >= prefix_length(sizes, threshold)
                prune_mask |= (sizes == 0) | (
                    batch["doc"][rows].to_numpy() == NULL_ID_SENTINEL
                )
                candidate_sets = [
                    None if is_pruned else shingles
                    for shingles, is_pruned in zip(sets, prune_mask)
                ]
                digests = [
                    None if shingles is None else xxhash.xxh3_128_digest(shingles)
                    for shingles in candidate_sets
                ]
                yield pa.record_batch(
                    {name: batch[name][rows] for name in KEY_COLUMNS}
                    | {"n_shingles": sizes, "digest": pa.array(digests, pa.binary())}
                    | {"shingles": _to_arrow_lists(candidate_sets)}
                )

    keyed_texts = texts.withColumn("owner", xxhash64(*KEY_COLUMNS))
    unique_shingle_counts = (
        keyed_texts.select("owner", "text")
        .mapInArrow(extract_slice_shingles, "owner long, shingles array<long>")
        .select("owner", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("owners"), F.max("owner").alias("owner"))
        .where("owners = 1")
        .groupBy("owner")
        .agg(count("*").alias("private"))
    )
    schema = f"{KEY_SCHEMA}, n_shingles long, digest binary, shingles array<long>"
    return keyed_texts.join(
        unique_shingle_counts.hint("shuffle_hash"), "owner", "left"
    ).mapInArrow(build_full_sets, schema)


def _to_arrow_lists(sets: list[np.ndarray | None]) -> pa.Array:
    return pa.array(
        [None if shingles is None else shingles.view(np.int64) for shingles in sets],
        pa.list_(pa.int64()),
    )


def _link_exact_duplicates(sets: DataFrame, unique_sets: DataFrame) -> DataFrame:
    """Link the lowest-id document for each shingle set to every other document with the same set."""
    all_docs = sets.selectExpr("digest", "doc AS b")
    canonical_docs = unique_sets.selectExpr("digest", "doc AS a")
    joined = balanced_join(
        all_docs,
        canonical_docs,
        "digest",
        "inner",
        ["b"],
        unique="right",
        trust_size=False,
    )
    return joined.where("a != b").selectExpr("a", "b", "1D AS similarity")


def _rank_shingles_by_frequency(
    sets: DataFrame, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Sort each set's `shared` shingles by ascending frequency and count those in its prefix (`in_prefix`).

    Sets with no shared shingle in their prefix are dropped.
    """
    postings = sets.selectExpr(
        "digest", "doc", "bigint(size(shingles)) AS size", "shingles"
    ).select("digest", "doc", "size", explode("shingles").alias("shingle"))
    frequencies = workspace.store(
        postings.groupBy("shingle").count().where("count > 1")
    )
    distance_numerator = threshold.denominator - threshold.numerator
    return (
        postings.join(frequencies, "shingle")
        .groupBy("digest", "doc", "size")
        .agg(sort_array(collect_list(struct("count", "shingle"))).alias("ranked"))
        .selectExpr(
            "digest",
            "doc",
            "size",
            "ranked.shingle AS shared",
            f"size * {distance_numerator} div {threshold.denominator} + 1 - (size - size(ranked)) AS in_prefix",
            "if(size > size(ranked), size - size(ranked), -ranked[0].count) AS oddity",
        )
        .where("in_prefix > 0")
    )


def _assign_cells(
    ranked: DataFrame, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Assign sets to cells so that similar sets are co-located in the `cell` of their first common shingle.

    Each shingle maps to the cell of its pivot: the most typical set with that shingle in its prefix.
    Near-duplicates are then compared in one or two cells rather than once per shared shingle. A
    positional filter skips an assignment if too few shingles remain from that position to match
    even the smallest other set. Returns one row for each position (`place`) in a set's shared
    shingles that assigns it to a cell.
    """
    prefix_shingles = posexplode(
        F.slice("shared", 1, col("in_prefix").cast("int"))
    ).alias("place", "shingle")
    postings = ranked.select(
        "digest",
        "doc",
        "oddity",
        "size",
        size("shared").alias("sharing"),
        prefix_shingles,
    )
    pivot_digest = F.min(struct("oddity", "digest"))["digest"].alias("cell")
    pivots = postings.groupBy("shingle").agg(
        count("*").alias("sets"), F.min("size").alias("smallest"), pivot_digest
    )
    n_remaining = (col("sharing") - col("place")).cast("long")
    can_match = (
        n_remaining * threshold.denominator
        >= (col("size") + col("smallest") - n_remaining) * threshold.numerator
    )
    assignments = postings.join(
        workspace.store(pivots.where("sets > 1")), "shingle"
    ).where(can_match)
    return assignments.select(
        "cell",
        "digest",
        "doc",
        "place",
        (col("size") + _SET_OVERHEAD_COST).alias("weight"),
    )


def _assign_blocks(members: DataFrame, split_cells: DataFrame) -> DataFrame:
    """Hash-partition each cell's sets into blocks, replicating the cell's pivot set to every block."""
    n_blocks = coalesce("blocks", lit(1))
    is_pivot = col("digest") == col("cell")
    block_ids = when(is_pivot, sequence(lit(0), n_blocks - 1)).otherwise(
        array(_block_id(n_blocks))
    )
    return members.join(split_cells, "cell", "left").select(
        "cell",
        "digest",
        col("doc").alias("component"),
        is_pivot.alias("leads"),
        explode(block_ids).alias("tile"),
    )


def _build_block_pairs(
    members: DataFrame, block_shingles: int, workspace: Workspace
) -> DataFrame:
    """Build block pairs to compare the sets of a split cell that are still in different components.

    The cell's largest component need not be compared with itself, so the cost scales with the
    number of sets outside it.
    """
    largest = F.max(struct("weight", "component"))
    block_counts = (
        members.groupBy("cell", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("cell")
        .agg(
            largest["component"].alias("main"),
            ceil(largest["weight"] / block_shingles).alias("main_blocks"),
            ceil((F.sum("weight") - largest["weight"]) / block_shingles).alias(
                "stray_blocks"
            ),
        )
    )
    is_main = col("component") == col("main")
    n_other_blocks = col("stray_blocks")
    n_blocks = n_other_blocks + col("main_blocks")
    block_id = when(is_main, n_other_blocks + _block_id(col("main_blocks"))).otherwise(
        _block_id(n_other_blocks)
    )
    partner_blocks = sequence(
        lit(0), when(is_main, n_other_blocks).otherwise(n_blocks) - 1
    )
    tile_id = least(block_id, "partner") * n_blocks + greatest(block_id, "partner")
    return (
        members.join(workspace.store(block_counts.where("stray_blocks > 0")), "cell")
        .withColumn("partner", explode(partner_blocks))
        .where(block_id != col("partner"))
        .select(
            "cell", "digest", "component", is_main.alias("leads"), tile_id.alias("tile")
        )
    )


def _block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("digest"), n_blocks)


def _find_verified_links(
    tiles: DataFrame, ranked: DataFrame, threshold: Fraction
) -> DataFrame:
    """Filter and verify candidate pairs within each tile of a cell."""

    def find_tile_links(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by(
            [("leads", "descending"), ("oddity", "ascending"), ("doc", "ascending")]
        )
        shared_shingles, sizes, components, doc_ids = (
            tile[name].to_numpy() for name in ("shared", "size", "component", "doc")
        )
        links = Tile(shared_shingles, sizes, threshold).spanning_links(components)
        rows = [
            {"a": doc_ids[i], "b": doc_ids[j], "similarity": similarity}
            for i, j, similarity in links
        ]
        return pa.Table.from_pylist(rows, _LINK_ARROW_SCHEMA)

    by_tile = tiles.join(ranked, "digest").groupBy("cell", "tile")
    return by_tile.applyInArrow(find_tile_links, "a long, b long, similarity double")


def _count_neighbours(
    assignments: DataFrame,
    split_cells: DataFrame,
    ranked: DataFrame,
    digest_counts: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Count the documents with a similar but non-identical set, per set and tile.

    Each pair of blocks in a cell forms a tile.
    """

    def count_tile_neighbours(tile: pa.Table) -> pa.Table:
        column_names = ("shared", "size", "block", "count", "places")
        shared_shingles, sizes, block_ids, weights, positions = (
            tile[name].to_numpy() for name in column_names
        )
        counts = Tile(shared_shingles, sizes, threshold).partner_counts(
            block_ids, weights, positions
        )
        return pa.table({"digest": tile["digest"], "count": counts}).filter(counts > 0)

    n_blocks = coalesce("blocks", lit(1))
    return (
        assignments.groupBy("cell", "digest")
        .agg(collect_list("place").alias("places"))
        .join(split_cells, "cell", "left")
        .join(
            ranked.select("digest", "size", "shared").join(digest_counts, "digest"),
            "digest",
        )
        .withColumn("block", _block_id(n_blocks))
        .withColumn("partner", explode(sequence(lit(0), n_blocks - 1)))
        .withColumn(
            "tile", least("block", "partner") * n_blocks + greatest("block", "partner")
        )
        .groupBy("cell", "tile")
        .applyInArrow(count_tile_neighbours, "digest binary, count long")
    )


def _with_link_counts(
    df: DataFrame,
    digest_counts: DataFrame,
    neighbour_counts: DataFrame,
    workspace: Workspace,
) -> DataFrame:
    """Add `n_links`, the number of other documents with an identical or similar set."""
    totals = (
        digest_counts.unionByName(neighbour_counts)
        .groupBy("digest")
        .agg((F.sum("count") - 1).alias("n_links"))
    )
    link_counts = workspace.store(totals.where("n_links > 0"))
    joined = balanced_join(
        df, link_counts, "digest", "left", KEY_COLUMNS, unique="right", trust_size=False
    )
    return joined.withColumn("n_links", coalesce("n_links", lit(0)))


def _with_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each row's `doc`."""
    joined = df.join(components.withColumnRenamed("id", "doc"), "doc", "left")
    return joined.withColumn("component", coalesce("component", "doc"))
