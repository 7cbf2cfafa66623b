"""Framework for similarity self-joins that never shuffle candidate pairs.

1. Identical contents are deduplicated into one *item*, with a duplicate count and a compact *sketch*.
2. Items whose sketches match in a *band* share a bucket. Each bucket is split into blocks of bounded size,
   and each pair of blocks forms a *tile*, the unit of work. A pair of items is assigned to the tile of its
   first matching band, so it is evaluated exactly once.
3. Each tile filters its pairs using only the sketches and emits the remaining candidate items.
4. Contents are joined to those candidates only. The tile verifies their pairs and returns a link count and one
   edge to a root for each item, which is enough to compute the connected components (*classes*).

A ``Matcher`` provides the sketch, the candidate filter and the exact check. All intermediate tables grow with the
input, so none is broadcast unless ``prefiltered_join`` has checked its size.

Counting links in a large group of near-duplicates requires all of its tiles. Finding its class does not: tiles of
adjacent blocks connect most of the group, and only the remaining items must be compared with every block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from clerkwork.llm.texts import pieces, positions_within_ranges
from clerkwork.operators import skew
from clerkwork.operators.components import label_nodes, find_local_roots
from clerkwork.operators.frames import unique_column_name
from clerkwork.operators.sieve import prefiltered_join
from clerkwork.operators.skew import force_shuffle_join
from clerkwork.runtime.batches import is_group_start, rebatch_by_group
from clerkwork.runtime.scratch import keep_only_result, materialize

# Target number of items per block. Blocks hold fewer if their contents would exceed BLOCK_BYTES.
BLOCK_ITEMS = 512
BLOCK_BYTES = 4 << 20

SKETCH_TYPE = "sketch binary, size long"
_TILE_KEY = ["band", "bucket", "low", "high"]
_BATCH_ROWS, _BATCH_BYTES = 1024, 4 << 20

Pairs = tuple[np.ndarray, np.ndarray]


class Tiles:
    """A batch of complete tiles. Row ``i`` is paired with rows ``first_partner[i] : stop[i]``."""

    def __init__(self, batch: pa.RecordBatch):
        is_tile_start = is_group_start(batch, _TILE_KEY)
        tile_index = np.cumsum(is_tile_start) - 1
        in_low_block = batch["block"].to_numpy() == batch["low"].to_numpy()
        is_diagonal = batch["low"].to_numpy() == batch["high"].to_numpy()
        self.starts = np.flatnonzero(is_tile_start)
        self.band: np.ndarray = batch["band"].to_numpy()
        self.sketches: pa.Array = batch["sketch"]
        self.stop = np.append(self.starts[1:], len(batch))[tile_index]
        high_start = (self.starts + np.add.reduceat(in_low_block, self.starts))[
            tile_index
        ]
        self.first_partner = np.select(
            [is_diagonal, in_low_block],
            [np.arange(len(batch)) + 1, high_start],
            self.stop,
        )

    def pairs(self, batch_size: int) -> Iterator[Pairs]:
        counts = self.stop - self.first_partner
        for rows in pieces(counts, batch_size):
            a = np.repeat(np.arange(rows.start, rows.stop), counts[rows])
            yield a, self.first_partner[a] + positions_within_ranges(counts[rows])


class Matcher(Protocol):
    """Defines when two contents are similar. A sketch starts with ``bands`` keys of ``band_bytes`` bytes each."""

    bands: int
    band_bytes: int

    def sketch(self, content: Column) -> Column:
        """Return a ``SKETCH_TYPE`` struct: the sketch (null for unmatchable content) and the content size in bytes."""

    def screen(self, tiles: Tiles) -> Pairs:
        """Return the candidate row pairs, excluding those that match in a band earlier than their tile's."""

    def verify(self, contents: pa.Array, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the row pairs whose contents are similar."""


@dataclass(frozen=True)
class MatchSpec:
    """Columns to match on. Rows link only within the same ``scope``; those with equal ``identity`` are duplicates."""

    id: Column
    content: Column
    identity: Column
    scope: Column

    @property
    def digest(self) -> Column:
        return unhex(sha2(self.identity, 256))


@keep_only_result
def find_classes(
    rows: DataFrame, spec: MatchSpec, matcher: Matcher, count_links: bool = True
) -> DataFrame:
    """Return one row per distinct content that has a duplicate or a link.

    The columns are ``digest``, ``class_id`` (the minimum id in the class), ``leads`` (true for the one representative
    content of each class) and ``tied`` (whether several rows share the content's minimum id). With ``count_links``,
    the result also includes ``n_links``, the link count of each row with that content.
    """

    def find_links(tile_plan: DataFrame) -> DataFrame:
        candidates = materialize(
            _filter_candidates(_explode_to_tiles(tile_plan, items), matcher)
        )
        candidate_items = materialize(
            items.join(force_shuffle_join(candidates.select("item").distinct()), "item")
        )
        contents = _with_contents(candidate_items, rows, spec)
        return materialize(
            _verify_candidates(
                candidates.join(force_shuffle_join(contents), "item"), matcher
            )
        )

    items = _sketch_distinct_items(rows, spec, matcher)
    members = _assign_buckets(items, matcher)
    block = col("block")
    last_block = col("blocks") - 1
    if count_links:
        return _summarize_classes(
            items, find_links(_with_partner_blocks(members, lit(0), last_block))
        )

    members = materialize(members)
    links = find_links(
        _with_partner_blocks(
            members, greatest(block - 1, lit(0)), least(block + 1, last_block)
        )
    )
    large_buckets = members.filter("blocks > 2")
    if not large_buckets.isEmpty():
        links = links.union(
            find_links(
                _plan_tiles_outside_largest_class(
                    large_buckets, _label_components(links)
                )
            )
        )
    return _summarize_classes(items, links).drop("n_links")


def attach_classes(
    rows: DataFrame, spec: MatchSpec, classes: DataFrame, class_column: str
) -> DataFrame:
    """Add ``n_links`` and the class id to each row. A row without links forms a singleton class."""
    key_col = unique_column_name("_digest", rows)
    match_col = unique_column_name("_class", rows)
    lookup = classes.select(
        col("digest").alias(key_col), struct("n_links", "class_id").alias(match_col)
    )
    joined = prefiltered_join(
        rows.withColumn(key_col, spec.digest), lookup, [key_col], "left"
    )
    output_columns = {
        "n_links": coalesce(col(match_col)["n_links"], lit(0)),
        class_column: coalesce(col(match_col)["class_id"], spec.id),
    }
    return joined.withColumns(output_columns).drop(key_col, match_col)


def deduplicate_by_class(
    rows: DataFrame, spec: MatchSpec, classes: DataFrame
) -> DataFrame:
    """Keep all unlinked rows and, from each class, exactly one row with the minimum id.

    A single join resolves nearly all rows. A second join runs only to break ties for a class representative.
    """
    key_col = unique_column_name("_digest", rows)
    match_col = unique_column_name("_class", rows)
    keyed = rows.withColumn(key_col, spec.digest)
    lookup = classes.select("digest", struct("class_id", "leads", "tied")).toDF(
        key_col, match_col
    )
    is_representative = col(match_col)["leads"]
    is_tied = col(match_col)["tied"]
    has_class_id = spec.id.eqNullSafe(col(match_col)["class_id"])

    deduped = prefiltered_join(keyed, lookup, [key_col], "left").filter(
        isnull(match_col) | (is_representative & has_class_id & ~is_tied)
    )
    ties = lookup.filter(is_representative & is_tied)
    if not ties.isEmpty():
        deduped = deduped.union(
            prefiltered_join(keyed, ties, [key_col], "inner")
            .filter(has_class_id)
            .dropDuplicates([key_col])
        )
    return deduped.drop(key_col, match_col)


def _sketch_distinct_items(
    rows: DataFrame, spec: MatchSpec, matcher: Matcher
) -> DataFrame:
    """Sketch the rows, then deduplicate them into items. Sketching first keeps the contents out of the shuffle."""
    sketched = rows.select(
        spec.digest, spec.scope, spec.id, matcher.sketch(spec.content)
    )
    # The first and last rows with the minimum id differ whenever there is a tie, regardless of row numbering.
    first, last = (
        min_by("row", struct(isnull("id"), "id", sign * col("row"))) for sign in (1, -1)
    )
    is_tied = (first != last).alias("tied")
    items = (
        sketched.toDF("digest", "scope", "id", "made")
        .withColumn("row", monotonically_increasing_id())
        .groupBy("digest", "scope")
        .agg(
            F.min("id").alias("id"),
            count("*").alias("copies"),
            is_tied,
            F.first("made").alias("made"),
        )
        .select(
            monotonically_increasing_id().alias("item"),
            "digest",
            "scope",
            "id",
            "copies",
            "tied",
            "made.*",
        )
    )
    return materialize(items).filter(col("sketch").isNotNull())


def _assign_buckets(items: DataFrame, matcher: Matcher) -> DataFrame:
    """Return one row per item and non-singleton bucket, with its ``block``, its ``load`` and the count of ``blocks``."""
    band_key = substring(
        "sketch", col("band") * matcher.band_bytes + 1, matcher.band_bytes
    )
    load = greatest("size", lit(BLOCK_BYTES // BLOCK_ITEMS))
    banded = items.withColumn("band", explode(sequence(lit(0), lit(matcher.bands - 1))))
    banded = banded.select(
        "item",
        load.alias("load"),
        "band",
        xxhash64("scope", "band", band_key).alias("bucket"),
    )
    buckets = banded.groupBy("bucket").agg(
        count("*").alias("count"), _block_count(F.sum("load")).alias("blocks")
    )
    members = skew.skew_join(
        banded,
        force_shuffle_join(buckets.filter("count > 1").drop("count")),
        ["bucket"],
    )
    return members.withColumn("block", pmod(xxhash64("item"), "blocks"))


def _block_count(load: Column) -> Column:
    return ceil(load / BLOCK_BYTES)


def _with_partner_blocks(members: DataFrame, first: Column, last: Column) -> DataFrame:
    """Add the inclusive range of blocks in the bucket that each item's block forms tiles with."""
    return members.select(
        "band", "bucket", "block", "item", first.alias("first"), last.alias("last")
    )


def _plan_tiles_outside_largest_class(
    members: DataFrame, labels: DataFrame
) -> DataFrame:
    """Reassign items outside a bucket's largest class to extra blocks, and plan only tiles involving those blocks."""
    labelled = members.join(force_shuffle_join(labels), "item", "left").withColumn(
        "label", coalesce("label", "item")
    )
    classes = labelled.groupBy("bucket", "label").agg(F.sum("load").alias("load"))
    buckets = classes.groupBy("bucket").agg(
        F.max(struct("load", "label"))["label"].alias("largest"),
        _block_count(F.sum("load") - F.max("load")).alias("further"),
    )
    in_largest = col("label") == col("largest")
    num_blocks = col("blocks")
    multi_class_buckets = force_shuffle_join(buckets.filter("further > 0"))
    reassigned = skew.skew_join(
        labelled, multi_class_buckets, ["bucket"], keys_like=members
    ).withColumn(
        "block",
        when(in_largest, col("block")).otherwise(
            num_blocks + pmod(xxhash64("item"), "further")
        ),
    )
    return _with_partner_blocks(
        reassigned,
        when(in_largest, num_blocks).otherwise(0),
        num_blocks + col("further") - 1,
    )


def _explode_to_tiles(tile_plan: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per item and tile, including the item's sketch."""
    blocks = tile_plan.groupBy(*tile_plan.drop("item").columns).agg(
        sort_array(collect_list("item")).alias("items")
    )
    # Near-duplicates collide in most bands. Among buckets with identical items, only the first can yield new pairs.
    earliest = blocks.groupBy(
        "items", "block", "first", "last", when(col("last") > 0, col("bucket"))
    ).agg(F.min("band").alias("band"), min_by("bucket", "band").alias("bucket"))
    sketches = force_shuffle_join(items.select("item", "sketch"))
    tile_rows = earliest.withColumn("item", explode("items")).join(sketches, "item")
    tile_rows = tile_rows.withColumn("other", explode(sequence("first", "last")))
    tile_rows = tile_rows.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )
    return tile_rows.select(*_TILE_KEY, "block", "item", "sketch")


def _partition_by_tile(tile_rows: DataFrame) -> DataFrame:
    """Repartition and sort by tile. The partition count is fixed because a tile's size understates its compute cost."""
    partitioned = tile_rows.repartition(
        skew.get_shuffle_partitions(tile_rows.sparkSession), *_TILE_KEY
    )
    return partitioned.sortWithinPartitions(*_TILE_KEY, "block", "item")


def _filter_candidates(tile_rows: DataFrame, matcher: Matcher) -> DataFrame:
    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, _TILE_KEY, _BATCH_ROWS, _BATCH_BYTES):
            is_candidate = (
                np.bincount(
                    np.concatenate(matcher.screen(Tiles(batch))), minlength=len(batch)
                )
                > 0
            )
            yield batch.drop_columns("sketch").filter(is_candidate)

    return _partition_by_tile(tile_rows).mapInArrow(
        filter_batches, tile_rows.drop("sketch").schema.toNullable()
    )


def _with_contents(items: DataFrame, rows: DataFrame, spec: MatchSpec) -> DataFrame:
    """Fetch each item's content from one source row. The join key includes the id to avoid skew from duplicates."""
    keyed = rows.select(xxhash64(spec.id, spec.digest), spec.digest, spec.content)
    keys = items.select(xxhash64("id", "digest").alias("key"))
    matched = prefiltered_join(
        keyed.toDF("key", "digest", "content"), keys, ["key"], "left_semi"
    )
    contents = force_shuffle_join(matched.dropDuplicates(["digest"]))
    return items.join(contents, "digest").select("item", "sketch", "copies", "content")


def _verify_candidates(candidates: DataFrame, matcher: Matcher) -> DataFrame:
    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, _TILE_KEY, _BATCH_ROWS, _BATCH_BYTES):
            a, b = matcher.screen(Tiles(batch))
            is_match = matcher.verify(batch["content"], a, b)
            items, first_row, item_index = np.unique(
                batch["item"], return_index=True, return_inverse=True
            )
            a = item_index[a[is_match]]
            b = item_index[b[is_match]]
            copies = batch["copies"].to_numpy()[first_row]
            links = np.bincount(a, copies[b], len(items)) + np.bincount(
                b, copies[a], len(items)
            )
            roots = items[find_local_roots(len(items), a, b)]
            yield pa.record_batch(
                {"item": items, "root": roots, "links": links.astype(np.int64)}
            ).filter(links > 0)

    return _partition_by_tile(candidates).mapInArrow(
        verify_batches, "item long, root long, links long"
    )


def _label_components(links: DataFrame) -> DataFrame:
    return label_nodes(links.select("item", "root").toDF("a", "b")).toDF(
        "item", "label"
    )


def _summarize_classes(items: DataFrame, links: DataFrame) -> DataFrame:
    linked = (
        links.groupBy("item")
        .agg(F.sum("links").alias("links"))
        .join(force_shuffle_join(_label_components(links)), "item")
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    label = coalesce("label", "item")
    members = items.join(force_shuffle_join(linked), "item", "left").filter(n_links > 0)
    members = materialize(
        members.select(
            "digest", "id", "tied", n_links.alias("n_links"), label.alias("label")
        )
    )
    representative = F.min(struct(isnull("id"), "id", "digest")).alias("leader")
    return prefiltered_join(
        members, members.groupBy("label").agg(representative), ["label"], "inner"
    ).select(
        "digest",
        "n_links",
        "tied",
        col("leader.id").alias("class_id"),
        (col("digest") == col("leader.digest")).alias("leads"),
    )
