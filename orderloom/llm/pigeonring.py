"""Link 64-bit fingerprints within a small Hamming distance using the pigeonring principle.

Split the bits into m segments arranged in a ring. If two fingerprints differ in at most t bits,
there is a starting segment from which every chain of l consecutive segments contains at most
l * t / m differing bits (Qin and Xiao, 2018). This property is used in two ways:

* Such a chain must include several identical segments near its start. Each possible arrangement
  defines a blocking key, and only fingerprints with the same key share a bucket.
* Within a bucket, a candidate pair is pruned as soon as its chain exceeds a distance budget. The
  full Hamming distance is computed only for pairs that pass this filter.

With three segments per key there are 35 keys of about 27 bits for t = 4. For 30 billion unrelated
fingerprints, that gives roughly 200 members per bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from orderloom.llm.buckets import find_skewed_buckets, with_block_counts
from orderloom.llm.tasks import distribute_package
from orderloom.operators.skew import spread


@dataclass(frozen=True)
class Ring:
    """The smallest ring on which fingerprints within `max_distance` share `key_segments` segments."""

    max_distance: int
    key_segments: int = 3

    def __post_init__(self):
        if self.max_distance < 0 or self.key_segments < 1 or self.size > 64:
            raise ValueError(
                "the distance and the key's segments must fit a ring of 64 bits"
            )

    @property
    def size(self) -> int:
        return self.max_distance + self.key_segments

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of `length` segments."""
        return length * self.max_distance // self.size

    def mask(self, start: int, offsets: range | tuple[int, ...]) -> np.uint64:
        """Return the bitmask of the segments at the given `offsets` from segment `start`."""
        boundaries = [
            1 << (64 * segment // self.size) for segment in range(self.size + 1)
        ]
        segment_masks = [high - low for low, high in pairwise(boundaries)]
        return np.uint64(
            sum(segment_masks[(start + offset) % self.size] for offset in offsets)
        )

    def key_steps(
        self, offsets: tuple[int, ...] = (), length: int = 0
    ) -> Iterator[tuple[int, ...]]:
        """Yield the possible offsets of the first identical segments in a chain within its budgets."""
        if len(offsets) == self.key_segments:
            yield offsets
            return
        yield from self.key_steps((*offsets, length), length + 1)
        if length + 1 - len(offsets) <= self.budget(length + 1):
            yield from self.key_steps(offsets, length + 1)

    def viable(
        self, diff_bits: np.ndarray, starts: np.ndarray, chain_masks: np.ndarray
    ) -> np.ndarray:
        """Return indices of pairs whose chain from their start segment stays within every budget."""
        candidates = np.arange(len(diff_bits))
        for length, masks in enumerate(chain_masks, 2):
            distances = np.bitwise_count(
                diff_bits[candidates] & masks[starts[candidates]]
            )
            candidates = candidates[distances <= self.budget(length)]
        return candidates

    def chains(self) -> np.ndarray:
        """Return the chain bitmasks for each length from 2 to `size - 1` and each start segment."""
        starts = range(self.size)
        lengths = range(2, self.size)
        return np.array(
            [[self.mask(start, range(n)) for start in starts] for n in lengths]
        )


def find_spanning_edges(
    fingerprints: DataFrame,
    ring: Ring,
    block_rows: int = 512,
    max_blocks: int | None = None,
) -> DataFrame:
    """Return edges (`a`, `b`) giving the same connected components as all near-duplicate pairs.

    The nodes are distinct `fingerprint` values. A skewed bucket is split into blocks of about
    `block_rows` rows, and each pair of blocks forms a tile that any task can process. A tile emits
    at most one edge per member, regardless of how many pairs match.

    The tile count is quadratic in bucket size. Buckets above `max_blocks` (by default the break-even
    point) are linked through midpoints instead, so cost stays linear for large near-duplicate groups.
    """
    distribute_package(fingerprints.sparkSession)
    keys = [
        struct(lit(start).alias("start"), lit(mask).cast("long").alias("mask"))
        for start in range(ring.size)
        for mask in (
            int(ring.mask(start, offsets).view(np.int64))
            for offsets in ring.key_steps()
        )
    ]
    bucket = xxhash64("start", "mask", col("fingerprint").bitwiseAND(col("mask")))
    members = fingerprints.select("fingerprint", inline(array(keys))).withColumn(
        "bucket", bucket
    )
    skewed_buckets = find_skewed_buckets(members, block_rows)
    n_midpoints = comb(64, (ring.max_distance + 1) // 2)
    is_oversized = col("blocks") > (max_blocks or n_midpoints // len(keys) + 1)
    oversized_members = members.join(
        skewed_buckets.filter(is_oversized), "bucket", "semi"
    ).select("fingerprint")
    tile_edges = _find_edges_within_tiles(
        with_block_counts(members, skewed_buckets).filter(~is_oversized), ring
    )
    return tile_edges.union(
        _find_midpoint_edges(oversized_members.distinct(), ring.max_distance)
    )


def _find_midpoint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link near-duplicate fingerprints through shared midpoints, without pairwise comparisons.

    Each fingerprint is expanded to all neighbors within half of `max_distance`, rounded up. For each
    neighbor, it is linked to the smallest fingerprint within half the distance, rounded down, of that
    value. Fingerprints are distinct, so no window partition exceeds the neighborhood size: 2,081
    rows for a distance of 4.
    """
    initial_cols = {"value": col("fingerprint"), "flips": lit(0), "bit": lit(64)}
    neighbors = spread(fingerprints, xxhash64("fingerprint")).withColumns(initial_cols)
    bit = col("bit")
    for _ in range((max_distance + 1) // 2):
        # Flip bits in descending order; -1 is a sentinel for no further flips.
        lower_bit = explode(sequence(lit(-1), greatest(bit - 1, lit(-1))))
        flip = (bit >= 0).cast("long")
        flipped = col("value").bitwiseXOR(call_function("shiftleft", flip, bit))
        neighbors = neighbors.withColumn("bit", lower_bit)
        neighbors = neighbors.withColumns(
            {"value": flipped, "flips": col("flips") + flip}
        )
    representative = F.min(when(col("flips") <= max_distance // 2, col("fingerprint")))
    edges = neighbors.select(
        "fingerprint", representative.over(Window.partitionBy("value"))
    ).toDF("a", "b")
    return edges.filter(col("a") != col("b"))


def _find_edges_within_tiles(members: DataFrame, ring: Ring) -> DataFrame:
    block = pmod(xxhash64("fingerprint"), col("blocks"))
    other_block = col("other")
    tile = xxhash64(
        "bucket", least(block, other_block), greatest(block, other_block)
    ).alias("tile")
    return (
        members.withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .filter((block != other_block) | (col("blocks") == 1))
        .select(tile, "start", "fingerprint")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            lambda batches: (
                _link_tiles(batch, ring) for batch in _align_batches_to_tiles(batches)
            ),
            "a long, b long",
        )
    )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Realign the boundaries of sorted batches so that no tile is split across batches."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        tiles = rows["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        carryover = [rows[last_tile_start:]]
        yield rows[:last_tile_start]
    yield from carryover


def _link_tiles(batch: pa.RecordBatch, ring: Ring) -> pa.RecordBatch:
    """Link each member to the smallest fingerprint in its connected component within the tile.

    Vectorized across all tiles: iteration n compares each row with the row n positions later,
    unless that row is in another tile or the two are already connected.
    """
    order = np.lexsort((batch["fingerprint"].to_numpy(), batch["tile"].to_numpy()))
    tiles, starts, fingerprints = (column.to_numpy()[order] for column in batch.columns)
    roots = np.arange(len(tiles))
    chain_masks = ring.chains()
    n_following = np.searchsorted(tiles, tiles, "right") - roots - 1
    active = np.flatnonzero(n_following)
    for offset in range(1, n_following.max(initial=0) + 1):
        active = active[n_following[active] >= offset]
        candidates = active[roots[active] != roots[active + offset]]
        diff_bits = (fingerprints[candidates] ^ fingerprints[candidates + offset]).view(
            np.uint64
        )
        viable = ring.viable(diff_bits, starts[candidates], chain_masks)
        matches = candidates[
            viable[np.bitwise_count(diff_bits[viable]) <= ring.max_distance]
        ]
        roots = _union_components(roots, matches, matches + offset)
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while not np.array_equal(a := roots[left], b := roots[right]):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
