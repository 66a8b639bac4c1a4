"""Document fingerprinting with closed syncmers (Edgar, 2021), using only Spark built-in functions.

A k-mer is a sequence of k consecutive text units (words or characters). It is a closed syncmer if
its s-mer with the smallest hash is the first or last one, with ties going to the leftmost.
Selection depends only on the k-mer, so a passage produces the same anchors in any document. About 2
in k - s + 1 positions are anchors, and two texts that share a passage of 2k - s - 1 units are
guaranteed to share an anchor.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    flatten,
    get,
    least,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from orderloom.llm.tasks import whole_text

# Words are capped at 24 characters. From U+0E00 upward, which covers the scripts written without
# spaces, each character counts as a separate word.
WORDS = r"[!-\u0DFF]{1,24}+|\S"
CHARACTERS = r"(?s)."

_LOW_32_BITS_MASK = 2**32 - 1
_MIDDLE = 2**31

# Number of offsets per text piece. Above 100 columns (`spark.sql.codegen.maxFields`), codegen emits
# many small methods. Narrower rows would produce a single method too large for the JVM to optimise.
_OFFSETS_PER_PIECE = 100


def add_fingerprints(
    docs_df: DataFrame, k: int = 5, s: int = 2, unit: str = WORDS
) -> DataFrame:
    """Add or replace the `fingerprint` column, computed from the full `text` without a shuffle.

    Identical texts get identical fingerprints. A null text or one with no units gets an empty
    fingerprint. All rows are preserved, including duplicates.
    """
    return docs_df.withColumn(
        "fingerprint", format_fingerprint(anchors("text", k, s, unit))
    )


def anchors(text: Column | str, k: int = 5, s: int = 2, unit: str = WORDS) -> Column:
    """Return a text's anchors in offset order.

    Each anchor is a long with the unit offset in the high 32 bits and the hash in the low 32 bits.
    A text too short to contain a syncmer gets one anchor for the whole text. For character anchors
    over a corpus, `character_anchors` returns the same result much faster.
    """
    _validate_syncmer_lengths(k, s)

    def compute_anchors(units: Column) -> Column:
        def hash_ngram(offset: Column, length: int) -> Column:
            ngram = (get(units, offset + i if i else offset) for i in range(length))
            return xxhash64(*ngram).bitwiseAND(_LOW_32_BITS_MASK)

        def apply_fallback(syncmers: Column) -> Column:
            is_short = (size(syncmers) == 0) & (size(units) > 0)
            text_hash = xxhash64(units).bitwiseAND(_LOW_32_BITS_MASK)
            return when(is_short, array(text_hash)).otherwise(syncmers)

        # Pack the offset into the low bits to break ties between s-mers with equal hashes.
        smers = transform(units, lambda _, offset: _pack(hash_ngram(offset, s), offset))
        offsets = _syncmer_offsets(smers, k - s, last=size(units) - k)
        return _let(
            transform(offsets, lambda i: _pack(i, hash_ngram(i, k))), apply_fallback
        )

    return _let(regexp_extract_all(whole_text(text), lit(unit), 0), compute_anchors)


def _syncmer_offsets(smers: Column, window_size: int, last: Column) -> Column:
    """Return offsets i <= `last` where the minimum of s-mers i to i + `window_size` is at an end.

    Computes a sliding minimum over `window_size` s-mers by repeatedly doubling the window. The
    minimum changes between adjacent offsets exactly when it leaves the window or a smaller s-mer
    enters.
    """

    def widen_window(minima: Column, shift: int) -> Column:
        def min_with_shifted(arr: Column) -> Column:
            return zip_with(
                arr, F.slice(arr, shift + 1, size(arr)), lambda a, b: least(a, b)
            )

        return _let(minima, min_with_shifted)

    widths = (2**power for power in range((window_size - 1).bit_length()))
    minima = reduce(
        widen_window, (min(width, window_size - width) for width in widths), smers
    )
    return _let(
        minima,
        lambda arr: F.filter(_inclusive_range(last), lambda i: arr[i] != arr[i + 1]),
    )


def character_anchors(
    df: DataFrame, text_cols: Sequence[str], k: int, s: int
) -> DataFrame:
    """Replace each column in `text_cols` with its `anchors`, using `CHARACTERS` as the unit.

    Spark interprets higher-order array functions but generates code for plain column expressions.
    Each text is therefore split into overlapping pieces, with one row per piece and one column per
    s-mer, and the anchors are then aggregated by the remaining columns. Those columns must uniquely
    identify a row and should be small. No shuffle is needed if `df` is already partitioned by a
    subset of them.
    """
    _validate_syncmer_lengths(k, s)
    key_cols = [name for name in df.columns if name not in text_cols]
    stride = max(_OFFSETS_PER_PIECE, k - s)
    piece_pattern = lit(f"(?s)(?=(.{{1,{stride + k - 1}}})).{{1,{stride}}}")
    pieces = regexp_extract_all("_text", piece_pattern, 1)
    piece = col("_piece")
    start = col("_number") * stride
    offsets = col("_offsets")

    def hash_passage(passage: Column) -> Column:
        return xxhash64(split(passage, "")).bitwiseAND(_LOW_32_BITS_MASK)

    def build_anchor(offset: Column) -> Column:
        return _pack(start + offset, hash_passage(substring(piece, offset + 1, k)))

    def collect_anchors(col_index: int) -> Column:
        col_anchors = when(col("_column") == col_index, col("_found"))
        return flatten(sort_array(collect_list(col_anchors)))

    # Any k - s consecutive offsets contain a syncmer, so a first piece with none is the whole text.
    is_short = (start == 0) & (size(offsets) == 0)
    piece_anchors = when(is_short, array(hash_passage(piece))).otherwise(
        transform(offsets, build_anchor)
    )
    return (
        df.select(
            *key_cols,
            posexplode(array(*map(whole_text, text_cols))).alias("_column", "_text"),
        )
        .select(
            *key_cols, "_column", posexplode_outer(pieces).alias("_number", "_piece")
        )
        .transform(_add_piece_offsets, k, s, stride)
        .select(*key_cols, "_column", piece_anchors.alias("_found"))
        .groupBy(*key_cols)
        .agg(
            *(
                collect_anchors(col_index).alias(name)
                for col_index, name in enumerate(text_cols)
            )
        )
        .select(df.columns)
    )


def _add_piece_offsets(pieces: DataFrame, k: int, s: int, count: int) -> DataFrame:
    """Add `_offsets`, the syncmer start offsets in the first `count` positions of each `_piece`."""
    characters = split("_piece", "")
    units = [get(characters, i) for i in range(count + k - 1)]
    # As in `anchors`, pack the offset into the low bits to break hash ties.
    smer_cols = {
        f"_run_{i}": _pack(xxhash64(*units[i : i + s]), lit(i))
        for i in range(count + k - s)
    }
    smers = [col(name) for name in smer_cols]
    last_offset = col("_last")

    def offset_if_syncmer(offset: int) -> Column:
        first, *inner, last = smers[offset : offset + k - s + 1]
        is_closed = least(first, last) == least(first, last, *inner)
        return when((last_offset >= offset) & is_closed, offset).otherwise(-1)

    return pieces.withColumns(
        {"_last": F.length("_piece") - k, **smer_cols}
    ).withColumn(
        "_offsets", array_remove(array(*map(offset_if_syncmer, range(count))), -1)
    )


def format_fingerprint(anchors: Column | str) -> Column:
    """Format anchors as space-separated hex numbers. The last eight digits of each are the hash."""
    return array_join(transform(anchors, lambda anchor: F.hex(anchor)), " ")


def parse_fingerprint(fingerprint: Column | str) -> Column:
    """Parse a stored fingerprint into an array of anchors."""
    hex_values = regexp_extract_all(fingerprint, lit("[0-9A-F]+"), 0)
    return transform(hex_values, lambda hex_value: conv(hex_value, 16, 10).cast("long"))


def matches(left: Column | str, right: Column | str) -> Column:
    """Return the first `left` and `right` offsets of each anchor k-mer shared by both texts.

    Matches with the same offset difference belong to passages that moved together. Anchors from
    both texts are sorted by hash, with left offsets encoded downward from `_MIDDLE` and right
    offsets upward. A match is then a pair of adjacent elements on opposite sides of `_MIDDLE`.
    """

    def key_by_hash(
        anchors: Column | str, encode_offset: Callable[[Column], Column]
    ) -> Column:
        return transform(
            anchors, lambda anchor: _pack(anchor, encode_offset(shiftright(anchor, 32)))
        )

    def find_adjacent_matches(sorted_keys: Column) -> Column:
        def is_match(i: Column) -> Column:
            return shiftright(sorted_keys[i].bitwiseXOR(sorted_keys[i + 1]), 31) == 1

        def decode_offsets(i: Column) -> Column:
            lower, upper = (
                sorted_keys[j].bitwiseAND(_LOW_32_BITS_MASK) for j in (i, i + 1)
            )
            return struct(
                (_MIDDLE - 1 - lower).alias("left"), (upper - _MIDDLE).alias("right")
            )

        return transform(
            F.filter(_inclusive_range(size(sorted_keys) - 2), is_match), decode_offsets
        )

    key_arrays = key_by_hash(left, lambda i: _MIDDLE - 1 - i), key_by_hash(
        right, lambda i: _MIDDLE + i
    )
    return _let(sort_array(concat(*key_arrays)), find_adjacent_matches)


def likeness(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two texts' anchor k-mers, or 1 if neither has any."""
    hash_arrays = [
        transform(side, lambda anchor: anchor.bitwiseAND(_LOW_32_BITS_MASK))
        for side in (left, right)
    ]
    jaccard = try_divide(
        size(array_intersect(*hash_arrays)), size(array_union(*hash_arrays))
    )
    return coalesce(jaccard, lit(1.0))


def _validate_syncmer_lengths(k: int, s: int) -> None:
    if not 0 < s < k:
        raise ValueError(
            "the inner runs must be shorter than the k-mers, and not empty"
        )


def _pack(high: Column, low: Column) -> Column:
    return shiftleft(high.cast("long"), 32).bitwiseOR(low.cast("long"))


def _inclusive_range(last: Column) -> Column:
    return when(last >= 0, sequence(lit(0), last)).otherwise(array())


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once even if it is reused or used in a loop."""
    return transform(array(value), func)[0]
