"""SimHash fingerprints of windows of words, with built-in functions only.

A window is 3 or 5 tiles of 1, 2, 4, 8 or 16 words. A tile counts for each of 64 bits how many of its words'
hashes have it set, and is the sum of two tiles of half its size. A word is therefore hashed once, however
many windows of however many sizes it lies in.

With counters of c bits, a tile is c numbers or lanes, and counter j of lane k is that of bit c * j + k.
One addition of lanes thus adds many counters.
"""

from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    expr,
    floor,
    least,
    lit,
    size,
    when,
)

MIN_TILES, MAX_TILES = 3, 5

# The width of a counter, by the words in a tile.
_COUNTER_BITS = {1: 1, 2: 2, 4: 8, 8: 8, 16: 8}
_ONE_PER_BYTE = 0x0101010101010101
_EVEN_BITS = 0x5555555555555555
# The lanes for the hashes a and b, by a half adder. An ordinary sum would overflow into the sign bit.
_TWO_WORD_LANES_SQL = (
    f"(a ^ b) & {_EVEN_BITS} | shiftleft(a & b & {_EVEN_BITS}, 1)",
    f"shiftright(a ^ b, 1) & {_EVEN_BITS} | a & b & {~_EVEN_BITS}",
)
_WORD_HASHES_SQL = "transform(words, word -> xxhash64(word))"


def with_window_size(passages: DataFrame) -> DataFrame:
    """Add tile_words, n_tiles and window_words: the longest window that any copy of ``words`` contains whole.

    A copy of n words holds (n + 1) div t - 1 whole tiles of t words, however it is aligned. A passage
    of one or two words is its own window.
    """

    def whole_tiles(tile_words: Column) -> Column:
        return floor((size("words") + 1) / tile_words) - 1

    fitting = F.filter(
        lit(list(_COUNTER_BITS)),
        lambda tile_words: whole_tiles(tile_words) >= MIN_TILES,
    )
    return (
        passages.withColumn("tile_words", coalesce(array_max(fitting), lit(1)))
        .withColumn(
            "n_tiles",
            when(whole_tiles(col("tile_words")) >= MAX_TILES, MAX_TILES).otherwise(
                MIN_TILES
            ),
        )
        .withColumn("n_tiles", least("n_tiles", size("words")))
        .withColumn("window_words", expr("n_tiles * tile_words"))
    )


def sliding_windows_by_word(passages: DataFrame) -> DataFrame:
    """One row per run of ``window_words`` in ``words``, with its ``offset`` and ``fingerprint``."""
    counted = f"(sums, word) -> {_tile_struct_sql(_sum_tiles_sql(_widen_lanes_sql('sums', 8, 8), _widen_lanes_sql('word', 1, 8)))}"
    return (
        passages.withColumn("hashes", expr(_WORD_HASHES_SQL))
        .withColumn("offset", expr("explode(sequence(0, size(words) - window_words))"))
        .withColumn("hashes", expr("slice(hashes, offset + 1, window_words)"))
        .withColumn(
            "tile",
            expr(f"aggregate(hashes, {_tile_struct_sql(['0L'] * 8)}, {counted})"),
        )
        .select(
            *passages.columns, "offset", _majority_bits(_widen_lanes_sql("tile", 8, 8))
        )
    )


def sliding_windows_by_tile(
    texts: DataFrame, sizes: Iterable[tuple[int, int]]
) -> DataFrame:
    """One row per window of ``words`` in each (tile_words, n_tiles), with start, window_words and fingerprint.

    In generated code these rows only refer to their text's arrays, so filter them before any shuffle.
    """
    tiled = texts.withColumn("tiles_1", expr(_WORD_HASHES_SQL))
    for (half, half_bits), (whole, bits) in pairwise(_COUNTER_BITS.items()):
        halves = (
            f"transform(sequence({side}, size(tiles_{half}) + 1, 2), i -> get(tiles_{half}, i))"
            for side in "01"
        )
        joined = _tile_struct_sql(
            _TWO_WORD_LANES_SQL
            if half == 1
            else _sum_tiles_sql(
                _widen_lanes_sql("a", half_bits, bits),
                _widen_lanes_sql("b", half_bits, bits),
            )
        )
        tiled = tiled.selectExpr(
            "*", f"zip_with({', '.join(halves)}, (a, b) -> {joined}) AS tiles_{whole}"
        )
    narrow = {
        f"tiles_{words}": _tile_struct_sql(_widen_lanes_sql("a", bits, 8))
        for words, bits in _COUNTER_BITS.items()
        if bits < 8
    }
    tiled = tiled.withColumns(
        {name: expr(f"transform({name}, a -> {wide})") for name, wide in narrow.items()}
    )

    by_size = ", ".join(
        f"named_struct('tile_words', {words}, 'n_tiles', {n_tiles}, 'tiles', tiles_{words})"
        for words, n_tiles in sorted(sizes) or [(1, MIN_TILES)]
    )
    members = [
        f"IF({i} < n_tiles, get(tiles, first_tile + {i}), NULL) AS tile{i}"
        for i in range(MAX_TILES)
    ]
    sums = _sum_tiles_sql(
        *(
            [f"nvl({lane}, 0)" for lane in _widen_lanes_sql(f"tile{i}", 8, 8)]
            for i in range(MAX_TILES)
        )
    )
    return (
        tiled.selectExpr(*texts.columns, f"inline(array({by_size}))")
        .withColumn("last", expr("int(size(words) DIV tile_words) - n_tiles"))
        .withColumn(
            "first_tile", expr("explode(IF(last >= 0, sequence(0, last), array()))")
        )
        .selectExpr(
            "*",
            "first_tile * tile_words AS start",
            "n_tiles * tile_words AS window_words",
            *members,
        )
        .select(*texts.columns, "start", "window_words", _majority_bits(sums))
    )


def _widen_lanes_sql(tile: str, bits: int, wider: int) -> list[str]:
    """SQL for a tile's lanes once its counters are widened. The tile of one word is that word's hash."""
    own = [tile] if bits == 1 else [f"{tile}.lane{k}" for k in range(bits)]
    if bits == wider:
        return own
    mask = sum((1 << bits) - 1 << place for place in range(0, 64, wider))
    shifted = [
        *own,
        *(
            f"shiftrightunsigned({lane}, {shift})"
            for shift in range(bits, wider, bits)
            for lane in own
        ),
    ]
    return [f"({lane} & {mask})" for lane in shifted]


def _sum_tiles_sql(*tiles: Iterable[str]) -> list[str]:
    return [" + ".join(lanes) for lanes in zip(*tiles)]


def _tile_struct_sql(lanes: Iterable[str]) -> str:
    return (
        "named_struct("
        + ", ".join(f"'lane{k}', {lane}" for k, lane in enumerate(lanes))
        + ")"
    )


def _majority_bits(lanes: Iterable[str]) -> Column:
    """The bits counted in over half of a window's words. Adding 63 less that half carries into a byte's bit 6."""
    bias = f"(63 - shiftright(window_words, 1)) * {_ONE_PER_BYTE}"
    bits = (
        f"shiftleft(shiftright({lane} + {bias}, 6) & {_ONE_PER_BYTE}, {k})"
        for k, lane in enumerate(lanes)
    )
    # Never null. Saying so keeps a join from pushing down a null check that would compute it again.
    return coalesce(expr(" | ".join(bits)), lit(0)).alias("fingerprint")
