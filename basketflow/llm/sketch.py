"""Document fingerprints: bottom-k sketches of word-shingle hashes, in built-in functions only.

A sketch is the sorted array of the ``k`` smallest distinct hashes of a text's shingles (runs of
``shingle`` words, letter case ignored). Two sketches merge into the sketch of both texts, and
estimate how alike the texts are, how much of one is in the other, and how many shingles they have.
With fewer than ``k`` shingles all of these are exact.

A text with fewer words than a shingle has one shingle, all its words; a null or blank text has
none and an empty sketch. Two empty sketches are fully alike, an empty and a filled one not at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K = 128
SHINGLE = 5
HASH_BITS = 48


def with_sketch(df: DataFrame, text: str, name: str, *, k: int = K, shingle: int = SHINGLE) -> DataFrame:
    """Add the sketch of column ``text`` as column ``name`` (array of long)."""
    # Each step is a column of its own, so that no lambda computes an array again for each element.
    words, hashes = f"_{name}_words", f"_{name}_hashes"
    df = df.withColumn(words, F.split(F.lower(F.trim(F.coalesce(text, F.lit("")))), r"\s+"))
    df = df.withColumn(hashes, F.transform(words, lambda w: F.xxhash64(w))).drop(words)
    n = F.size(hashes)
    runs = F.transform(F.sequence(F.lit(0), F.greatest(n - shingle, F.lit(0))),
                       lambda i: F.shiftrightunsigned(F.xxhash64(*(F.get(hashes, i + j) for j in range(shingle))), 64 - HASH_BITS))
    blank = (n == 1) & (F.get(hashes, F.lit(0)) == F.xxhash64(F.lit("")))
    least = F.slice(F.sort_array(F.array_distinct(runs)), 1, k)
    return df.withColumn(name, F.when(blank, F.array().cast("array<bigint>")).otherwise(least)).drop(hashes)


def merged(a: Column, b: Column, k: int = K) -> Column:
    """The sketch of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the two texts' distinct shingles that both have."""
    both = merged(a, b, k)
    shared = F.size(F.array_intersect(F.array_intersect(both, a), b))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))


def shingle_count(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles."""
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) * 2.0 ** HASH_BITS / (F.element_at(a, -1) + 1))


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 for an empty first."""
    shared = resemblance(a, b, k) * shingle_count(merged(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / shingle_count(a, k)))


def merge_groups(df: DataFrame, by: str, sketch: str, k: int = K) -> DataFrame:
    """One sketch for each value of ``by``. A task holds ``k`` hashes of a group at a time, not all."""
    hashes = df.select(by, F.explode(sketch).alias("_hash")).distinct()
    least = hashes.withColumn("_place", F.row_number().over(Window.partitionBy(by).orderBy("_hash"))).where(F.col("_place") <= k)
    return least.groupBy(by).agg(F.sort_array(F.collect_list("_hash")).alias(sketch))


def as_text(sketch: Column) -> Column:
    """A sketch as hexadecimal digits, ``HASH_BITS / 4`` for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.lpad(F.hex(h), HASH_BITS // 4, "0"))), "")


def in_ranges(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """Deal rows into ranges of the long ``key``, for ``next_values``: one shuffle, no global sort.

    Ranges lie between quantiles of the key. The row at the start of a range also goes to the end of
    the range before, and the first row of all to the end of the last, so each range holds whatever
    follows its rows. Rows without a key come first.
    """
    n = 2 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    least, quantiles = documents.agg(F.min(key), F.percentile_approx(key, [i / n for i in range(1, n)], 20 * n)).first()
    bounds = sorted(set(quantiles or []) - {least})
    # A row's range is the number of bounds up to its key: first whole groups of bounds, then single ones.
    step = max(1, int(len(bounds) ** 0.5))
    groups = [bounds[i:i + step] for i in range(0, len(bounds), step)] or [[]]
    group = F.size(F.filter(_longs([g[0] for g in groups if g]), lambda b: b <= F.col(key)))
    own = F.get(F.array(*map(_longs, groups)), F.greatest(group - 1, F.lit(0)))
    place = F.greatest(group - 1, F.lit(0)) * step + F.size(F.filter(own, lambda b: b <= F.col(key)))

    def spot(at: Column, copy: bool, wrapped: bool) -> Column:
        return F.struct(at.cast("int").alias("range"), F.lit(copy).alias("copy"), F.lit(wrapped).alias("wrapped"))

    spots = F.array(spot(place, False, False),
                    F.when(F.array_contains(own, F.col(key)), spot(place - 1, True, False)),
                    F.when(F.col(key) == F.lit(least), spot(F.lit(len(bounds)), True, True)))
    return (documents.withColumn("_spot", F.explode(F.filter(spots, lambda x: x.isNotNull())))
            .withColumn("_range", F.col("_spot.range")).repartition(n, "_range"))


def _longs(values: list[int]) -> Column:
    return (F.split(F.lit(",".join(map(str, values))), ",") if values else F.array()).cast("array<bigint>")


def next_values(ranges: DataFrame, values: list[str], key: str = "doc_id") -> DataFrame:
    """Add ``next_<value>`` to the rows of ``in_ranges``: the value in the row with the next larger key.

    After the last row comes the first. Rows with equal keys follow each other in any order.
    """
    order = Window.partitionBy("_range").orderBy("_spot.wrapped", key, "_spot.copy")
    found = ranges.select("*", *(F.lead(value).over(order).alias(f"next_{value}") for value in values))
    return found.where("not _spot.copy").drop("_range", "_spot")
