"""Document fingerprints: the smallest hashes of a text's word shingles.

The k smallest distinct hashes are a uniform sample of the shingles that is the
same wherever a shingle stands. Sketches of parts merge into the sketch of the
whole, and two sketches estimate how alike their texts are. Everything is a
native column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginrisk.llm.ranges import range_of, range_starts

SHINGLE_WORDS = 5
SKETCH_SIZE = 128


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-cased words of a text; none for a blank one."""
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def sketch(words: Column, shingle: int = SHINGLE_WORDS, size: int = SKETCH_SIZE) -> Column:
    """The ``size`` smallest distinct shingle hashes of a column made by :func:`word_hashes`.

    Fewer words than a shingle are one shingle; no words give an empty sketch.
    """
    places = F.sequence(F.lit(1), F.greatest(F.size(words) - shingle + 1, F.lit(1)))
    hashes = F.transform(places, lambda i: F.xxhash64(F.slice(words, i, shingle)))
    return F.when(F.size(words) > 0, F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)).otherwise(
        F.array().cast("array<bigint>"))


def merge(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of two texts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def distinct_shingles(a: Column, size: int = SKETCH_SIZE) -> Column:
    """Number of distinct shingles: exact below ``size``, else estimated from the largest hash kept."""
    share = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Shared shingles as a share of all, 0 to 1; two empty sketches are alike."""
    both = merge(a, b, size)
    shared = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(shared / F.size(both))


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Share of the first text's shingles that the second has too; an empty text is contained in any."""
    shared = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(shared / distinct_shingles(a, size), F.lit(1.0)))


def as_text(a: Column) -> Column:
    """A sketch as a string of 16 hex digits for each hash."""
    return F.lower(F.array_join(F.transform(a, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def with_next(docs: DataFrame, id_col: str, values: list[str]) -> DataFrame:
    """Add ``next``, a struct of the following row's ``values`` in the order of ``id_col``; the first follows the last.

    Rows are cut into ranges of ids, and the first row of each range also goes
    to the range before it, so no task orders the whole table. Rows without an
    id stand before all others. Of rows with one id, the order is that of ``values``.
    """
    starts = range_starts(docs, id_col)
    place = range_of(F.col(id_col), starts)
    home = docs.withColumn("_range", place).withColumn("_lent", F.lit(0))
    # Rows before the first start, which have no id, follow the last row of all.
    lent = (docs.filter(F.col(id_col).isin(starts) | F.col(id_col).isNull()).withColumn("_range", place - 1).withColumn("_lent", F.lit(1))
            .withColumn("_range", F.when(F.col("_range") < 0, max(len(starts) - 1, 0)).otherwise(F.col("_range"))))
    order = Window.partitionBy("_range").orderBy("_lent", F.col(id_col).asc_nulls_first(), *values)
    return (home.union(lent).withColumn("next", F.lead(F.struct(*values)).over(order))
            .filter("_lent = 0").drop("_range", "_lent"))
