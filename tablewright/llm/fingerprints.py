"""Bottom-k sketches: fixed-size, mergeable fingerprints of a text's set of word shingles.

A sketch is a sorted array of the ``k`` smallest distinct shingle hashes, which form a uniform
sample. Sets with fewer than ``k`` shingles are stored in full, so their estimates are exact.
See Broder, "On the Resemblance and Containment of Documents" (1997), and Beyer et al., "On
Synopses for Distinct-Value Estimation Under Multiset Operations" (2007).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    conv,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tablewright.functions.names import named
from tablewright.llm.expressions import WORD, let

_HEX_DIGITS = 15
_HASH_BITS = 4 * _HEX_DIGITS


@dataclass(frozen=True)
class BottomKSketch:
    """Column expressions to build, merge and compare sketches of ``k`` hashes.

    Case and whitespace are normalized. A text with fewer than ``shingle_words`` words is a single
    shingle; a null or blank text produces an empty sketch. Texts are never truncated, and identical
    texts have identical sketches. The expressions do not hard-code any column names, so extra
    columns, duplicate rows and empty DataFrames need no special handling.
    """

    k: int = 128
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.k < 2 or self.shingle_words < 1:
            raise ValueError("k must be at least 2 and shingle_words at least 1")

    def sketch(self, text: Column) -> Column:
        """Compute the sketch of a text as an ``array<bigint>``."""
        words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD), 0)
        return self._least(array_distinct(let(words, self._shingle_hashes)))

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two sketches into the sketch of the union of their shingle sets.

        Merging chunks that overlap by ``shingle_words - 1`` words yields the full text's sketch.
        """
        return self._least(array_union(left, right))

    def merge_groups(
        self, df: DataFrame, group_cols: Sequence[str], sketch_col: str
    ) -> DataFrame:
        """Merge the sketches in ``sketch_col``, returning one row per group.

        Each task emits only its ``k`` smallest hashes per group, so groups can be of any size.
        """
        hashes = df.select(
            struct(*map(named, group_cols)).alias("group"),
            explode_outer(named(sketch_col)).alias("hash"),
        ).distinct()
        window = Window.partitionBy("group").orderBy(asc_nulls_last("hash"))
        return (
            hashes.withColumn("place", row_number().over(window))
            .filter(col("place") <= self.k)
            .groupBy("group")
            .agg(sort_array(collect_list("hash")).alias("merged"))
            .select("group.*", col("merged").alias(sketch_col))
        )

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two shingle sets; return 1 if both are empty."""

        def estimate_jaccard(sample: Column) -> Column:
            n_shared = size(array_intersect(left, right))
            return coalesce(try_divide(n_shared, size(sample)), lit(1.0))

        return let(
            self._seen_by_both(array_union(left, right), left, right), estimate_jaccard
        )

    def containment(self, part: Column, whole: Column) -> Column:
        """Estimate the fraction of ``part`` contained in ``whole``; return 1 if ``part`` is empty.

        The result is null if ``whole`` is so much larger that no hash of ``part`` falls within the
        range covered by its sketch.
        """
        n_sampled = size(self._seen_by_both(part, part, whole))
        n_shared = size(array_intersect(part, whole))
        return when(size(part) == 0, 1.0).otherwise(try_divide(n_shared, n_sampled))

    def distinct_count(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles, with a relative error near ``1 / sqrt(k)``."""
        estimate = (self.k - 1) * float(2**_HASH_BITS) / self._horizon(sketch)
        return when(size(sketch) < self.k, size(sketch).cast("double")).otherwise(
            estimate
        )

    def _shingle_hashes(self, words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            shingle = (
                get(words, start + offset) for offset in range(self.shingle_words)
            )
            return shiftrightunsigned(xxhash64(*shingle), 64 - _HASH_BITS)

        starts = sequence(lit(0), greatest(size(words) - self.shingle_words, lit(0)))
        return when(size(words) > 0, transform(starts, hash_shingle)).otherwise(array())

    def _least(self, hashes: Column) -> Column:
        return F.slice(sort_array(hashes), 1, self.k)

    def _horizon(self, sketch: Column) -> Column:
        """Return the hash threshold up to which the sketch contains every member of its set."""
        return coalesce(get(sketch, self.k - 1), lit(2**_HASH_BITS))

    def _seen_by_both(self, hashes: Column, left: Column, right: Column) -> Column:
        threshold = least(self._horizon(left), self._horizon(right))
        return let(
            threshold, lambda limit: F.filter(hashes, lambda value: value <= limit)
        )


def to_fingerprint(sketch: Column) -> Column:
    """Serialize a sketch as a string of fixed-width hexadecimal hashes."""
    return array_join(transform(sketch, lambda x: lpad(F.hex(x), _HEX_DIGITS, "0")), "")


def from_fingerprint(fingerprint: Column) -> Column:
    """Deserialize a sketch from a string produced by ``to_fingerprint``."""
    hex_hashes = regexp_extract_all(fingerprint, lit(f".{{{_HEX_DIGITS}}}"), 0)
    return transform(hex_hashes, lambda hex_hash: conv(hex_hash, 16, 10).cast("bigint"))
