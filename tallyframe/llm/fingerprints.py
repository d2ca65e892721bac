"""Document fingerprints: the k smallest hashes of a text's word shingles.

A bottom-k sketch is a uniform sample of the distinct shingles. Sketches can be merged into the sketch of a union, and
two sketches estimate the resemblance (Jaccard similarity) and containment of their texts (Broder, 1997). Estimates are
exact when the texts have fewer than k distinct shingles. Only built-in Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.scalars import let
from tallyframe.llm.corpus import texts, words


@dataclass(frozen=True)
class BottomK:
    """Build and compare bottom-k sketches, each an ascending ``array<bigint>`` of at most ``k`` hashes.

    The standard error of a resemblance estimate is at most ``0.5 / sqrt(k)``.
    """

    k: int = 128
    shingle_words: int = 5

    def sketch(self, text: Column) -> Column:
        """Compute the sketch of a text.

        A text shorter than a shingle counts as one shingle. A null text or one without words yields an empty sketch.
        """

        def hash_shingles(tokens: Column) -> Column:
            n_shingles = F.greatest(F.size(tokens) - self.shingle_words + 1, F.lit(1))
            hashes = F.transform(
                F.sequence(F.lit(0), n_shingles - 1),
                lambda start: F.xxhash64(
                    *(
                        F.get(tokens, start + offset)
                        for offset in range(self.shingle_words)
                    )
                ),
            )
            return F.when(F.size(tokens) > 0, hashes).otherwise(F.array())

        return self._smallest(F.array_distinct(let(words(text), hash_shingles)))

    def merge(self, *sketches: Column) -> Column:
        """Merge sketches into the sketch of the union of their shingles.

        Chunks of one text must overlap by ``shingle_words - 1`` words to reproduce the sketch of the full text.
        """
        return self._smallest(F.array_distinct(F.concat(*sketches)))

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two texts from their sketches. Two empty sketches have similarity 1."""
        union_sketch = self.merge(left, right)
        n_shared = F.size(
            F.array_intersect(F.array_intersect(left, right), union_sketch)
        )
        return F.coalesce(F.try_divide(n_shared, F.size(union_sketch)), F.lit(1.0))

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of ``query``'s shingles that also occur in ``reference``; 1 if ``query`` is empty.

        If ``reference`` has all ``k`` hashes, only hashes up to its largest are comparable. If ``query`` has none in
        that range, the result is null.
        """
        kth_hash = F.get(reference, self.k - 1)
        comparable = let(
            kth_hash,
            lambda limit: F.filter(
                query, lambda value: limit.isNull() | (value <= limit)
            ),
        )
        fraction = F.try_divide(
            F.size(F.array_intersect(query, reference)), F.size(comparable)
        )
        return F.when(F.size(query) == 0, 1.0).otherwise(fraction)

    def distinct_shingles(self, sketch: Column) -> Column:
        """Return the unbiased cardinality estimate ``(k - 1) / u``, where ``u`` is the k-th hash scaled to [0, 1]."""
        u = F.get(sketch, self.k - 1) / 2.0**64 + 0.5
        return F.coalesce(
            F.try_divide(F.lit(self.k - 1), u), F.size(sketch).cast("double")
        )

    def _smallest(self, hashes: Column) -> Column:
        return F.slice(F.sort_array(hashes), 1, self.k)


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a hex string, with 16 digits per hash."""
    return F.concat_ws(
        "", F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0"))
    )


def fingerprint_documents(docs: DataFrame, sketcher: BottomK = BottomK()) -> DataFrame:
    """Return ``doc_id``, ``sketch`` and the estimated ``n_shingles`` for each input row, without a shuffle.

    Equal texts have equal sketches, whose size is bounded regardless of text length. Null ids pass through, duplicate
    rows are preserved, and empty input yields no rows.
    """
    sketched = texts(docs).select(
        "doc_id", sketcher.sketch(F.col("text")).alias("sketch")
    )
    return sketched.withColumn(
        "n_shingles", sketcher.distinct_shingles(F.col("sketch"))
    )


def merge_fingerprints(
    fingerprints: DataFrame, keys: Sequence[str], sketcher: BottomK = BottomK()
) -> DataFrame:
    """Merge the ``sketch`` column per group, such as the pages of a site. Returns ``keys``, ``sketch``, ``n_shingles``.

    Spark also applies the rank limit before the shuffle, so each task sends only its smallest hashes, even for a very
    large group. Null keys form their own group.
    """
    hashes = fingerprints.select(
        F.struct(*keys).alias("key"), F.explode_outer("sketch").alias("hash")
    ).distinct()
    ranked = hashes.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
        ),
    )
    bottom_k = ranked.filter(F.col("rank") <= sketcher.k)
    merged = bottom_k.groupBy("key").agg(
        F.sort_array(F.collect_list("hash")).alias("sketch")
    )
    return merged.select(
        "key.*",
        "sketch",
        sketcher.distinct_shingles(F.col("sketch")).alias("n_shingles"),
    )
