"""An exact Jaccard self-join on word shingles, using the grouped prefix join (Bouros, Ge and Mamoulis, 2012).

With shingles ordered by ascending frequency, two sets can only reach the threshold if their prefixes
share a token. Documents with the same size and prefix pass or fail that filter together, so they
are collapsed into one group. Group pairs are filtered by prefix, size, position and bitmap
(Sandes, Teodoro and Melo, 2020). The join emits only the remaining candidates, which are expanded
into document pairs and verified against their full texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    size,
    xxhash64,
)

from nearsky.llm.components import connected_components, relabel
from nearsky.llm.documents import deduplicate_by_id, sanitise_text
from nearsky.llm.kernels import shingles, text
from nearsky.llm.kernels.memory import release_memory
from nearsky.llm.prefixes import document_prefixes
from nearsky.operators.joins import broadcast_if_small, join_lookup
from nearsky.operators.ranking import first_per_group
from nearsky.workspace import stage

SHINGLE_WORDS = 5
THRESHOLD = 0.8

_BITMAP_COLUMNS = [f"bits{word}" for word in range(shingles.BITMAP_WORDS)]


def _with_other_prefix(df: DataFrame, *exclude: str) -> DataFrame:
    return df.toDF(
        *(name if name in exclude else f"other_{name}" for name in df.columns)
    )


def _passes_size_filter() -> Column:
    return (col("other_size") <= col("reach")) & (col("size") <= col("other_reach"))


def _bitmap_aggregates() -> list[Column]:
    """Return aggregates for the bitwise AND of the bitmaps and ``spread``, an upper bound on any member's extra bits."""
    n_varying_bits = sum(
        bit_count(bit_or(bits).bitwiseXOR(bit_and(bits))) for bits in _BITMAP_COLUMNS
    )
    return [
        *(bit_and(bits).alias(bits) for bits in _BITMAP_COLUMNS),
        (F.max("spread") + n_varying_bits).alias("spread"),
    ]


class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than the
    shingle size forms a single shingle. Null or blank text has no shingles and matches nothing. The
    threshold is inclusive. Shingles are compared by their 64-bit hashes. Null and duplicate ids are
    removed with ``deduplicate_by_id``, and other columns are ignored.

    Args:
        docs: Rows with ``doc_id`` and ``text``. They are scanned several times, so they should be materialised.
        shingle_words: The number of words per shingle.
        threshold: The minimum similarity for a match, in the range (0, 1].
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        threshold: float = THRESHOLD,
    ):
        self._width = shingle_words
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        if shingle_words < 1 or not 0 < self._threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )
        self._docs = deduplicate_by_id(docs)
        texts = self._docs.select(
            col("doc_id").cast("bigint"), sanitise_text().alias("text")
        )
        self._sets = stage(
            document_prefixes(texts, shingle_words, self._threshold), "prefixes"
        )
        distinct_sets = first_per_group(
            self._sets.filter(size("prefix") > 0), ["digest"], ["doc_id"]
        )
        bitmap_cols = {
            bits: col("bitmap")[word] for word, bits in enumerate(_BITMAP_COLUMNS)
        } | {"spread": lit(0)}
        grouped = distinct_sets.withColumns(
            {"group": xxhash64("size", "unique", "prefix"), **bitmap_cols}
        )
        self._members = stage(grouped.drop("bitmap"), "members")
        self._texts = stage(
            texts.join(
                broadcast_if_small(self._members.select("doc_id")), "doc_id", "semi"
            ),
            "texts",
        )

    def membership(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``representative``, the smallest id with the same shingles."""
        representatives = self._members.select(
            "digest", col("doc_id").alias("representative")
        )
        return join_lookup(
            self._sets.select("doc_id", "size", "digest"),
            representatives,
            ["digest"],
            "left",
        ).select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("representative", "doc_id").alias("representative"),
        )

    def links(self) -> DataFrame:
        """Return matching representatives ``a`` < ``b`` with intersection size ``shared`` and union size ``combined``.

        The pair count is quadratic in the size of a near-duplicate cluster. ``components`` skips most of these pairs.
        """
        members = self._members.withColumn("component", col("group"))
        self_pairs = members.select(
            "group", "component", "group", "component"
        ).distinct()
        return self._verify(members, self._groups_across(members).union(self_pairs))

    def components(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its connected component.

        Groups are first compared with one leader per prefix token, which connects most of a
        near-duplicate cluster at linear cost. The full join then runs only between documents in
        different components, since an edge within a component cannot change the result.
        """
        singletons = self._members.withColumn("component", col("doc_id"))
        initial_components = connected_components(
            self._verify(self._members, self._groups_and_leaders())
        )
        members = stage(relabel(singletons, "component", initial_components), "members")
        edges = self._verify(members, self._groups_across(members))
        labels = members.select(col("doc_id").alias("node"), "component")
        final_components = connected_components(edges.select("a", "b").union(labels))
        return relabel(
            self.membership().withColumnRenamed("representative", "component_id"),
            "component_id",
            final_components,
        )

    def survivors(self) -> DataFrame:
        """Return the input row with the smallest id in each component, preserving all columns."""
        duplicate_ids = (
            self.components()
            .filter(col("doc_id") != col("component_id"))
            .select("doc_id")
        )
        return self._docs.join(broadcast_if_small(duplicate_ids), "doc_id", "anti")

    def _bitmaps_allow(self) -> Column:
        """Check whether the bitmap lower bound on a pair's symmetric difference is small enough for a match."""
        numerator, denominator = self._threshold.as_integer_ratio()
        hamming_distance = sum(
            bit_count(col(bits).bitwiseXOR(col(f"other_{bits}")))
            for bits in _BITMAP_COLUMNS
        )
        min_difference = (
            hamming_distance.cast("bigint") - col("spread") - col("other_spread")
        )
        return min_difference * (denominator + numerator) <= (
            col("size") + col("other_size")
        ) * (denominator - numerator)

    def _postings(self, groups: DataFrame) -> DataFrame:
        """Explode each group's prefix into one row per token, with the positional size bound ``reach``.

        If a token is the first that two sets share, their overlap is limited to the suffix starting
        there. ``reach`` is the largest size the other set can have and still meet the threshold.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        tokens = groups.select("*", posexplode("prefix").alias("position", "token"))
        postings = tokens.withColumn("position", col("position") + col("unique")).drop(
            "prefix", "unique"
        )
        return postings.withColumn(
            "reach",
            expr(
                f"(size - position) * {numerator + denominator} div {numerator} - size"
            ),
        )

    def _groups_and_leaders(self) -> DataFrame:
        """Pair each group with its own first member and, per token, that of the group where the token occurs earliest."""
        groups = self._members.groupBy("group", "size", "unique", "prefix").agg(
            F.min("doc_id").alias("doc_id")
        )
        postings = self._postings(groups)
        leaders = _with_other_prefix(
            first_per_group(postings, ["token"], ["position", "doc_id"]), "token"
        )
        leader_pairs = (
            join_lookup(postings, leaders, ["token"])
            .filter(_passes_size_filter())
            .select("group", "other_doc_id")
        )
        return leader_pairs.union(groups.select("group", "doc_id")).distinct()

    def _groups_across(self, members: DataFrame) -> DataFrame:
        """Split groups by component and return all cross-component group pairs that pass the filters.

        Each token's postings are first aggregated into a few buckets by component and size. A probe
        expands only the buckets that pass the filters, so it never scans its own component.
        """
        groups = members.groupBy("group", "component", "size", "unique", "prefix").agg(
            *_bitmap_aggregates()
        )
        postings = self._postings(groups).drop("position")
        index_postings = postings.filter(col("reach") >= col("size"))
        bucket_keys = ["token", "component", "size"]
        buckets = index_postings.groupBy(bucket_keys).agg(
            F.max("reach").alias("reach"), *_bitmap_aggregates()
        )

        is_candidate = _passes_size_filter() & self._bitmaps_allow()
        is_cross_component = col("other_component") != col("component")
        is_ordered = (col("other_size") < col("size")) | (
            (col("other_size") == col("size"))
            & (col("other_component") < col("component"))
        )
        bucket_matches = join_lookup(
            postings, _with_other_prefix(buckets, "token"), ["token"]
        ).filter(is_cross_component & is_ordered & is_candidate)
        probes = bucket_matches.select(
            *postings.columns, "other_component", "other_size"
        )
        pairs = probes.join(
            _with_other_prefix(index_postings, "token"),
            ["token", "other_component", "other_size"],
        ).filter(is_candidate)
        return pairs.select(
            "group", "component", "other_group", "other_component"
        ).distinct()

    def _verify(self, members: DataFrame, candidates: DataFrame) -> DataFrame:
        """Join ``candidates`` to ``members`` on each side and keep the document pairs that meet the threshold."""
        shingle_words, (numerator, denominator) = (
            self._width,
            self._threshold.as_integer_ratio(),
        )

        def compute_overlap(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in text.slices_by_size(
                    text.byte_lengths(batch["a_text"])
                    + text.byte_lengths(batch["b_text"])
                ):
                    intersection_sizes, union_sizes = (
                        shingles.intersection_and_union_sizes(
                            batch["a_text"][chunk],
                            batch["b_text"][chunk],
                            shingle_words,
                        )
                    )
                    yield pa.record_batch(
                        {
                            "a": batch["a"][chunk],
                            "b": batch["b"][chunk],
                            "shared": intersection_sizes,
                            "combined": union_sizes,
                        }
                    )
            release_memory()

        expanded = candidates
        for side in (members, _with_other_prefix(members)):
            expanded = join_lookup(
                expanded,
                side,
                [name for name in candidates.columns if name in side.columns],
            )
        filtered = expanded.filter(self._bitmaps_allow())
        id_cols = ("doc_id", "other_doc_id")
        pairs = (
            filtered.select(least(*id_cols).alias("a"), greatest(*id_cols).alias("b"))
            .filter("a < b")
            .distinct()
        )
        for endpoint in "ab":
            pairs = pairs.join(self._texts.toDF(endpoint, f"{endpoint}_text"), endpoint)
        overlaps = pairs.mapInArrow(
            compute_overlap, "a bigint, b bigint, shared bigint, combined bigint"
        )
        return overlaps.filter(
            col("shared") * denominator >= col("combined") * numerator
        )
