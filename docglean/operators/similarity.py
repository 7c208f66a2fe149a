"""Exact Jaccard set similarity join that avoids an all-pairs comparison.

Identical sets are deduplicated first. Elements are then sorted by ascending frequency: two similar
sets must share an element in their prefixes, so only sets that do are compared (prefix filtering;
Xiao, Wang, Lin and Yu, 2008). Most of these candidate pairs have little other overlap. A bitmap
filter prunes them inside the join, so they are never shuffled (Sandes, Teodoro and Melo, 2020).
Neither filter produces false negatives.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docglean.functions import evaluate_once
from docglean.operators.graphs import connected_components
from docglean.operators.joins import materialize_lookup
from docglean.scratch import checkpoint

TILE_SIZE = 64
# The 64-bit words of a set's bitmap, in which each element flips one bit.
_BITMAP_COLUMNS = ("bits0", "bits1", "bits2", "bits3")
_SET_METADATA_EXPR = (
    f"struct(size, set_id, size - skipped AS remaining, {', '.join(_BITMAP_COLUMNS)})"
)


class SetSimilarityJoin:
    """Similarity self-join over sets of ``element`` values, grouped by the ``owner`` columns.

    ``rows`` must be distinct. Two sets are similar if their Jaccard similarity is at least
    ``threshold``. Each set must fit in a single row, but any number of owners may share a set or
    an element: skewed join keys are salted into tiles that run in different tasks. A tile holds
    about ``tile_size`` owners of one set, or ``tile_size ** 2`` sets that share one element.
    """

    def __init__(
        self,
        rows: DataFrame,
        owner: Sequence[str],
        element_cols: Sequence[str],
        threshold: Fraction,
        tile_size: int = TILE_SIZE,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        self._shared = threshold.numerator
        self._either = threshold.denominator
        self._tiles = F.ceil(F.count("*") / tile_size).alias("tiles")
        self._sets_per_tile = tile_size**2

        bit_expr = "shiftleft(1L, hash(id) & 63)"
        word_expr = f"pmod(xxhash64(id), {len(_BITMAP_COLUMNS)})"
        bitmap_aggs = (
            F.expr(f"bit_xor(if({word_expr} = {index}, {bit_expr}, 0L)) AS {name}")
            for index, name in enumerate(_BITMAP_COLUMNS)
        )
        rows = checkpoint(rows.select(F.struct(*owner).alias("owner"), *element_cols))
        element_counts = (
            rows.groupBy(*element_cols)
            .count()
            .withColumn("id", F.monotonically_increasing_id())
        )
        owner_sets = checkpoint(
            rows.join(materialize_lookup(element_counts), list(element_cols))
            .groupBy("owner")
            .agg(
                F.expr("sort_array(collect_list(struct(count, id))).id AS elements"),
                *bitmap_aggs,
            )
            .withColumn("set_id", F.expr("unhex(sha2(string(elements), 256))"))
        )
        self._owners = owner_sets.select("set_id", "owner")
        self._sets = checkpoint(
            owner_sets.groupBy("set_id").agg(
                *(F.first(name).alias(name) for name in ("elements", *_BITMAP_COLUMNS)),
                F.count("*").alias("owners"),
                self._tiles,
            )
        )

    def pairs(self) -> DataFrame:
        """Return all similar pairs, ``owner_a`` < ``owner_b``, with ``shared`` and ``similarity``."""
        prefixes = self._prefixes()
        tile_counts = materialize_lookup(
            prefixes.groupBy("element").agg(self._tiles_for(F.count("*")))
        )
        prefixes = prefixes.join(tile_counts, "element")
        similar_pairs = self._verified(
            self._candidates(prefixes, prefixes, ["element"])
        )
        identical_pairs = self._sets.filter("owners > 1").selectExpr(
            "set_id AS source",
            "set_id AS target",
            "size(elements) AS shared",
            "1D AS similarity",
        )
        return self._with_owners(similar_pairs.unionByName(identical_pairs)).selectExpr(
            "least(one, other) AS owner_a",
            "greatest(one, other) AS owner_b",
            "shared",
            "similarity",
        )

    def groups(self) -> DataFrame:
        """Return each ``owner`` with its ``group``, a connected component of the similarity graph.

        A large group of near-duplicates would produce a quadratic number of similar pairs. To avoid
        that, sets sharing a high-frequency element are first compared with one representative, and
        the exact search then only pairs sets that are still in different clusters.
        """
        clusters = checkpoint(self._clusters_of_crowds())
        nodes = clusters.withColumnRenamed("cluster", "node")
        components = connected_components(nodes, self._bridges(clusters))
        return self._owners.join(components, "set_id").selectExpr(
            "owner", "component AS group"
        )

    def _clusters_of_crowds(self) -> DataFrame:
        prefixes = self._prefixes()
        representative = F.min(F.struct("set_id", "size", *_BITMAP_COLUMNS)).alias("b")
        representatives = (
            prefixes.groupBy("element")
            .agg(representative, self._tiles)
            .filter("tiles > 1")
        )
        candidates = (
            prefixes.selectExpr("element", f"{_SET_METADATA_EXPR} AS a")
            .join(materialize_lookup(representatives), "element")
            .filter(self._bitmaps_allow())
            .selectExpr("a.set_id AS source", "b.set_id AS target")
        )
        edges = self._verified(candidates.distinct())
        clusters = connected_components(self._sets.selectExpr("set_id AS node"), edges)
        return clusters.toDF("set_id", "cluster")

    def _bridges(self, clusters: DataFrame) -> DataFrame:
        """Return a cluster-to-cluster edge for each pair of similar sets in different clusters.

        Sets ``inside`` an element's largest cluster are only joined to sets outside it. Sets
        outside it are joined to all of the element's sets.
        """
        prefixes = checkpoint(self._prefixes().join(clusters, "set_id"))
        cluster_counts = prefixes.groupBy("element", "cluster").count()
        element_stats = cluster_counts.groupBy("element").agg(
            F.count("*").alias("clusters"),
            F.max_by("cluster", "count").alias("largest"),
            self._tiles_for(F.sum("count")),
        )
        shared_prefixes = prefixes.join(
            materialize_lookup(element_stats.filter("clusters > 1")), "element"
        )
        inside_expr = "explode(if(cluster = largest, array(false), array(false, true)))"
        larger = shared_prefixes.withColumn("inside", F.expr(inside_expr))
        smaller = shared_prefixes.selectExpr(
            "*", "cluster = largest AS inside", "cluster AS partner"
        )
        candidates = self._candidates(
            larger,
            smaller,
            ["element", "inside"],
            of_larger=["cluster"],
            of_smaller=["partner"],
        ).filter("cluster != partner")
        return self._verified(candidates).selectExpr(
            "cluster AS source", "partner AS target"
        )

    def _prefixes(self) -> DataFrame:
        """Explode each set's prefix, which must contain the first element shared with a similar set.

        If the other set is at least as large, that element is in the shorter ``early`` prefix.
        """
        slack_expr = f"size * {self._either - self._shared}L"
        prefix_expr = f"slice(elements, 1, int({slack_expr} div {self._either} + 1))"
        return (
            self._sets.withColumn("size", F.size("elements"))
            .selectExpr(
                "set_id",
                "size",
                *_BITMAP_COLUMNS,
                f"posexplode({prefix_expr}) AS (skipped, element)",
            )
            .withColumn(
                "early",
                F.expr(f"skipped <= {slack_expr} div {self._either + self._shared}"),
            )
        )

    def _tiles_for(self, set_count: Column) -> Column:
        """Return the tile count, capped at the shuffle partitions as sets are replicated per tile."""
        num_partitions = int(
            self._sets.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return F.least(
            F.ceil(set_count / self._sets_per_tile), F.lit(num_partitions)
        ).alias("tiles")

    def _candidates(
        self,
        larger: DataFrame,
        smaller: DataFrame,
        join_keys: list[str],
        of_larger: Sequence[str] = (),
        of_smaller: Sequence[str] = (),
    ) -> DataFrame:
        """Return distinct candidate pairs matched on ``join_keys``, with each side's extra columns."""
        salted = larger.selectExpr(
            *join_keys,
            *of_larger,
            "pmod(xxhash64(set_id), tiles) AS tile",
            f"{_SET_METADATA_EXPR} a",
        )
        replicated = smaller.filter("early").selectExpr(
            *join_keys,
            *of_smaller,
            "explode(sequence(0, tiles - 1)) AS tile",
            f"{_SET_METADATA_EXPR} b",
        )
        max_overlap = F.least("a.remaining", "b.remaining")
        positional_filter = self._is_enough(max_overlap, F.expr("a.size + b.size"))
        return (
            salted.join(replicated, [*join_keys, "tile"])
            .filter(self._bitmaps_allow() & positional_filter & F.expr("a > b"))
            .selectExpr(
                "a.set_id AS source", "b.set_id AS target", *of_larger, *of_smaller
            )
            .distinct()
        )

    def _bitmaps_allow(self) -> Column:
        """Build the bitmap filter: each differing bit implies an element unique to ``a`` or ``b``."""
        hamming_distance = " + ".join(
            f"bit_count(a.{name} ^ b.{name})" for name in _BITMAP_COLUMNS
        )
        max_overlap = F.expr(f"shiftright(a.size + b.size - ({hamming_distance}), 1)")
        return self._is_enough(max_overlap, F.expr("a.size + b.size"))

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Keep the ``pairs`` that meet the threshold, adding ``shared`` and ``similarity``."""
        sets = self._sets.select("set_id", "elements")
        overlap = F.col("shared")
        total_size = F.size("a") + F.size("b")
        return (
            pairs.join(sets.toDF("source", "a"), "source")
            .join(sets.toDF("target", "b"), "target")
            .withColumn("shared", evaluate_once(F.size(F.array_intersect("a", "b"))))
            .filter(self._is_enough(overlap, total_size))
            .select(
                *pairs.columns,
                overlap,
                (overlap / (total_size - overlap)).alias("similarity"),
            )
        )

    def _with_owners(self, pairs: DataFrame) -> DataFrame:
        """Expand set pairs into owner pairs: ``one`` owns the source and ``other`` the target."""
        tile_counts = self._sets.selectExpr("set_id AS target", "tiles")
        source_owners = (
            pairs.join(tile_counts, "target")
            .withColumn("tile", F.expr("explode(sequence(0, tiles - 1))"))
            .join(self._owners.toDF("source", "one"), "source")
        )
        target_owners = (
            self._owners.toDF("target", "other")
            .join(tile_counts, "target")
            .selectExpr("target", "other", "pmod(xxhash64(other), tiles) AS tile")
        )
        return source_owners.join(target_owners, ["target", "tile"]).filter(
            "source != target OR one < other"
        )

    def _is_enough(self, overlap: Column, total_size: Column) -> Column:
        """Check the Jaccard threshold in integer arithmetic, given the sum of both set sizes."""
        overlap = overlap.cast("bigint")
        total_size = total_size.cast("bigint")
        return overlap * self._either >= (total_size - overlap) * self._shared
