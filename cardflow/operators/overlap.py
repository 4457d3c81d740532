"""Exact top-N Jaccard similarity join that avoids a full self-join on set members.

A member of n sets generates n²/2 pairs, so the most frequent members would dominate the cost.
Two filters prune candidate pairs without introducing false negatives:

- Prefix filter: if two sets share k members, both contain k - 1 members more frequent than the
  rarest shared one. Each set can therefore exclude its k - 1 most frequent members (its suffix)
  from candidate generation and check them during verification. See Chaudhuri, Ganti and Kaushik,
  "A Primitive Operator for Similarity Joins in Data Cleaning" (2006).
- Length filter: Jaccard similarity is at most the smaller size divided by the larger. Sets of
  similar size are compared first, giving each set a similarity threshold for its top N. Any other
  pair must be able to reach the threshold of one of its sets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.operators.joins import lookup_join
from cardflow.operators.ordered import top_per_group
from cardflow.session import get_shuffle_partitions
from cardflow.sources.storage import materialize

_IS_SIMILAR_SIZE = "size_ratio >= 0.5"
_PAIR_COLUMNS = ["a", "b", "sizes"]


def find_similar_sets(
    memberships: DataFrame, top_n: int, min_overlap: int, block_size: int = 256
) -> DataFrame:
    """Find each set's ``top_n`` most similar sets that share at least ``min_overlap`` members.

    ``memberships`` has distinct (``set_id``, ``member``) rows and is evaluated twice. The result
    has ``set_id``, ``other_id``, ``shared`` and ``jaccard``. Callers must still rank it: it includes
    all ties for last place and any additional pairs that the filters did not prune.
    """
    degrees = memberships.groupBy("member").agg(F.count("*").alias("degree"))
    members = materialize(lookup_join(memberships, degrees, ["member"], "inner"))
    summaries = materialize(_summarize_sets(members, min_overlap))

    def find_matches(sets_with_threshold: DataFrame, pair_filter: str) -> DataFrame:
        joined = lookup_join(members, sets_with_threshold, ["set_id"], "inner")
        candidates = _generate_candidate_pairs(
            joined.filter("struct(degree, member) <= edge"), block_size
        )
        return _verify_candidate_pairs(
            candidates.filter(pair_filter), summaries, members, min_overlap
        )

    initial_matches = materialize(
        find_matches(summaries.withColumn("floor", F.lit(0.0)), _IS_SIMILAR_SIZE)
    )
    ranked = top_per_group(initial_matches, ["set_id"], [F.desc("jaccard")], top_n)
    thresholds = ranked.filter(F.col("rank_no") == top_n).selectExpr(
        "set_id", "jaccard AS floor"
    )
    sets_with_threshold = summaries.join(thresholds, "set_id", "left").fillna(
        {"floor": 0.0}
    )
    return initial_matches.union(
        find_matches(
            sets_with_threshold, f"NOT {_IS_SIMILAR_SIZE} AND size_ratio >= floor"
        )
    )


def _summarize_sets(members: DataFrame, min_overlap: int) -> DataFrame:
    """Compute prefix filter metadata for each set with at least ``min_overlap`` members.

    ``left_out`` is the suffix and ``edge`` is the most frequent prefix member. ``bits`` is a 64-bit
    Bloom filter of the set's members, so an unset bit proves that a member is absent.
    """
    bit = F.expr("shiftleft(1L, pmod(hash(member), 64))")
    in_suffix = F.col("rank_no") < min_overlap
    sizes = members.groupBy("set_id").agg(
        F.count("*").alias("size"), F.bit_or(bit).alias("bits")
    )
    most_frequent = top_per_group(
        members, ["set_id"], [F.desc("degree"), F.desc("member")], min_overlap
    )
    suffixes = most_frequent.groupBy("set_id").agg(
        F.min(F.struct("degree", "member")).alias("edge"),
        F.collect_list(F.when(in_suffix, F.col("member"))).alias("left_out"),
        F.bit_or(F.when(in_suffix, bit).otherwise(0)).alias("left_bits"),
    )
    return sizes.filter(F.col("size") >= min_overlap).join(suffixes, "set_id")


def _generate_candidate_pairs(prefixes: DataFrame, block_size: int) -> DataFrame:
    """Pair up sets on each shared prefix member, distributing work as tiles of two bounded blocks.

    ``a`` is the set with the less frequent prefix boundary (``edge``). Any shared member that does
    not generate the pair is in the suffix of ``a``, and ``unseen`` is an upper bound on their count.
    """
    set_struct = """struct(
        set_id, size, floor, bits, left_bits, size(left_out) - bit_count(left_bits) AS hidden,
        struct(edge.degree, edge.member, set_id) AS place
    )"""
    blocks = (
        prefixes.withColumn("blocks", F.expr(f"degree div {block_size} + 1"))
        .groupBy("member", "blocks", F.expr("pmod(xxhash64(set_id), blocks) AS block"))
        .agg(F.expr(f"collect_list({set_struct}) AS sets"))
    )
    left_blocks = blocks.selectExpr(
        "member",
        "sets AS lefts",
        "block AS row",
        "explode(sequence(block, blocks - 1)) AS column",
    )
    right_blocks = blocks.selectExpr(
        "member",
        "sets AS rights",
        "block AS column",
        "explode(sequence(0, block)) AS row",
    )

    def build_pair_expr(template: str) -> str:
        return f"if(x.place < y.place, {template.format(a='x', b='y')}, {template.format(a='y', b='x')})"

    tile_keys = ["member", "row", "column"]
    # Tiles are small but compute-heavy, so AQE must not coalesce these partitions.
    return (
        left_blocks.repartition(
            get_shuffle_partitions(prefixes.sparkSession), *tile_keys
        )
        .join(right_blocks.hint("merge"), tile_keys)
        .selectExpr("row", "column", "rights", "explode(lefts) AS x")
        .selectExpr("row", "column", "x", "explode(rights) AS y")
        .filter("row < column OR x.set_id < y.set_id")
        .selectExpr(
            build_pair_expr("{a}.set_id") + " AS a",
            build_pair_expr("{b}.set_id") + " AS b",
            build_pair_expr("bit_count({a}.left_bits & {b}.bits) + {a}.hidden")
            + " AS unseen",
            "x.size + y.size AS sizes",
            "least(x.size, y.size) / greatest(x.size, y.size) AS size_ratio",
            "least(x.floor, y.floor) AS floor",
        )
    )


def _verify_candidate_pairs(
    candidates: DataFrame, summaries: DataFrame, members: DataFrame, min_overlap: int
) -> DataFrame:
    """Prune pairs by their upper bound, compute exact similarity and emit both directions."""
    viable_pairs = (
        candidates.groupBy(*_PAIR_COLUMNS, "unseen", "floor")
        .agg(F.count("*").alias("met"))
        .withColumn("most", F.col("met") + F.col("unseen"))
        .filter(f"most >= {min_overlap} AND most / greatest(sizes - most, 1) >= floor")
    )
    with_suffix = lookup_join(
        viable_pairs, summaries.selectExpr("set_id AS a", "left_out"), ["a"], "inner"
    )
    probes = with_suffix.select(
        *_PAIR_COLUMNS, "met", F.explode_outer("left_out").alias("member")
    )
    b_members = members.selectExpr("set_id AS b", "member", "true AS held")
    return (
        probes.join(b_members, ["b", "member"], "left")
        .groupBy(*_PAIR_COLUMNS, "met")
        .agg(F.expr("met + count(held) AS shared"))
        .filter(F.col("shared") >= min_overlap)
        .selectExpr(
            "stack(2, a, b, b, a) AS (set_id, other_id)",
            "shared",
            "shared / (sizes - shared) AS jaccard",
        )
    )
