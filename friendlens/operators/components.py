"""Connected components of any table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from friendlens.session import stored


def component_members(links: DataFrame, left: str = "a", right: str = "b",
                      max_rounds: int | None = None) -> DataFrame:
    """The component of every linked id, as (id, component_id): its smallest member.

    The graph is contracted until no link is left.  In each round every id
    moves to whichever of itself and its neighbours comes first in an order,
    and links are redrawn between the places moved to.  The first
    order is that of the ids, which settles groups linked through their smallest
    member at once; later ones are random, which removes a constant share of
    the ids on average whatever the shape of the graph.  So a chain of a million ids
    needs a few dozen rounds, and each round works on a smaller graph.  The
    moves are then followed back from the last round to the first.

    Links with a null end and links of an id with itself are ignored.  With
    ``max_rounds`` the call raises if links are left after that many rounds.
    Every table that is joined on is stored, so both sides of a join are plain
    shuffles and Spark can split the ids that hold very many links.
    """
    a, b = F.col(left), F.col(right)
    pairs = stored(links.where(a != b)
                   .select(F.inline(F.array(F.struct(a.alias("src"), b.alias("dst")),
                                            F.struct(b.alias("src"), a.alias("dst")))))
                   .distinct(), "links")
    moves: list[DataFrame] = []
    while not pairs.isEmpty():
        if max_rounds is not None and len(moves) >= max_rounds:
            raise RuntimeError(f"links are left after {max_rounds} rounds")
        moves.append(stored(_moves(pairs, len(moves)), "moves"))
        pairs = stored(_redrawn(pairs, moves[-1]), "links")
    if not moves:
        return pairs.select(F.col("src").alias("id"), F.col("dst").alias("component_id"))
    roots = moves.pop()
    while moves:
        later = roots.select(F.col("id").alias("target"), F.col("target").alias("_root"))
        roots = stored(moves.pop().join(later, "target", "left")
                       .select("id", F.coalesce("_root", "target").alias("target")), "roots")
    names = roots.groupBy("target").agg(F.min(F.least("id", "target")).alias("component_id"))
    return roots.join(stored(names, "names"), "target").select("id", "component_id")


def _moves(pairs: DataFrame, round_number: int) -> DataFrame:
    def order(c: str) -> Column:
        return F.xxhash64(F.col(c), F.lit(round_number)) if round_number else F.col(c)

    best = pairs.groupBy("src").agg(F.min(order("dst")).alias("_first"),
                                    F.min_by("dst", order("dst")).alias("_dst"))
    return best.select(F.col("src").alias("id"),
                       F.when(F.col("_first") < order("src"), F.col("_dst"))
                       .otherwise(F.col("src")).alias("target"))


def _redrawn(pairs: DataFrame, moves: DataFrame) -> DataFrame:
    to_src = moves.select(F.col("id").alias("src"), F.col("target").alias("_src"))
    to_dst = moves.select(F.col("id").alias("dst"), F.col("target").alias("_dst"))
    return (pairs.join(to_src, "src").join(to_dst, "dst")
            .where(F.col("_src") != F.col("_dst"))
            .select(F.col("_src").alias("src"), F.col("_dst").alias("dst")).distinct())
