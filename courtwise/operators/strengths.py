"""Strengths of players from whom they beat, as one convex estimate over all results.

The strengths minimise the sum over results of ``ln(1 + exp(loser -
winner))`` plus half the sum of squared strengths. Results are first
counted per pair of players. Each round then joins the pairs with the
current strengths, sums how many wins these lead to expect of each player,
and moves every player by the difference to the wins that they had, over a
bound of the curvature. Momentum carries on between rounds and starts anew
when it points uphill.

No strength is further from the exact one than the largest slope that is
left, however many players there are. So the rounds end by that slope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtwise.sources import fs
from courtwise.sources.sinks import publish


def estimate_strengths(results: DataFrame, winner: str, loser: str, work: str, tolerance: float = 0.002) -> DataFrame:
    """``player, matches, wins, strength`` for everyone in ``results``, each strength right to ``tolerance``.

    Each row is one result between two different players. Intermediate
    tables go below the new folder ``work``.
    """
    won = F.col(winner) < F.col(loser)
    pairs = results.groupBy(F.least(winner, loser).alias("a"), F.greatest(winner, loser).alias("b")).agg(
        F.count("*").alias("n"), F.count_if(won).alias("a_wins")
    )
    pairs = publish(pairs, f"{work}/pairs")
    spark = results.sparkSession

    def per_player(counted: DataFrame, of_a, name: str) -> DataFrame:
        """Sum what each pair gives its players: ``of_a`` to the first, the rest of its results to the second."""
        both = F.array(F.struct(F.col("a").alias("player"), of_a.alias("x")), F.struct(F.col("b").alias("player"), (F.col("n") - of_a).alias("x")))
        return counted.select("n", F.inline(both)).groupBy("player").agg(F.sum("n").alias("matches"), F.sum("x").alias(name))

    zero = F.lit(0.0)
    state = publish(per_player(pairs, F.col("a_wins"), "wins").withColumns({"strength": zero, "moved": zero, "before": zero}), f"{work}/round_0")
    rounds = carried = 0
    while True:
        # From the last position, on in the direction of the last move.
        at = F.col("moved") + F.lit(carried / (carried + 3)) * (F.col("moved") - F.col("before"))
        now = state.select("player", "matches", "wins", "moved", at.alias("strength"))
        side = lambda name: now.select(F.col("player").alias(name), F.col("strength").alias(f"{name}_strength"))
        chance = 1 / (1 + F.exp(F.col("b_strength") - F.col("a_strength")))
        expected = per_player(pairs.join(side("a"), "a").join(side("b"), "b"), F.col("n") * chance, "expected").drop("matches")
        slope = F.col("strength") - F.col("wins") + F.col("expected")
        moved = now.join(expected, "player").select(
            "player", "matches", "wins", "strength", slope.alias("slope"),
            (F.col("strength") - slope / (1 + F.col("matches") / 2)).alias("moved"), F.col("moved").alias("before"),
        )
        rounds += 1
        state = publish(moved, f"{work}/round_{rounds}")
        left, uphill = state.agg(F.max(F.abs("slope")), F.sum(F.col("slope") * (F.col("moved") - F.col("before")))).first()
        fs.remove_own(spark, f"{work}/round_{rounds - 1}")
        if left is None or left <= tolerance:
            fs.remove_own(spark, f"{work}/pairs")
            return state.select("player", "matches", "wins", "strength")
        carried = 0 if uphill > 0 else carried + 1
