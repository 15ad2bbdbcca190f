"""Selling locations ranked by how customers move between them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.sequences import in_sequence
from curbside.session import work_dir
from curbside.sources.tables import publish_table


def customer_moves(orders: DataFrame) -> DataFrame:
    """How often customers went from one location (``source``) to another (``target``) for their next order."""
    steps = in_sequence(orders, ["location_id"]).select(
        F.col("location_id").alias("source"), F.col("following.location_id").alias("target"))
    return steps.where("source <> target").groupBy("source", "target").agg(F.count(F.lit(1)).alias("moves"))


def rank_locations(places: DataFrame, moves: DataFrame, follow: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """The share of time that an endless walker spends at each location, and its moves in and out.

    The walker follows one of the moves that lead away with probability ``follow``. Otherwise, and where none leads
    away, they jump to any location of ``places``. Scores add up to 1. Each is at most ``tolerance`` of
    itself off.

    Every round passes the scores along the moves once. The error shrinks to ``follow`` of its size in each
    round, which bounds their number; rounds end sooner if the last change proves the scores.
    """
    folder = work_dir(places.sparkSession, "location-rank")
    moves = publish_table(moves, f"{folder}/moves")
    leaving = moves.groupBy(F.col("source").alias("location_id")).agg(F.sum("moves").alias("moves_out"))
    arriving = moves.groupBy(F.col("target").alias("location_id")).agg(F.sum("moves").alias("moves_in"))
    none = F.lit(0).cast("bigint")
    places = places.select("location_id").distinct().join(leaving, "location_id", "left").join(
        arriving, "location_id", "left").select(
        "location_id", F.coalesce("moves_in", none).alias("moves_in"), F.coalesce("moves_out", none).alias("moves_out"))
    places = publish_table(places, f"{folder}/places")
    count, stuck = places.agg(F.count(F.lit(1)), F.count_if(F.col("moves_out") == 0)).first()
    scores = places.withColumn("score", F.lit(1 / max(count, 1)))
    if not count:
        return scores.select("location_id", "score", "moves_in", "moves_out")
    links = publish_table(
        moves.join(leaving, moves["source"] == leaving["location_id"]).select(
            "source", "target", (F.col("moves") / F.col("moves_out")).alias("share")), f"{folder}/links")

    stuck /= count
    # No score is below (1 - follow) / count.
    allowed = tolerance * (1 - follow) / count
    for _ in range(math.ceil(math.log(allowed / 2, follow))):
        reached = links.join(scores, links["source"] == scores["location_id"]).groupBy(
            F.col("target").alias("location_id")).agg(F.sum(F.col("score") * F.col("share")).alias("reached"))
        score = F.lit((1 - follow + follow * stuck) / count) + follow * F.coalesce("reached", F.lit(0.0))
        scores = publish_table(
            scores.join(reached, "location_id", "left").select(
                "location_id", "moves_in", "moves_out", score.alias("score"), F.abs(score - F.col("score")).alias("change")),
            f"{folder}/scores")
        change, stuck = scores.agg(
            F.sum("change"), F.sum(F.when(F.col("moves_out") == 0, F.col("score")).otherwise(0.0))).first()
        if change * follow / (1 - follow) <= allowed:
            break
    return scores.select("location_id", "score", "moves_in", "moves_out")
