"""Assignment of trucks to locations by a distributed auction.

Trucks bid for locations. A bid raises a location's price by what the truck gains over its
next best choice, plus a small step, and a truck that is outbid goes on bidding. Staying at
home is always a choice worth nothing. When no truck wants to bid, the plan is worth at most one step per
truck less than the best one.

Trucks that compete with each other, directly or through others, form a neighbourhood.
Each task lets the trucks of some neighbourhoods bid until they are quiet. A
neighbourhood too large for one task is dealt over several by favourite location, and rounds
go on until no location has winners from two tasks.
"""

from __future__ import annotations

from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.components import connected_components
from curbside.session import work_dir
from curbside.sources.tables import publish_table

_HELD = "location_id long, truck_id long, price double, value double"


def expected_daily_revenue(orders: DataFrame, trucks: DataFrame, locations: DataFrame) -> DataFrame:
    """Revenue per selling day of every known truck at every known location where it has sold."""
    days = orders.groupBy("truck_id", "location_id", F.to_date("order_timestamp").alias("day")).agg(
        F.sum("order_total").alias("revenue"))
    pairs = days.groupBy("truck_id", "location_id").agg(
        (F.sum("revenue").cast("double") / F.count("day")).alias("expected_daily_revenue"))
    return pairs.join(trucks.select("truck_id"), "truck_id", "left_semi").join(
        locations.select("location_id"), "location_id", "left_semi")


def bid_until_quiet(
    wants: dict[int, list[tuple[int, float]]], held: dict[int, tuple[int, float]], step: float
) -> dict[int, tuple[int, float]]:
    """Let trucks bid until each has a location or prefers none.

    ``wants`` lists each truck's locations and their values. ``held`` gives the truck and price of every location
    that has one, also where the truck belongs to others; it is changed and returned.
    """
    placed = {truck for truck, _ in held.values()}
    waiting = deque(sorted(wants.keys() - placed))
    while waiting:
        truck = waiting.popleft()
        best, place, second = 0.0, None, 0.0
        for location, value in wants[truck]:
            gain = value - held[location][1] if location in held else value
            if gain > best:
                best, place, second = gain, location, best
            elif gain > second:
                second = gain
        if place is None:
            continue
        before, price = held.get(place, (None, 0.0))
        held[place] = truck, price + best - second + step
        if before in wants:
            waiting.append(before)
    return held


def _auction(step: float):
    def run(table: pa.Table) -> pa.Table:
        wants, held, values = {}, {}, {}
        for r in table.to_pylist():
            wants.setdefault(r["truck_id"], []).append((r["location_id"], r["value"]))
            values[r["truck_id"], r["location_id"]] = r["value"]
            if r["holder"] is not None:
                held[r["location_id"]] = r["holder"], r["price"]
        found = [(place, truck, price, values[truck, place])
                 for place, (truck, price) in bid_until_quiet(wants, held, step).items() if truck in wants]
        names = ("location_id", "truck_id", "price", "value")
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
        return pa.table({n: pa.array([f[i] for f in found], k) for i, (n, k) in enumerate(zip(names, kinds))})
    return run


def _settled(pairs: DataFrame, step: float, folder: str) -> DataFrame:
    """Rounds of bidding at one step, from no prices at all, until no truck is outbid any more."""
    spark = pairs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    state = spark.createDataFrame([], _HELD)
    while True:
        now = state.select("location_id", F.col("truck_id").alias("holder"), "price")
        priced = pairs.join(now, "location_id", "left")
        # Rivals for one location should meet, so large neighbourhoods are dealt by favourite location.
        gain = F.col("value") - F.coalesce("price", F.lit(0.0))
        favourite = priced.where("parts > 1").groupBy("truck_id").agg(
            F.max_by("location_id", F.struct(F.col("holder").eqNullSafe(F.col("truck_id")), gain)).alias("favourite"))
        block = F.struct("area", F.coalesce(F.pmod(F.xxhash64("favourite"), F.col("parts")), F.lit(0)).alias("part"))
        dealt = priced.join(favourite, "truck_id", "left").select(
            F.xxhash64(block).alias("block"), "truck_id", "location_id", "value", "holder", "price")
        held = publish_table(
            dealt.repartition(tasks, "block").groupBy("block").applyInArrow(_auction(step), _HELD), f"{folder}/bids")
        top = held.groupBy("location_id").agg(
            F.max(F.struct("price", "truck_id", "value")).alias("top"), F.count(F.lit(1)).alias("claims"))
        state = publish_table(
            top.select("location_id", "top.truck_id", "top.price", "top.value", "claims"), f"{folder}/held")
        if not state.where("claims > 1").limit(1).count():
            return state


def assign_trucks(pairs: DataFrame, tolerance: float = 0.001, together: int = 200_000) -> DataFrame:
    """The pairs of a plan that gives each truck one location at most, and each location one truck.

    ``pairs`` holds ``truck_id``, ``location_id`` and ``expected_daily_revenue``, each pair once. The plan's total
    is at least ``1 - tolerance`` of the best possible one. Prices prove it: no plan can be worth more than all
    prices plus what each truck would gain at them. If this bound is still too far off, the auction is held
    again with smaller steps. Pairs without a positive value are never chosen.

    A task gets about ``together`` pairs at once.
    """
    folder = work_dir(pairs.sparkSession, "auction")
    pairs = publish_table(
        pairs.withColumnRenamed("expected_daily_revenue", "value").where("value > 0"), f"{folder}/pairs")
    # Trucks get even node numbers and locations odd ones.
    edges = pairs.select((2 * F.col("truck_id")).alias("a"), (2 * F.col("location_id") + 1).alias("b"))
    areas = connected_components(edges).where("node % 2 = 0").select(
        F.expr("node div 2").alias("truck_id"), F.col("component").alias("area"))
    sizes = pairs.join(areas, "truck_id").groupBy("area").agg(F.ceil(F.count(F.lit(1)) / together).alias("parts"))
    pairs = publish_table(pairs.join(areas, "truck_id").join(sizes, "area"), f"{folder}/areas")

    step = (pairs.agg(F.avg("value")).first()[0] or 0.0) / 400
    while True:
        plan = _settled(pairs, step, folder)
        prices = plan.select("location_id", "price")
        gains = pairs.join(prices, "location_id", "left").groupBy("truck_id").agg(
            F.greatest(F.max(F.col("value") - F.coalesce("price", F.lit(0.0))), F.lit(0.0)).alias("gain"))
        paid, total = plan.agg(F.sum("price"), F.sum("value")).first()
        bound = (gains.agg(F.sum("gain")).first()[0] or 0.0) + (paid or 0.0)
        if (total or 0.0) >= (1 - tolerance) * bound:
            return plan.select("truck_id", "location_id", F.col("value").alias("expected_daily_revenue"))
        step /= 8
