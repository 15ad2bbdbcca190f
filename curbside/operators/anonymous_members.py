"""Members' segments for outside readers, without anyone standing out by place, age or gender."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.session import work_dir
from curbside.sources.tables import publish_table

# What others may know about a member, in the order in which it is hidden.
KNOWN = ("city_name", "gender", "age_group", "country_name")
PUBLISHED = ("country_name", "city_name", "age_group", "gender")
HIDDEN = "*"


def release_rounds(members: DataFrame, k: int = 10) -> DataFrame:
    """What is published for each combination of the known values, and in which round.

    Combinations of at least ``k`` members are released as they are, in round 0. In each of the next rounds one more
    value of those held back is hidden, and combinations that now have ``k`` members among
    these are released. ``round`` is null where members stay withheld. Null is a value like any other.

    Only counts per combination pass through the rounds, never members.
    """
    folder = work_dir(members.sparkSession, "release-rounds")
    held = members.groupBy(*KNOWN).agg(F.count(F.lit(1)).alias("members")).select(
        F.struct(*KNOWN).alias("known"), *KNOWN, "members")
    released = []
    for step in range(len(KNOWN) + 1):
        if step:
            held = held.withColumn(KNOWN[step - 1], F.lit(HIDDEN))
        shown = F.struct(*KNOWN).alias("shown")
        # A struct is never null, so null values inside it meet their equals.
        sizes = held.groupBy(shown).agg(F.sum("members").alias("_size"))
        counted = publish_table(held.withColumn("shown", shown).join(sizes, "shown"), f"{folder}/round-{step}")
        released.append(counted.where(F.col("_size") >= k).withColumn("round", F.lit(step)))
        held = counted.where(F.col("_size") < k).drop("shown", "_size")
    withheld = held.withColumn("round", F.lit(None).cast("int"))
    return reduce(DataFrame.unionByName, [r.select("known", *KNOWN, "members", "round") for r in [*released, withheld]])


def anonymous_members(members: DataFrame, rounds: DataFrame, segments: list[str]) -> DataFrame:
    """The released members' known values, as far as shown, and their ``segments``, sorted by nothing else."""
    shown = rounds.where("round is not null").select("known", F.struct(*PUBLISHED).alias("shown"))
    rows = members.select(F.struct(*KNOWN).alias("known"), *segments).join(shown, "known").select("shown.*", *segments)
    # Chance decides between equal rows, so that even a very common combination is sorted in many tasks. It is
    # stored, as a task that runs again must deal its rows as before.
    dealt = publish_table(rows.withColumn("_chance", F.rand()), f"{work_dir(rows.sparkSession, 'released')}/rows")
    return dealt.orderBy(*dealt.columns).drop("_chance")


def round_report(rounds: DataFrame) -> DataFrame:
    """How many members each round released; ``round`` is null for those withheld."""
    return rounds.groupBy("round").agg(F.sum("members").alias("members"))
