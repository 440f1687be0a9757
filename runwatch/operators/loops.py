"""Groups of jobs that wait for each other in a loop, found in rounds of joins over the dependencies.

Most dependencies form no loop.  Edges that nothing leads to, or that lead nowhere, are
therefore dropped first, until only loops and the paths between them are left.  There, every
job takes the smallest job that leads to it as its colour.  A job that is its own colour forms
a group with the jobs of that colour that lead back to it.  Each pass settles at least one
group; its edges go, and the rest is searched again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.sources.tables import checkpointed


def _trimmed(edges: DataFrame) -> DataFrame:
    """Edges on loops or on paths between loops."""
    left, before = edges.count(), None
    while left and left != before:
        entered = edges.select(F.col("down").alias("up")).distinct()
        leaving = edges.select(F.col("up").alias("down")).distinct()
        edges = checkpointed(edges.join(entered, "up", "left_semi").join(leaving, "down", "left_semi").select("up", "down"))
        left, before = edges.count(), left
    return edges


def _coloured(edges: DataFrame) -> DataFrame:
    """Per job, the smallest job that leads to it, itself included."""
    colours = checkpointed(
        edges.select(F.explode(F.array("up", "down")).alias("job_id")).distinct().select(
            "job_id", F.col("job_id").alias("colour"), F.lit(True).alias("changed")
        )
    )
    while not (moving := colours.where("changed")).isEmpty():
        arriving = moving.join(edges, F.col("job_id") == F.col("up")).select(F.col("down").alias("job_id"), "colour")
        best = arriving.groupBy("job_id").agg(F.min("colour").alias("arrived"))
        smaller = F.coalesce(F.col("arrived") < F.col("colour"), F.lit(False))
        colours = checkpointed(
            colours.join(best, "job_id", "left").select(
                "job_id", F.when(smaller, F.col("arrived")).otherwise(F.col("colour")).alias("colour"), smaller.alias("changed")
            )
        )
    return colours.select("job_id", "colour")


def _leading_back(edges: DataFrame, colours: DataFrame) -> DataFrame:
    """Jobs that lead to the job that is their colour, with that job as their ``group``."""
    up, down = colours.toDF("up", "up_colour"), colours.toDF("down", "group")
    inside = checkpointed(edges.join(up, "up").join(down, "down").where("up_colour = group").select("up", "down", "group"))
    found = moving = checkpointed(colours.where("job_id = colour").withColumnRenamed("colour", "group"))
    while not moving.isEmpty():
        before = moving.select(F.col("job_id").alias("down"), "group")
        reached = inside.join(before, ["down", "group"]).select(F.col("up").alias("job_id"), "group").distinct()
        moving = checkpointed(reached.join(found, ["job_id", "group"], "left_anti"))
        found = found.unionByName(moving)
    return found


def loop_groups(edges: DataFrame) -> DataFrame:
    """``job_id`` and ``group`` of every job that a chain of edges leads back to.

    ``edges`` has the columns ``up`` and ``down``.  Jobs that lead to each other share a group,
    named after its smallest job; a job that only waits for itself is a group of its own.
    """
    edges = checkpointed(edges.select("up", "down").where("up IS NOT NULL AND down IS NOT NULL").distinct())
    groups = edges.where("up = down").select(F.col("up").alias("job_id"), F.col("up").alias("group"))
    rest = _trimmed(edges.where("up != down"))
    while not rest.isEmpty():
        found = checkpointed(_leading_back(rest, _coloured(rest)))
        groups = groups.unionByName(found.join(found.where("job_id != group").select("group"), "group", "left_semi"))
        settled = found.select("job_id")
        rest = rest.join(settled.toDF("up"), "up", "left_anti").join(settled.toDF("down"), "down", "left_anti")
        rest = _trimmed(checkpointed(rest.select("up", "down")))
    # A job that waits for itself may also be part of a larger loop, whose smallest job is no greater.
    return checkpointed(groups.groupBy("job_id").agg(F.min("group").alias("group")))
