"""Render a dialogue once from the view of each of its participants.

In the rendering for one participant, that speaker's turns become the
``assistant``'s and count for the loss; everyone else becomes a ``user`` with a
name.  System turns stay as they are.  So a dialogue of three speakers gives
three training examples.

A rendering is returned in parts of at most ``turns_per_part`` turns, numbered
in order, so that no conversation, however long, has to fit into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rotate_perspectives(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
    system: str = "system",
    turns_per_part: int = 64,
) -> DataFrame:
    """Every dialogue from the view of every participant.

    Returns one row per conversation, participant and part: ``conversation``,
    ``participant``, ``part`` (from 0), ``messages`` (role, name, content, and
    ``train``, true where the participant speaks), ``rendered`` (the part as chat
    markup) and ``mask`` (start and end, in code points of ``rendered``, of what
    the participant says with its closing mark).

    Turns are ordered by number, then speaker and text; turns without a number
    come last.  A missing speaker is named ``unknown`` and takes part like any
    other; a missing text is empty.  A turn that is repeated in full counts once.
    Conversations with system turns only have no participant and no rendering.
    """
    said = turns.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(speaker).cast("string"), F.lit("unknown")).alias("speaker"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("content"),
    ).distinct()
    speakers = said.where(F.col("speaker") != system).select("conversation", F.col("speaker").alias("participant")).distinct()
    order = Window.partitionBy("conversation").orderBy(F.col("turn").asc_nulls_last(), "speaker", "content")
    placed = said.withColumn("place", F.row_number().over(order) - 1)
    mine = F.col("speaker") == F.col("participant")
    role = F.when(mine, "assistant").when(F.col("speaker") == system, "system").otherwise("user")
    views = (
        placed.join(speakers.withColumnRenamed("conversation", "of"), F.col("conversation").eqNullSafe(F.col("of")))
        .withColumn("role", role)
        .withColumn("name", F.when(F.col("role") == "user", F.col("speaker")))
    )
    head = F.concat(F.lit("<|"), "role", F.coalesce(F.concat(F.lit(" name="), "name"), F.lit("")), F.lit("|>\n"))
    message = F.struct("place", "role", "name", "content", mine.alias("train"), head.alias("head"))
    parts = views.groupBy("conversation", "participant", F.floor(F.col("place") / turns_per_part).alias("part")).agg(
        F.array_sort(F.collect_list(message)).alias("m")
    )
    closing = "<|end|>\n"
    lengths = F.aggregate(
        "m",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask")),
        lambda done, m: F.struct(
            (done["at"] + F.length(m["head"]) + F.length(m["content"]) + len(closing)).alias("at"),
            F.when(
                m["train"],
                F.array_append(
                    done["mask"],
                    F.struct(
                        (done["at"] + F.length(m["head"])).alias("start"),
                        (done["at"] + F.length(m["head"]) + F.length(m["content"]) + len(closing)).alias("end"),
                    ),
                ),
            ).otherwise(done["mask"]).alias("mask"),
        ),
    )
    return parts.select(
        "conversation",
        "participant",
        "part",
        F.transform("m", lambda m: F.struct(m["role"].alias("role"), m["name"].alias("name"), m["content"].alias("content"), m["train"].alias("train"))).alias("messages"),
        F.array_join(F.transform("m", lambda m: F.concat(m["head"], m["content"], F.lit(closing))), "").alias("rendered"),
        lengths["mask"].alias("mask"),
    )
