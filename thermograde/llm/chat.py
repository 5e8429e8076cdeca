"""Rendering of logged conversations as training texts, each conversation once.

Chat logs often hold a snapshot after every turn, so that a conversation is
the beginning of later ones. Rolling hashes over the turns name every
beginning of a conversation; one whose whole hash names a beginning of a
longer conversation is dropped before anything is rendered. A message that
holds a marker of the template can't forge a turn: the marker is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermograde.session import write_once

TURN = "<|im_start|>{role}\n{text}<|im_end|>\n"
MARKER = "<|"  # how every marker begins


def _render(turn: Column, template: str, marker: str) -> Column:
    whole = lambda text: F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
    before, _, rest = template.partition("{role}")
    between, _, after = rest.partition("{text}")
    return F.concat(F.lit(before), whole(turn["role"]), F.lit(between), whole(turn["text"]), F.lit(after))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``n_turns`` of the conversations that are no beginning of a longer one.

    Of equal conversations, the one with the smallest id stays.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    ranked = turns.withColumn("n", F.row_number().over(order))
    # The sums of two hashes of numbered turns name a beginning; as decimals they cannot overflow.
    one = F.xxhash64("n", "role", "text").cast("decimal(20,0)")
    two = F.xxhash64("text", "role", "n", F.lit("second")).cast("decimal(20,0)")
    rolling = order.rowsBetween(Window.unboundedPreceding, 0)
    hashed = ranked.select(
        "conv_id",
        "n",
        F.sum(one).over(rolling).alias("h1"),
        F.sum(two).over(rolling).alias("h2"),
        F.lead("n").over(order).isNull().alias("whole"),
    )
    hashed = write_once(hashed, "turns")
    key = ["n", "h1", "h2"]
    whole = hashed.where("whole").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    beginnings = hashed.where("not whole").select(*key).distinct()
    return whole.join(beginnings, key, "left_anti").select("conv_id", F.col("n").alias("n_turns"))


def render_conversations(conversations: DataFrame, template: str = TURN, marker: str = MARKER) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``text`` of every maximal conversation.

    Turns are rendered by ``template`` in the order of ``turn``; equal numbers
    are ordered by role and text, null numbers come first, and repeated rows
    count once. Null roles and texts are rendered as empty. Turns without a
    ``conv_id`` belong to no conversation and are left out. Other columns are
    ignored, and an empty table gives no rows. Where a role or text holds
    ``marker``, the beginning of the template's markers, a blank after its
    first character makes it ordinary text.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    turns = conversations.where("conv_id is not null").select("conv_id", "turn", text("role"), text("text")).distinct()
    kept = maximal_conversations(turns)
    whole = turns.join(kept, "conv_id").groupBy("conv_id", "n_turns")
    listed = whole.agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    rendered = F.concat_ws("", F.transform("turns", lambda t: _render(t, template, marker)))
    return listed.select("conv_id", "n_turns", rendered.alias("text"))
