"""Training dialogues told from the side of each participant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.corpus import corpus_table

#: Turns rendered in one row; longer dialogues go on in further rows.
SEGMENT_TURNS = 256


def rotate_perspectives(turns: DataFrame, speaker: str = "role") -> DataFrame:
    """Render every dialogue once for each participant, who speaks as the
    assistant while all others are named users.

    ``turns`` has ``conv_id``, ``turn``, ``text`` and the ``speaker`` column.
    Returns one row per dialogue, participant and segment of ``SEGMENT_TURNS``
    turn numbers: ``conv_id``, ``participant``, ``segment`` (from 0),
    ``dialogue`` (the rendered text) and ``trained``, the character spans
    ``[start, end)`` to learn from, which are the participant's own words with
    their end marks.

    The speaker ``system`` gives instructions and is no participant. Turns come
    in order of ``turn``, those without a number first; turns with equal numbers
    in order of speaker and text. Exact repeats count once. A null text is empty, a
    null speaker is the user ``unknown`` and no participant. Marks inside texts
    are broken up, so no text can open a turn. Turns without ``conv_id`` belong
    to no dialogue and are left out; so are dialogues without a participant.
    """
    said = turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        F.col(speaker).cast("string").alias("speaker"),
        F.coalesce("text", F.lit("")).alias("text")).distinct()
    segments = (said.groupBy("conv_id", F.coalesce(F.floor(F.col("turn") / SEGMENT_TURNS), F.lit(0))
                             .alias("segment"))
                .agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns")))
    people = said.select("conv_id", F.col("speaker").alias("participant")).distinct() \
        .where("participant is not null and participant != 'system'")
    told = segments.join(people, "conv_id").select(
        "conv_id", "participant", "segment",
        F.transform("turns", lambda t: _render(t, F.col("participant"))).alias("parts"))
    lengths = told.withColumn("ends", F.aggregate(
        "parts", F.array().cast("array<int>"),
        lambda ends, p: F.concat(ends, F.array(
            F.coalesce(F.try_element_at(ends, F.lit(-1)), F.lit(0)) + F.length(p["head"]) + F.length(p["body"])))))
    spans = F.zip_with("parts", "ends", lambda p, end: F.struct(
        (end - F.length(p["body"])).alias("start"), end.alias("end"), p["own"].alias("own")))
    return lengths.select(
        "conv_id", "participant", "segment",
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"])), "").alias("dialogue"),
        F.transform(F.filter(spans, lambda s: s["own"]),
                    lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias("trained"))


def _render(turn: Column, participant: Column) -> Column:
    """Opening mark, text with end mark, and whether the participant speaks."""
    name = _plain(F.coalesce(turn["speaker"], F.lit("unknown")))
    own = F.coalesce(turn["speaker"] == participant, F.lit(False))
    head = F.when(own, F.lit("<|assistant|>\n")).when(name == "system", F.lit("<|system|>\n")) \
        .otherwise(F.concat(F.lit("<|user "), name, F.lit("|>\n")))
    return F.struct(head.alias("head"), F.concat(_plain(turn["text"]), F.lit("<|end|>\n")).alias("body"),
                    own.alias("own"))


def _plain(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<|"), F.lit("< |")), F.lit("|>"), F.lit("| >"))


def conversation_perspectives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored conversation, told from the side of each participant."""
    return rotate_perspectives(corpus_table(spark, base_dir, "conversations"))
