"""Turn a dialogue of several speakers into one training text per speaker.

In each text its own speaker is the assistant, whose words are trained on, and the others are
named users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYSTEM = "system"


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text",
                        turns_per_part: int | None = None) -> DataFrame:
    """Render each dialogue once from the perspective of every speaker.

    Returns `conversation`, `perspective`, `part`, `text` and `mask`: runs of characters of the
    text (`n_chars`) with whether they are trained on. A dialogue is one text for each speaker,
    however long it is (up to the 2 GB that a Spark row can hold), and `part` is 0. Only with
    `turns_per_part` is it cut: a part holds the turns numbered from part * turns_per_part on. Every turn of a speaker is rendered, in order of turn number, then
    speaker, then text; a turn stored twice counts once. The system speaks in every text but has no
    perspective of its own. A turn without a speaker belongs to an unnamed user, a turn without
    text is empty, one without a number comes first. Rows without a conversation are left out, and
    so are dialogues without any named speaker. Other columns aren't used.
    """
    said = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.col(speaker).alias("speaker"), F.coalesce(F.col(text), F.lit("")).alias("said"))
    speakers = said.where(F.col("speaker").isNotNull() & (F.col("speaker") != SYSTEM)).select("conversation", F.col("speaker").alias("perspective")).distinct()
    own = F.coalesce(F.col("speaker") == F.col("perspective"), F.lit(False))
    name = (F.when(F.col("speaker") == SYSTEM, F.lit(SYSTEM)).when(own, F.lit("assistant"))
            .otherwise(F.concat(F.lit("user"), F.coalesce(F.concat(F.lit(" name="), F.col("speaker")), F.lit("")))))
    part = F.lit(0).cast("long") if turns_per_part is None else F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(0)).cast("long")
    rendered = said.join(speakers, "conversation").select(
        "conversation", "perspective", part.alias("part"),
        F.struct("turn", "speaker", "said", F.concat(F.lit("<|"), name, F.lit("|>\n")).alias("head"), own.alias("trained")).alias("line"))
    lines = F.array_sort(F.collect_set("line"))
    end = "<|end|>\n"
    grouped = rendered.groupBy("conversation", "perspective", "part").agg(lines.alias("lines"))
    return grouped.select(
        F.col("conversation").alias(conversation), "perspective", "part",
        F.array_join(F.transform("lines", lambda x: F.concat(x["head"], x["said"], F.lit(end))), "").alias("text"),
        F.flatten(F.transform("lines", lambda x: F.array(
            F.struct(F.length(x["head"]).alias("n_chars"), F.lit(False).alias("trained")),
            F.struct((F.length(x["said"]) + len(end)).alias("n_chars"), x["trained"].alias("trained"))))).alias("mask"))


def dialogue_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All conversations, rendered for each of their speakers."""
    return rotate_perspectives(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
