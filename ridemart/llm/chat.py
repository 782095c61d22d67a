"""Chat training examples from every participant's point of view.

A dialogue is rendered once for each participant: that speaker becomes the assistant,
the others become named users, and only the assistant's words count for the loss.

Turns are sorted over the whole table, so that even one conversation with most of them is
numbered and rendered by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridemart.llm.stored import stored

#: Turns in one row; the text of a longer conversation goes on in the next row.
TURNS_PER_ROW = 1024
SYSTEM = "system"
UNNAMED = "unknown"

# Marks in a message or name are spelled apart, so that no text can end its own turn.
MESSAGES = """transform(turns, t -> named_struct(
    'role', CASE t.speaker WHEN perspective THEN 'assistant' WHEN 'system' THEN 'system' ELSE 'user' END,
    'name', CASE WHEN t.speaker NOT IN (perspective, 'system') THEN t.speaker END,
    'content', replace(t.content, '<|', '< |'),
    'learned', t.speaker = perspective))"""
HEADS = """transform(messages, m -> concat('<|', m.role, coalesce(concat(' name=', replace(replace(m.name, '<|', '< |'), '|>', '| >')), ''), '|>\n'))"""
RENDERED = "array_join(zip_with(heads, messages, (h, m) -> concat(h, m.content, '<|end|>\n')), '')"
# Character offsets of the assistant's words and their end mark.
MASK = """aggregate(arrays_zip(heads, messages), named_struct('at', 0L, 'spans', cast(array() AS array<struct<start: bigint, end: bigint>>)),
    (s, x) -> named_struct(
        'at', s.at + char_length(x.heads) + char_length(x.messages.content) + 8,
        'spans', IF(x.messages.learned, concat(s.spans, array(named_struct(
            'start', s.at + char_length(x.heads), 'end', s.at + char_length(x.heads) + char_length(x.messages.content) + 7))), s.spans)),
    s -> s.spans)"""


def _numbered(said: DataFrame) -> DataFrame:
    """said with the place of each turn in its conversation, from 0."""
    order = [F.xxhash64("conv_id"), "conv_id", F.col("turn").isNull(), "turn", "speaker", "content"]
    ranged = said.repartitionByRange(*order).sortWithinPartitions(*order)
    columns = said.columns

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, last, seen = TaskContext.get().partitionId(), None, 0
        for part in rows:
            if not len(part):
                continue
            key = part.column("key").to_numpy()
            first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            place = np.arange(len(key)) - np.repeat(first, np.diff(np.append(first, len(key))))
            if key[0] == last:  # the batch goes on with the conversation of the one before
                place[: first[1] if len(first) > 1 else None] += seen
            last, seen = key[-1], int(place[-1]) + 1
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in columns), pa.array(np.full(len(key), task)), pa.array(place)], [*columns, "task", "place"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in said.schema)
    numbered = stored(ranged.withColumn("key", F.xxhash64("conv_id")).mapInArrow(batches, f"{schema}, task long, place long"), "turns")
    # Conversations that began in an earlier task: at most one for each task.
    counts = numbered.groupBy("conv_id", "task").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    begun = stored(counts.withColumn("before", before).filter("before > 0").select(F.col("conv_id").alias("_conv"), F.col("task").alias("_task"), "before"), "begun")
    joined = numbered.join(begun, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("task") == F.col("_task")), "left")
    return joined.select(*columns, (F.col("place") + F.coalesce("before", F.lit(0))).alias("place"))


def rotate_perspectives(turns: DataFrame, turns_per_row: int = TURNS_PER_ROW) -> DataFrame:
    """The whole dialogue for each participant: conv_id, part, perspective, n_turns, text, loss_spans.

    turns: conv_id, turn, role (the speaker) and text; other columns are ignored.  Repeated
    rows count once.  Turns without a number come last, equal numbers in order of speaker
    and text, and a null text is empty.  A null role is a user called `unknown`, who like
    the system never becomes the assistant; a conversation of such turns alone gives no
    rows, and neither does an empty table.  loss_spans: start and end of each stretch of
    text, in characters, that the model should learn to write.

    Up to turns_per_row turns are one row, part 0.  Longer dialogues go on in parts 1, 2 and
    so on: joined in that order, the texts of a perspective are its whole dialogue, with
    nothing left out or repeated.
    """
    speaker = F.coalesce("role", F.lit(UNNAMED)).alias("speaker")
    said = _numbered(turns.select("conv_id", "turn", speaker, F.coalesce("text", F.lit("")).alias("content")).distinct())
    part = F.floor(F.col("place") / turns_per_row).alias("part")
    parts = said.groupBy("conv_id", part).agg(F.sort_array(F.collect_list(F.struct("place", "speaker", "content"))).alias("turns"))
    people = said.filter(~F.col("speaker").isin(SYSTEM, UNNAMED)).select(F.col("conv_id").alias("_conv"), F.col("speaker").alias("perspective")).distinct()
    seen = parts.join(people, F.col("conv_id").eqNullSafe(F.col("_conv")))
    rendered = seen.withColumn("messages", F.expr(MESSAGES)).withColumn("heads", F.expr(HEADS))
    return rendered.select("conv_id", "part", "perspective", F.size("turns").alias("n_turns"), F.expr(RENDERED).alias("text"), F.expr(MASK).alias("loss_spans"))


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation from each participant's point of view."""
    return rotate_perspectives(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
