"""Rebuild conversations from their event logs and render them for training.

A log has one row per event.  ``message`` adds a message, ``delta`` appends
streamed text to the last one, ``edit`` replaces the text of a turn, and
``regenerate`` drops a turn and all after it and opens it anew, for the deltas that follow.

A rendered message is ``<s>[role]``, a line break, its text and ``</s>``.  A
backslash is put behind every ``<``, ``[`` and ``]`` inside roles and texts, so
no text can open or close a message, and taking them out restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MESSAGES = """aggregate(events, cast(array() as array<struct<turn:bigint,role:string,text:string>>), (m, e) -> case e.kind
    when 'delta' then concat(slice(m, 1, greatest(size(m) - 1, 0)), array(named_struct(
        'turn', coalesce(element_at(m, -1).turn, e.turn), 'role', coalesce(element_at(m, -1).role, e.role),
        'text', concat(coalesce(element_at(m, -1).text, ''), e.text))))
    when 'edit' then transform(m, x -> named_struct('turn', x.turn, 'role', x.role,
        'text', if(x.turn <=> e.turn, e.text, x.text)))
    when 'regenerate' then concat(filter(m, x -> x.turn < e.turn),
        array(named_struct('turn', e.turn, 'role', e.role, 'text', e.text)))
    else concat(m, array(named_struct('turn', e.turn, 'role', e.role, 'text', e.text))) end)"""


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\]])", r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\]])\\", "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """``(conv_id, messages)``: the log of each conversation folded in order of ``seq``.

    ``events`` has conv_id, seq, kind, turn, role and text.  Ties of ``seq`` are
    taken in order of turn, role, kind and text; NULL roles and texts are empty, and
    unknown kinds are messages.
    """
    event = F.struct("seq", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("kind", F.lit("message")).alias("kind"),
                     F.coalesce("text", F.lit("")).alias("text"))
    return (events.groupBy("conv_id").agg(F.sort_array(F.collect_list(event)).alias("events"))
            .select("conv_id", F.expr(MESSAGES).alias("messages")))


def render(messages: DataFrame) -> DataFrame:
    """``(conv_id, formatted, loss_spans)``: the training text, and where in it the assistant speaks.

    A span is the 1-based position and the length, in code points, of one assistant text.
    """
    parts = F.transform("messages", lambda m: F.struct(
        (m["role"] == "assistant").alias("learned"),
        F.concat(F.lit("<s>["), escaped(m["role"]), F.lit("]\n")).alias("head"), escaped(m["text"]).alias("body")))
    spans = """aggregate(parts, named_struct('at', 1, 'spans', cast(array() as array<struct<start:int,length:int>>)),
        (s, p) -> named_struct('at', s.at + length(p.head) + length(p.body) + 4, 'spans', if(p.learned,
            concat(s.spans, array(named_struct('start', s.at + length(p.head), 'length', length(p.body)))), s.spans)),
        s -> s.spans)"""
    return messages.withColumn("parts", parts).select(
        "conv_id", F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit("</s>"))), "").alias("formatted"),
        F.expr(spans).alias("loss_spans"))


def parse(formatted: Column) -> Column:
    """The messages of a rendered conversation, as an array of roles and texts."""
    closed = F.split(formatted, "</s>")
    return F.transform(F.slice(closed, 1, F.size(closed) - 1), lambda m: F.struct(
        unescaped(F.substring(F.substring_index(m, "]\n", 1), 5, 2**31 - 1)).alias("role"),
        unescaped(F.substring(m, F.length(F.substring_index(m, "]\n", 1)) + 3, F.lit(2**31 - 1))).alias("text")))


def digest(rendered: DataFrame) -> DataFrame:
    """Checks of rendered conversations, read back from the text alone: turns, and what the loss covers."""
    learned = F.array_join(F.transform("loss_spans", lambda s: unescaped(F.substring("formatted", s["start"], s["length"]))), "")
    return (rendered.withColumn("turns", parse(F.col("formatted"))).withColumn("learned", learned).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)
        .alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars")))
