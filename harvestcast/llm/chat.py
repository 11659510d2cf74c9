"""Chat training text from logs of conversation events.

A log holds what happened, not what was said in the end: streamed pieces,
edits, regenerated answers.  The events of every message are folded in order
into its final text, and the messages are rendered with a template that marks
turns.  Control strings inside texts are escaped, so that rendering can be
undone exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestcast.session import ship_package

OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"
CONTROL = r"(<|\[)(\\*)(?=/?s>|/?INST\])"
"""Where a control string begins in a text, with the backslashes that escape it."""
ESCAPED = CONTROL.replace(r"(\\*)", r"\\(\\*)")


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of all conversations, one row each.

    ``events`` has ``conv_id``, ``turn``, ``variant``, ``seq``, ``kind``,
    ``role`` and ``text``; (conv_id, turn, variant) names a message, and
    variants of one turn follow each other.  In the order of ``seq``, a
    ``delta`` appends its text, ``message`` and ``edit`` replace the text, and
    ``regenerate`` clears it; other kinds change nothing.  The role is that of
    the last event that names one.  Null texts and roles count as empty, equal
    events at one ``seq`` are applied as often as they occur.  Messages are
    spread over tasks one by one, so a long conversation is no bottleneck.
    """
    step = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")
    start = F.struct(F.lit("").alias("text"), F.lit("").alias("role"))

    def apply(done: Column, e: Column) -> Column:
        text = (
            F.when(e["kind"] == "delta", F.concat(done["text"], e["text"]))
            .when(e["kind"].isin("message", "edit"), e["text"])
            .when(e["kind"] == "regenerate", F.lit(""))
            .otherwise(done["text"])
        )
        return F.struct(text.alias("text"), F.coalesce(e["role"], done["role"]).alias("role"))

    folded = F.aggregate(F.sort_array(F.collect_list(step)), start, apply)
    return events.groupBy("conv_id", "turn", "variant").agg(folded.alias("m")).select("conv_id", "turn", "variant", "m.role", "m.text")


def render(messages: DataFrame) -> DataFrame:
    """Render each message; a conversation's training text is its rows in order.

    Adds ``formatted`` and the loss mask, ``loss_start`` and ``loss_stop``:
    the characters of ``formatted`` that a model learns to write, which are
    the texts of the role ``assistant``.
    """
    escape = lambda c: F.regexp_replace(c, CONTROL, r"$1\\$2")
    name = F.replace(F.replace("role", F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    text, own = escape(F.col("text")), F.col("role") == "assistant"
    return messages.select(
        "conv_id", "turn", "variant",
        F.when(own, F.concat(text, F.lit(END))).otherwise(F.concat(F.lit(OPEN), escape(name), F.lit("\n"), text, F.lit(CLOSE))).alias("formatted"),
        F.lit(0).alias("loss_start"),
        F.when(own, F.length(text)).otherwise(0).alias("loss_stop"),
    )


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of rendered messages."""
    plain = lambda s: re.sub(ESCAPED, r"\1\2", s)
    turns, at = [], 0
    while at < len(formatted):
        asked = formatted.startswith(OPEN, at)
        mark = CLOSE if asked else END
        stop = formatted.index(mark, at)
        if asked:
            name, _, text = formatted[at + len(OPEN) : stop].partition("\n")
            name = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], plain(name))
            turns.append((name, plain(text)))
        else:
            turns.append(("assistant", plain(formatted[at:stop])))
        at = stop + len(mark)
    return turns


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    current, done = None, []

    def close() -> None:
        done.append((current[0][1] if current[0][0] else None, current[1], current[2].hexdigest(), current[3], current[4].hexdigest(), current[5]))

    def closed() -> pd.DataFrame:
        return pd.DataFrame(done, columns=names).assign(conv_id=pd.array([row[0] for row in done], "Int64"))

    for batch in batches:
        for *conv, formatted, start, stop in zip(batch.named, batch.conv_id, batch.formatted, batch.loss_start, batch.loss_stop, strict=True):
            if current is None or current[0] != conv:
                if current is not None:
                    close()
                current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text in read_back(formatted):
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
            learned = re.sub(ESCAPED, r"\1\2", formatted[start:stop])
            current[3] += len(learned)
            current[4].update(learned.encode())
            current[5] += len(formatted)
        yield closed()
        done = []
    if current is not None:
        close()
        yield closed()


def conversation_digests(rendered: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests per conversation, read back from its rendered rows.

    Rows stream through in order and only digests are held, so a conversation
    of any length takes a fixed amount of memory.  Rows without a ``conv_id``
    are a conversation of their own.
    """
    ship_package(rendered.sparkSession)
    return (
        rendered.withColumn("named", F.col("conv_id").isNotNull())
        .withColumn("conv_id", F.coalesce("conv_id", F.lit(0)))
        .repartition("named", "conv_id")
        .sortWithinPartitions("named", "conv_id", "turn", "variant")
        .mapInPandas(
            _digests,
            "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
        )
    )
