"""Format conversations as token ids for training on the assistant's turns.

A turn is ``[INST]``, its role, ``[/INST]``, its text and ``</s>``. These marks are ids of their own
beyond the vocabulary; role and text are encoded by themselves, so no text can make a mark or merge
with one. Where a text contains a mark's string, it is escaped, so that the formatted string can be
read back as well. The loss covers the text of assistant turns; its place follows from the running
sum of the lengths before it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trapcast.llm.bpe import Encoder

MARKS = ("[INST]", "[/INST]", "</s>")
# A mark's string, with any number of escapes after its first character.
ESCAPED = re.compile("|".join(rf"{re.escape(m[0])}\\*{re.escape(m[1:])}" for m in MARKS))


def escape(text: str) -> str:
    """``text`` without a mark's string: each gets one more backslash after its first character."""
    return ESCAPED.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    """What ``escape`` was given."""
    return ESCAPED.sub(lambda m: m[0][0] + m[0][2:] if m[0][1] == "\\" else m[0], text)


def format_turns(turns: DataFrame, ranks: dict[bytes, int], conversation: str = "conv_id", order: str = "turn",
                 role: str = "role", text: str = "text") -> DataFrame:
    """One row for each of ``turns``: its place in the conversation and its part of the token ids.

    Columns ``conversation``, ``position`` (from 1), ``role``, ``ids``, ``first`` (tokens of the turns
    before) and ``loss_first`` to before ``loss_last``, where the loss applies in the conversation's
    tokens; these two are equal for turns without loss. Null roles and texts are empty, null orders
    come first, and turns with equal order follow by role and text. A text may have any length. Other
    columns are left out.
    """
    table = turns.sparkSession.sparkContext.broadcast(ranks)
    mark = max(ranks.values()) + 2  # the id after the vocabulary is that of its end of text

    @F.pandas_udf("struct<ids: array<int>, before: int, text: int>")
    def encode(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        ids_of = Encoder(table.value).text
        for roles, texts in columns:
            rows = []
            for r, t in zip(roles, texts):
                name, said = ids_of(escape(r)), ids_of(escape(t))
                rows.append(([mark, *name, mark + 1, *said, mark + 2], len(name) + 2, len(said)))
            yield pd.DataFrame(rows, columns=["ids", "before", "text"])

    rows = turns.select(F.col(conversation).alias("conversation"), F.col(order).alias("at"),
                        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    inside = Window.partitionBy("conversation").orderBy("at", "role", "text")
    rows = rows.withColumn("part", encode("role", "text"))
    earlier = F.sum(F.size("part.ids")).over(inside.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumns({"position": F.row_number().over(inside), "first": F.coalesce(earlier, F.lit(0))})
    start = F.col("first") + F.col("part.before")
    return rows.select("conversation", "position", "role", "part.ids", "first", start.alias("loss_first"),
                       (start + F.when(F.col("role") == "assistant", F.col("part.text")).otherwise(0)).alias("loss_last"))


def read_back(formatted: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Digests of each conversation as read from its ids alone.

    Columns ``conversation``, ``n_turns``, ``turns_sha256`` (role, line feed, text, line feed of each
    turn), ``loss_chars`` and ``loss_sha256`` (texts under the loss), and ``formatted_chars``. Turns
    pass in order through one task without being gathered, so a conversation may have any length.
    """
    table = formatted.sparkSession.sparkContext.broadcast(ranks)
    mark = max(ranks.values()) + 2
    kind = formatted.schema["conversation"].dataType.simpleString()

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        token = {i: t for t, i in table.value.items()}
        string = lambda ids: b"".join([token[i] for i in ids]).decode()
        state: list | None = None

        def result() -> pd.DataFrame:
            key, n, turns, chars, loss, total = state
            return pd.DataFrame({"conversation": pd.Series([key], dtype=object), "n_turns": n, "turns_sha256": turns.hexdigest(),
                                 "loss_chars": chars, "loss_sha256": loss.hexdigest(), "formatted_chars": total})

        for batch in batches:
            keys = batch["conversation"].astype(object).where(batch["conversation"].notna(), None)
            for key, ids, first, start, end in zip(keys, batch["ids"], batch["first"], batch["loss_first"], batch["loss_last"]):
                if state is None or state[0] != key:
                    if state is not None:
                        yield result()
                    state = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids = ids.tolist()
                body = ids.index(mark + 1)
                role, said = string(ids[1:body]), string(ids[body + 1:-1])
                state[1] += 1
                state[2].update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                learned = unescape(string(ids[start - first:end - first]))
                state[3] += len(learned)
                state[4].update(learned.encode())
                state[5] += len(role) + len(said) + sum(map(len, MARKS))
        if state is not None:
            yield result()

    rows = formatted.select("conversation", "position", "ids", "first", "loss_first", "loss_last")
    return rows.repartition("conversation").sortWithinPartitions("conversation", "position").mapInPandas(
        digest, f"conversation {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
