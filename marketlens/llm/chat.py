"""Chat logs rebuilt from their events and formatted for training.

A log is a table of events, each with its conversation, the turn it belongs to and its number
``seq`` in the log. The kinds of event are

* ``message``: a whole message, which begins a new one,
* ``delta``: more text for the message, as streamed,
* ``edit``: new text in place of all text so far,
* ``regenerate``: the text so far is dropped, and the deltas that follow write it anew.

Events are dealt out by conversation and turn and sorted by number; each task then folds them
into final messages one after another. A conversation with very many events is spread over
several tasks, as no turn needs another one. Tasks hold one message at a time.

A formatted turn is ``<s>``, the role, a line feed, the text, ``</s>`` and a line feed. Control
strings within roles and texts get a backslash after their first character, which ``unescape``
takes out again, so texts can't end their turn or open another.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

OPEN, CLOSE = "<s>", "</s>\n"
LEARNED_ROLE = "assistant"

_CONTROL = r"(/?s>|/?INST\]|/?<?/?SYS>>)"
_PLAIN = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)


def escape(text: str) -> str:
    """``text`` with a backslash, or one more, inside each control string."""
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"\1\2\3", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn, and where the text under the loss mask starts and ends in it."""
    head = f"{OPEN}{escape(role.replace('\\', '\\\\').replace('\n', '\\n'))}\n"
    turn = f"{head}{escape(text)}{CLOSE}"
    return turn, len(head), len(turn) - len(CLOSE) if role == LEARNED_ROLE else len(head)


def read_turn(turn: str) -> tuple[str, str]:
    """The role and text of a formatted turn."""
    role, _, text = turn[len(OPEN):-len(CLOSE)].partition("\n")
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
    return role, unescape(text)


def as_events(messages: DataFrame) -> DataFrame:
    """Whole messages (conv_id, turn, role, text) as a log of events."""
    return messages.select("conv_id", "turn", F.lit(0).cast("long").alias("seq"),
                           F.lit("message").alias("kind"), "role", "text")


def final_messages(events: Iterator[tuple[str | None, str | None, str | None]]
                   ) -> Iterator[tuple[str, str]]:
    """The (role, text) of the messages that the (kind, role, text) events of one turn leave."""
    role, parts, open_ = "", [], False
    for kind, own_role, text in events:
        if kind == "message" and open_:
            yield role, "".join(parts)
        if kind != "delta":
            parts = []
        role, open_ = own_role or role if kind != "message" else own_role or "", True
        parts.append(text or "")
    if open_:
        yield role, "".join(parts)


def formatted_turns(events: DataFrame) -> DataFrame:
    """(conv_id, turn, part, formatted, loss_start, loss_end) for each final message.

    ``events`` has conv_id, turn, seq, kind, role and text; null roles and texts count as empty,
    and an unknown kind as an edit. ``part`` numbers the messages of one turn: events with equal
    numbers are taken by role and text, and repeated messages all stay. Loss positions count
    characters of ``formatted``. Rows without a conv_id form a conversation of their own.
    """
    columns = ["conv_id", "turn", "seq", "kind", "role", "text"]
    rows = events.select(*columns).repartitionByRange("conv_id", "turn").sortWithinPartitions(
        "conv_id", "turn", "seq", "role", "text")
    kinds = [rows.schema[name].dataType.simpleString() for name in ("conv_id", "turn")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in columns)))
        turns = ((*key, part, *format_turn(role, text))
                 for key, own in groupby(log, key=lambda row: row[:2])
                 for part, (role, text) in enumerate(final_messages(row[3:] for row in own)))
        yield from _batches(turns, schema)

    text_type = f"conv_id {kinds[0]}, turn {kinds[1]}, part long, formatted string, " \
                "loss_start long, loss_end long"
    schema = to_arrow_schema(StructType.fromDDL(text_type))
    return rows.mapInArrow(run, text_type)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    block: list[tuple] = []
    for row in rows:
        block.append(row)
        if len(block) == size:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*block), schema.types)],
                                  schema=schema)
            block = []
    if block:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*block), schema.types)],
                              schema=schema)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """A row per conversation, worked out from its formatted turns alone.

    Hashes of a whole conversation need its turns one after another, so a task reads them in
    order. It keeps the state of the hashes, not the turns.
    """
    columns = ["conv_id", "turn", "part", "formatted", "loss_start", "loss_end"]
    rows = turns.select(*columns).repartition("conv_id").sortWithinPartitions(*columns[:3])

    def digest(turns_: Iterator[tuple]) -> tuple:
        count = learned = chars = 0
        all_text, loss_text = hashlib.sha256(), hashlib.sha256()
        for *_, formatted, start, end in turns_:
            role, text = read_turn(formatted)
            loss = unescape(formatted[start:end])
            all_text.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
            loss_text.update(loss.encode("utf-8", "surrogatepass"))
            count, learned, chars = count + 1, learned + len(loss), chars + len(formatted)
        return count, all_text.hexdigest(), learned, loss_text.hexdigest(), chars

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in columns)))
        yield from _batches(((key, *digest(own)) for key, own in groupby(log, key=lambda r: r[0])),
                            schema)

    text_type = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, n_turns long, " \
                "turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    schema = to_arrow_schema(StructType.fromDDL(text_type))
    return rows.mapInArrow(run, text_type)


def formatted_conversations(messages: DataFrame) -> DataFrame:
    """Digests of the conversations in ``messages`` (conv_id, turn, role, text), once formatted."""
    return conversation_digests(formatted_turns(as_events(messages)))
