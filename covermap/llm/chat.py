"""Chat formatting that can be undone: a template, its grammar, and escapes for texts that conflict with it.

A turn is written as ``<s>[INST] role [/INST]text</s>``; a conversation is its turns in
order. Every rendered turn is parsed again at once. Where the parser does not give back the
same role and text, their control strings are escaped with a backslash and the turn is
rendered anew, until the round trip is exact.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Roles whose texts are learned from.
LEARNED = ("assistant",)

_TURN = re.compile(r"<s>\[INST\] (.*?) \[/INST\](.*?)</s>", re.DOTALL)
_CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\])")


def escape(text: str) -> str:
    """One more backslash inside every control string, escaped ones included."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def parse_turn(rendered: str) -> tuple[str, str] | None:
    """(role, text) of one rendered turn, or None if it is not exactly one turn."""
    found = _TURN.match(rendered)
    if not found or found.end() != len(rendered):
        return None
    return unescape(found[1]), unescape(found[2])


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """The rendered turn, and where its text begins and how long it is there."""
    shown_role, shown = role, text
    while True:
        head = f"<s>[INST] {shown_role} [/INST]"
        rendered = f"{head}{shown}</s>"
        if parse_turn(rendered) == (role, text):
            return rendered, len(head), len(shown)
        if (shown_role, shown) != (role, text):
            raise ValueError("the escaped turn does not parse back")
        shown_role, shown = escape(role), escape(text)


def format_conversations(turns: DataFrame, learned: tuple[str, ...] = LEARNED) -> DataFrame:
    """Rendered turns: conv_id, turn, formatted, loss_start and loss_length (code points in ``formatted``).

    A conversation's text is its ``formatted`` values joined in the order of turn, then
    formatted; turns keep their own rows, so that a conversation of any length spreads over
    tasks. Null roles and texts count as empty. The loss mask covers the texts of the
    ``learned`` roles; other turns have length 0.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles, texts = (batch.column(name).to_pylist() for name in ("role", "text"))
            made = [render_turn(role, text) for role, text in zip(roles, texts, strict=True)]
            lengths = [size if role in learned else 0 for role, (_, _, size) in zip(roles, made, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), pa.array([m[0] for m in made], pa.string()), pa.array([m[1] for m in made], pa.int64()), pa.array(lengths, pa.int64())],
                ["conv_id", "turn", "formatted", "loss_start", "loss_length"],
            )

    plain = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    return plain.mapInArrow(render, "conv_id long, turn long, formatted string, loss_start long, loss_length long")


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of each conversation, parsed from its formatted turns.

    conv_id, n_turns, turns_sha256 (over role, newline, text, newline of each turn), loss_chars
    and loss_sha256 (all text under the loss mask, unescaped), formatted_chars. A task streams
    its conversations turn by turn and holds none of them whole. Rows without conv_id form one
    conversation.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def closed() -> pa.RecordBatch:
            n, turns, loss_chars, loss, chars = state
            return pa.RecordBatch.from_arrays(
                [pa.array([current[0]], pa.int64()), pa.array([n]), pa.array([turns.hexdigest()]), pa.array([loss_chars]), pa.array([loss.hexdigest()]), pa.array([chars])],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
            )

        for batch in batches:
            for conv_id, rendered, start, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_length")), strict=True):
                if current != (conv_id,):
                    if state:
                        yield closed()
                    current, state = (conv_id,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = parse_turn(rendered)
                under_mask = unescape(rendered[start : start + size])
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(under_mask)
                state[3].update(under_mask.encode())
                state[4] += len(rendered)
        if state:
            yield closed()

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
