"""Conversations with typed content parts, formatted as one training text.

A message is a list of parts: text, image, audio or document.  A visitor flattens
them, in order, into text with placeholders.  It records what each placeholder refers to
and how many tokens the part will take once it is expanded.  Each turn becomes one row,
so a conversation may be longer than any task's memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelwise.llm.staging import frame_of
from labelwise.session import ship_package

START, END = "<|im_start|>", "<|im_end|>\n"
#: Tokens of an expanded attachment: per tile of an image, second of audio, page of a document.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}
PARTS = "array<struct<type: string, text: string, ref: string, units: int>>"
ATTACHMENTS = "array<struct<type: string, ref: string, n_tokens: int>>"
_ROLE_ESCAPES = {"\\": "\\\\", "\n": "\\n", "<": "\\l"}
_ROLE_PLAIN = {v: k for k, v in _ROLE_ESCAPES.items()}


def escape(text: str) -> str:
    """``text`` without ``<|``, the start of every control string: a backslash goes between."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


@dataclass
class PartVisitor:
    """Flattens the parts of one message."""

    flat: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    _open: str = ""

    def visit(self, part) -> None:
        """Add a part; one of an unknown kind counts as text."""
        if part["type"] in TOKENS_PER_UNIT:
            self.visit_attachment(part["type"], part["ref"], part["units"] or 1)
        else:
            self.visit_text(part["text"] or "")

    def visit_text(self, text: str) -> None:
        self._open += text  # neighbouring texts are escaped together: "<" may meet "|"

    def visit_attachment(self, kind: str, ref: str | None, units: int) -> None:
        self.close()
        self.flat.append(f"<|{kind}|>")
        self.attachments.append({"type": kind, "ref": ref, "n_tokens": units * TOKENS_PER_UNIT[kind]})

    def close(self) -> str:
        self.flat.append(escape(self._open))
        self._open = ""
        return "".join(self.flat)


def text_part(text: Column) -> Column:
    """The parts of a message that is only text; null counts as empty."""
    null = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"),
                            null.cast("string").alias("ref"), null.cast("int").alias("units")))


def format_turns(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 parts: str = "parts") -> DataFrame:
    """One row per message: its formatted text, loss span and attachments.

    ``formatted`` is the role and the flattened parts between turn marks; joined in the
    order of turns it is the training text.  Characters ``loss_start`` to ``loss_stop``
    are learned: an assistant's flattened parts, and nothing (0 to 0) for other roles.  A
    null role is an empty one, null parts are an empty message, and repeated messages stay.
    """
    ship_package(messages.sparkSession)

    def rows(frames):
        for frame in frames:
            out = []
            for conv, at, who, content in frame.itertuples(index=False):
                visitor = PartVisitor()
                for part in content if content is not None else ():
                    visitor.visit(part)
                who = who or ""
                head = START + "".join(_ROLE_ESCAPES.get(c, c) for c in who) + "\n"
                text = visitor.close()
                span = (len(head), len(head) + len(text)) if who == "assistant" else (0, 0)
                out.append((conv and int(conv), at and int(at), head + text + END, *span, visitor.attachments))
            yield frame_of(out, ["conv_id", "turn", "formatted", "loss_start", "loss_stop", "attachments"],
                           {"conv_id", "turn", "loss_start", "loss_stop"})

    rows_in = messages.select(_exact(F.col(conversation)).alias("c"), _exact(F.col(turn)).alias("t"),
                              F.col(role).alias("r"), F.col(parts).cast(PARTS).alias("p"))
    return rows_in.mapInPandas(rows, "conv_id long, turn long, formatted string, loss_start int, loss_stop int, "
                                     f"attachments {ATTACHMENTS}")


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn; attachments stay as their placeholders."""
    head, _, text = formatted[len(START):-len(END)].partition("\n")
    return re.sub(r"\\[\\nl]", lambda m: _ROLE_PLAIN[m[0]], head), unescape(text)


def _exact(number: Column) -> Column:
    """Integers as text: pandas would round those above 2^53 in a column with missing values."""
    return number.cast("long").cast("string")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back, conversation by conversation, and sum them up.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed per turn),
    loss_chars and loss_sha256 (of all text under the loss mask) and formatted_chars.
    Turns are streamed in order, and equal turn numbers by their text, so memory does
    not grow with a conversation.
    """
    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, started = None, False
        for frame in frames:
            out = []
            for conv, text, start, stop in zip(frame["conv_id"], frame["formatted"], frame["loss_start"], frame["loss_stop"]):
                conv = conv and int(conv)
                if not started or conv != current:
                    if started:
                        out.append((current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
                    current, started = conv, True
                    n, chars, loss_chars, turns, loss = 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                role, content = read_turn(text)
                learned = unescape(text[start:stop])
                turns.update(f"{role}\n{content}\n".encode())
                loss.update(learned.encode())
                n, chars, loss_chars = n + 1, chars + len(text), loss_chars + len(learned)
            yield _summary(out)
        if started:
            yield _summary([(current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)])

    ordered = (formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_stop")
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
               .withColumn("conv_id", _exact(F.col("conv_id"))))
    return ordered.mapInPandas(rows, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")


def _summary(rows: list[tuple]) -> pd.DataFrame:
    return frame_of(rows, ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
                    {"conv_id", "n_turns", "loss_chars", "formatted_chars"})
