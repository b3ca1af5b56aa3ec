"""Conversations as marked-up training text with a loss mask, and the way back.

A turn is written as

    <|im_start|>ROLE newline TEXT <|im_end|> newline

Only these control strings have a meaning, and they have it wherever they stand: the
parser takes no turn whose content holds one. After a turn is written it is parsed
again; when the parser does not give back the same role and text, because the
content holds control strings or their escaped form, the content is escaped and
the turn is written anew. Escaping puts one backslash more behind the `<` of
every `<|`, `<\\|`, `<\\\\|` ...; the parser takes one away. A newline in a role is
written as the control string `<|newline|>`.

The text of assistant turns is under the loss mask: each turn carries the
character range of its trained text, markup left out.

Turns are formatted one by one, so a conversation of any length is spread over
the cluster; a conversation's text is its turns in order. Turns are ordered by
number (nulls first), then role and text, so ties and repeated rows have one
order. Null roles and texts count as empty. Rows without a conversation id form
one conversation. Other columns are passed by.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentpulse.llm.words import small_batches

START, END, NEWLINE = "<|im_start|>", "<|im_end|>", "<|newline|>"
TRAINED_ROLE = "assistant"
TURN = re.compile(re.escape(START) + r"((?:[^\n<]++|<(?!\|im_(?:start|end)\|>))*+)\n"
                  r"((?:[^<]++|<(?!\|(?:im_start|im_end|newline)\|>))*+)" + re.escape(END) + r"\n")
OPENING = re.compile(r"<(\\*)\|")
ESCAPED = re.compile(r"<\\(\\*)\|")
FORMATTED = "conv_id bigint, turn bigint, formatted string, mask_start int, mask_end int"
DIGESTS = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
           "formatted_chars bigint")


def escaped(content: str) -> str:
    return OPENING.sub(r"<\\\1|", content)


def unescaped(content: str) -> str:
    return ESCAPED.sub(r"<\1|", content)


def parse_turns(formatted: str) -> list[tuple[str, str]] | None:
    """(role, text) of each turn, or None when the text is not a sequence of turns."""
    turns, at = [], 0
    while at < len(formatted):
        found = TURN.match(formatted, at)
        if not found:
            return None
        turns.append((unescaped(found[1].replace(NEWLINE, "\n")), unescaped(found[2])))
        at = found.end()
    return turns


def format_turn(role: str, text: str) -> str:
    """The turn as marked-up text that parses back to the same role and text."""
    formatted = f"{START}{role}\n{text}{END}\n"
    if parse_turns(formatted) != [(role, text)]:
        formatted = f"{START}{escaped(role).replace('\n', NEWLINE)}\n{escaped(text)}{END}\n"
    if parse_turns(formatted) != [(role, text)]:
        raise ValueError("a turn does not survive formatting")
    return formatted


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per turn: its marked-up text and the range in it that is trained on."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts, starts, ends = [], [], []
            for role, text in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                formatted = format_turn(role, text)
                trained = role == TRAINED_ROLE
                texts.append(formatted)
                starts.append(formatted.index("\n") + 1 if trained else 0)
                ends.append(len(formatted) - len(END) - 1 if trained else 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
                names=["conv_id", "turn", "formatted", "mask_start", "mask_end"])

    filled = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                          F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return filled.mapInArrow(write, FORMATTED)


def digests(formatted: DataFrame) -> DataFrame:
    """What a reader of the formatted conversations gets back, as counts and checksums.

    A task reads the turns of its conversations in order and keeps running
    checksums, never a whole conversation.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in DIGESTS.split(", ")]

        def rows(done: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(
                [dict(zip(names, (conv, n, whole.hexdigest(), chars, loss.hexdigest(), length)))
                 for conv, n, whole, chars, loss, length in done],
                schema=pa.schema([(n, pa.string() if n.endswith("sha256") else pa.int64()) for n in names]))

        now: tuple | None = None
        for batch in batches:
            done = []
            for conv, text, start, end in zip(*(batch.column(k).to_pylist() for k in (0, 2, 3, 4))):
                if now is None or now[0] != conv:
                    if now:
                        done.append(now)
                    now = (conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0)
                _, n, whole, chars, loss, length = now
                for role, content in parse_turns(text):
                    whole.update(f"{role}\n{content}\n".encode("utf-8", "surrogatepass"))
                    n += 1
                trained = unescaped(text[start:end])
                loss.update(trained.encode("utf-8", "surrogatepass"))
                now = (conv, n, whole, chars + len(trained), loss, length + len(text))
            yield rows(done)
        if now:
            yield rows([now])

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(read, DIGESTS)
