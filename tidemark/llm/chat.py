"""Format conversations for training as prefix trees.

Conversations that begin with the same turns share them: a turn is written once,
depth first, and every later turn under it may attend to it.  Conversations are
sorted by the hashes of their turns, so those with common beginnings are
neighbours, and written in blocks of bounded length.  A tree that is longer than a block goes on in the next one,
which repeats the open turns; a beginning that a third of all conversations
share is therefore spread over many tasks.

Each block is a row: the text; for every turn its span, its first position id
(turns above it count, siblings do not), the turn above it, the spans it may attend to and its
loss span; for every conversation its last turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import partitions

BLOCK_CHARACTERS = 1 << 18
TURN_START, ROLE_END, TURN_END = "### ", ": ", " </turn>\n"
TRAINED_ROLE = "assistant"
# A backslash goes before every backslash and inside every control string, which so is none any more.
_ESCAPE, _ESCAPED = re.compile(r"\\|(?<=##)#|(?<=<)/(?=turn>)"), re.compile(r"\\(.)", re.DOTALL)
_HEAD = re.compile(r"### ((?:\\.|[^\\:])*): ", re.DOTALL)

_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_TURN = pa.struct(
    [
        ("start", pa.int64()), ("end", pa.int64()), ("position", pa.int64()), ("above", pa.int32()),
        ("attends_to", pa.list_(_SPAN)), ("loss", _SPAN),
    ]
)
_BLOCK = pa.schema(
    [
        ("text", pa.string()), ("turns", pa.list_(_TURN)),
        ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("last_turn", pa.int32())]))),
    ]
)
_BLOCK_SQL = (
    "text string, turns array<struct<start: long, end: long, position: long, above: int, "
    "attends_to: array<struct<start: long, end: long>>, loss: struct<start: long, end: long>>>, "
    "conversations array<struct<conv_id: long, last_turn: int>>"
)


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def _turn_hashes(turns: Column) -> Column:
    """A hash of each turn: equal role and text, equal hash."""
    return F.transform(turns, lambda t: F.md5(F.concat(F.md5(t["role"]), t["text"])))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Blocks of formatted conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by ``turn`` (nulls first), then role and text; repeated rows are repeated turns.
    A null role or text counts as empty.  Rows with a null ``conv_id`` form one conversation.
    Spans and positions count code points.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, written, conversations, path, length = [], [], [], [], 0

        def block() -> pa.RecordBatch:
            row = {"text": "".join(text), "turns": written, "conversations": conversations}
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK)

        for batch in batches:
            for row in batch.to_pylist():
                if length >= BLOCK_CHARACTERS:
                    yield block()
                    text, written, conversations, path, length = [], [], [], [], 0
                shared = 0  # path: hash and number of each turn from the first to the one written last
                while shared < min(len(path), len(row["hashes"])) and path[shared][0] == row["hashes"][shared]:
                    shared += 1
                del path[shared:]
                for code, turn in zip(row["hashes"][shared:], row["turns"][shared:]):
                    head = TURN_START + escape(turn["role"]).replace(":", "\\:") + ROLE_END
                    body = escape(turn["text"])
                    above = path[-1][1] if path else -1
                    before = written[above] if path else None
                    start, end = length, length + len(head) + len(body) + len(TURN_END)
                    loss = {"start": start + len(head), "end": start + len(head) + len(body)}
                    # neighbouring spans become one, so a conversation that shares nothing has a single span
                    spans = before["attends_to"] + [{"start": before["start"], "end": before["end"]}] if path else []
                    if len(spans) > 1 and spans[-2]["end"] == spans[-1]["start"]:
                        spans[-2:] = [{"start": spans[-2]["start"], "end": spans[-1]["end"]}]
                    written.append(
                        {
                            "start": start, "end": end, "above": above, "attends_to": spans,
                            "position": before["position"] + before["end"] - before["start"] if path else 0,
                            "loss": loss if turn["role"] == TRAINED_ROLE else None,
                        }
                    )
                    path.append((code, len(written) - 1))
                    text += [head, body, TURN_END]
                    length = end
                conversations.append({"conv_id": row["conv_id"], "last_turn": path[-1][1]})
        if conversations:
            yield block()

    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 63))).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    conversations = rows.groupBy("conv_id").agg(ordered.alias("turns")).withColumn("hashes", _turn_hashes(F.col("turns")))
    near = conversations.repartitionByRange(partitions(turns.sparkSession), "hashes", "conv_id")
    near = near.sortWithinPartitions("hashes", "conv_id")
    return near.select("conv_id", "hashes", "turns").mapInArrow(blocks, _BLOCK_SQL)


def read_conversations(blocks: DataFrame) -> DataFrame:
    """Conversations read back from blocks: ``conv_id``, ``turns`` (role, text and whether it is trained on) and
    ``formatted_chars``, the length of the conversation's own formatted text."""

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = pa.struct([("role", pa.string()), ("text", pa.string()), ("trained", pa.bool_())])
        schema = pa.schema([("conv_id", pa.int64()), ("turns", pa.list_(turn)), ("formatted_chars", pa.int64())])
        for batch in batches:
            for block in batch.to_pylist():
                turns, read = block["turns"], []
                for t in turns:
                    text, loss = block["text"][t["start"] : t["end"]], t["loss"]
                    head = _HEAD.match(text)
                    body = block["text"][loss["start"] : loss["end"]] if loss else text[head.end() : -len(TURN_END)]
                    read.append({"role": unescape(head[1]), "text": unescape(body), "trained": bool(loss)})
                for at in range(0, len(block["conversations"]), 500):
                    rows = []
                    for c in block["conversations"][at : at + 500]:
                        number, own = c["last_turn"], []
                        while number >= 0:
                            own.append(read[number])
                            number = turns[number]["above"]
                        last = turns[c["last_turn"]]
                        length = last["position"] + last["end"] - last["start"]
                        rows.append({"conv_id": c["conv_id"], "turns": own[::-1], "formatted_chars": length})
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return blocks.mapInArrow(
        conversations, "conv_id long, turns array<struct<role: string, text: string, trained: boolean>>, formatted_chars long"
    )
