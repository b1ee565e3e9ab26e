"""Conversations as training text, with a mask over what the assistant says.

User turns are written as ``[INST] text [/INST]``, assistant turns as
`` text </s>`` and any other role as ``[ROLE name] text [/ROLE]``.  Where a text
itself holds one of these control strings, a backslash goes in after its first
character, so turns can always be told apart and texts come back unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.session import ship_package, write_table

PART_BYTES = 16_000_000  # a longer conversation continues in further rows
FORMATTED = "conv_id long, part int, n_turns long, text string, loss array<struct<start:long, end:long>>"
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")

_CONTROL = r"([\[<])(\\*)(/?(?:INST\]|ROLE|s>))"
_ESCAPED = r"([\[<])\\(\\*)(/?(?:INST\]|ROLE|s>))"
_TURN = re.compile(r"\[INST\] (?P<user>.*?) \[/INST\]|\[ROLE (?P<role>[^\]]*)\] (?P<other>.*?) \[/ROLE\]"
                   r"| (?P<assistant>.*?) </s>", re.DOTALL)


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, pattern=_CONTROL, replacement=r"\1\\\2\3")


def unescape(text: str) -> str:
    return re.sub(_ESCAPED, r"\1\2\3", text)


def _frame(role: str) -> tuple[bytes, bytes]:
    """What stands before and after the text of a turn."""
    if role == "user":
        return b"[INST] ", b" [/INST]"
    if role == "assistant":
        return b" ", b" </s>"
    return f"[ROLE {quote(role, safe=' ')}] ".encode(), b" [/ROLE]"


def read_turns(text: str) -> Iterator[tuple[str, str, int, int]]:
    """(role, original text, start, end of the text in ``text``) of every turn of a formatted conversation."""
    for turn in _TURN.finditer(text):
        name = next(k for k in ("user", "assistant", "other") if turn[k] is not None)
        yield unquote(turn["role"]) if name == "other" else name, unescape(turn[name]), *turn.span(name)


def _assemble(turns: pa.Table, part: int) -> pa.RecordBatch:
    """Format conversations: every header, text and footer is copied to its place in one buffer.

    ``part`` numbers the first conversation's row; the others start with part 0.
    """
    roles = turns["role"].combine_chunks().dictionary_encode()
    frames = [_frame(r) for r in roles.dictionary.to_pylist()]
    role = roles.indices.to_numpy(zero_copy_only=False)
    texts = escape(turns["text"].combine_chunks().cast(pa.large_string()))
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64, count=len(texts) + 1, offset=8 * texts.offset)
    content = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    fixed = [piece for frame in frames for piece in frame]
    fixed_size = np.array([len(x) for x in fixed], dtype=np.int64)
    fixed_start = np.cumsum(fixed_size) - fixed_size
    pool = np.concatenate([np.frombuffer(b"".join(fixed), dtype=np.uint8), content])

    source = np.stack([fixed_start[2 * role], offsets[:-1] + fixed_size.sum(), fixed_start[2 * role + 1]], axis=1).ravel()
    size = np.stack([fixed_size[2 * role], np.diff(offsets), fixed_size[2 * role + 1]], axis=1).ravel()
    target = np.cumsum(size) - size
    buffer = np.empty(int(size.sum()), dtype=np.uint8)
    np.take(pool, np.repeat(source - target, size) + np.arange(len(buffer)), out=buffer)

    conv = turns["conv_id"].to_numpy()
    first = np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))
    ends = np.append(target[3 * first], len(buffer))
    text = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(buffer)])

    chars = np.stack([fixed_size[2 * role], pc.utf8_length(texts).to_numpy(), fixed_size[2 * role + 1]], axis=1)
    upto = np.cumsum(chars.ravel()).reshape(-1, 3)
    count = np.diff(np.append(first, len(conv)))
    base = np.repeat(np.append(0, upto[:, 2])[first], count)
    spoken = np.isin(role, [i for i, r in enumerate(roles.dictionary.to_pylist()) if r == "assistant"])
    spans = pa.StructArray.from_arrays([pa.array((upto[:, 0] - base)[spoken]), pa.array((upto[:, 1] - base)[spoken])],
                                       names=["start", "end"])
    loss_offsets = np.append(0, np.cumsum(spoken))[np.append(first, len(conv))]
    return pa.RecordBatch.from_arrays(
        [pa.array(conv[first]), pa.array([part] + [0] * (len(first) - 1), pa.int32()), pa.array(count),
         text.cast(pa.string()), pa.ListArray.from_arrays(pa.array(loss_offsets, pa.int32()), spans)],
        names=["conv_id", "part", "n_turns", "text", "loss"])


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables that end with a conversation, or within one that is larger than ``PART_BYTES``."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        if not table.num_rows:
            continue
        conv = table["conv_id"].to_numpy()
        last = int(np.searchsorted(conv, conv[-1]))
        if table.slice(last).nbytes > PART_BYTES:
            last = table.num_rows
        if last:
            yield table.slice(0, last)
        held = table.slice(last)
    if held is not None and held.num_rows:
        yield held


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    written, part = None, 0
    for table in _whole_conversations(batches):
        first, last = table["conv_id"][0].as_py(), table["conv_id"][-1].as_py()
        begin = part + 1 if first == written else 0
        yield _assemble(table, begin)
        written, part = last, begin if first == last else 0


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its formatted text and the character spans that count for the loss.

    ``turns`` has conv_id, turn, role and text, one row per turn; other columns
    are not read.  A null text or role is empty; turns without a conversation id
    are left out; equal turn
    numbers follow role and text, and turns without a number come last.  A conversation over
    ``PART_BYTES`` goes on in rows with higher ``part``, so no task holds all of it.
    """
    ship_package(turns.sparkSession)
    return (turns.where("conv_id IS NOT NULL")
            .selectExpr("conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text")
            .repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")
            .select("conv_id", "role", "text").mapInArrow(_format, FORMATTED))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    conv = None
    for batch in batches:
        for row in batch.to_pylist():
            if row["conv_id"] != conv:
                if conv is not None:
                    rows.append((conv, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
                conv, n_turns, loss_chars, chars = row["conv_id"], 0, 0, 0
                turns, loss = hashlib.sha256(), hashlib.sha256()
            text = row["text"]
            chars += len(text)
            for role, original, _start, _end in read_turns(text):
                n_turns += 1
                turns.update(f"{role}\n{original}\n".encode())
            for span in row["loss"]:
                original = unescape(text[span["start"]:span["end"]])
                loss_chars += len(original)
                loss.update(original.encode())
    if conv is not None:
        rows.append((conv, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
    if rows:
        names = [c.split()[0] for c in DIGESTS.split(", ")]
        yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows, strict=True)), strict=True)))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns``, write the result, and report what reads back: turns, loss text and length."""
    written = write_table(format_conversations(turns), "conversations")
    return written.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(_digest, DIGESTS)
