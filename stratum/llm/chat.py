"""Chat formatting by columnar byte assembly.

A conversation becomes one text: each turn reads ``<|role|>``, a line break, the turn's text,
a line break and ``<|end|>``.  A backslash is put before every backslash and vertical bar of
roles and texts, so no text can imitate a marker and the original comes back exactly.  Whole
columns are formatted at once: segment lengths give offsets, offsets give the place of every
byte, and headers and contents are copied into one buffer that becomes the result column.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ESCAPED = np.zeros(256, bool)
_ESCAPED[[ord("\\"), ord("|")]] = True
_INNER = rb"([^|\\]*(?:\\.[^|\\]*)*)"
_TURN = re.compile(rb"<\|" + _INNER + rb"\|>\n" + _INNER + rb"\n<\|end\|>\n", re.DOTALL)
_BACKSLASH = re.compile(rb"\\(.)", re.DOTALL)


def _column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column without nulls, and the offset of each value (one more than values)."""
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def _escape(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same column with a backslash before each byte that needs one."""
    moved = np.r_[0, np.cumsum(_ESCAPED[data])]
    out = np.full(len(data) + moved[-1], ord("\\"), np.uint8)
    out[np.arange(len(data)) + moved[1:]] = data
    return out, offsets + moved[offsets]


def assemble(segments: list[tuple[np.ndarray, np.ndarray] | bytes], rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Join the segments of each row into one buffer; returns it and, per segment and row, where the segment begins.

    The last row of the second result holds where each row ends.
    """
    lengths = np.array([np.full(rows, len(s)) if isinstance(s, bytes) else np.diff(s[1]) for s in segments], np.int64)
    ends = np.cumsum(lengths.T.ravel()).reshape(rows, len(segments)).T
    begins = ends - lengths
    out = np.empty(int(lengths.sum()), np.uint8)
    for segment, begin, length in zip(segments, begins, lengths):
        if isinstance(segment, bytes):
            out[begin[:, None] + np.arange(len(segment))] = np.frombuffer(segment, np.uint8)
        else:
            out[np.repeat(begin - segment[1][:-1], length) + np.arange(len(segment[0]))] = segment[0]
    return out, np.vstack([begins, ends[-1:]])


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Formatted text of every conversation, with the byte ranges that a loss is taken over (the assistant's texts).

    Returns ``conv_id``, ``part``, ``formatted`` and ``loss`` (start and length of each range in
    the part).  Parts are consecutive and end between turns; a conversation has more than one
    only where it spans batches, so memory stays bounded however many turns it has.  Turns are
    ordered by ``turn``, then role and text; repeated rows are kept; a null role or text is
    empty.
    """

    def run(batches):
        last, part = None, 0
        for batch in batches:
            rows = batch.num_rows
            if not rows:
                continue
            keys, role, text = batch.column(0), _column_bytes(batch.column(1)), _column_bytes(batch.column(2))
            data, begins = assemble([b"<|", _escape(*role), b"|>\n", _escape(*text), b"\n<|end|>\n"], rows)
            names = keys.to_pylist()
            new = np.array([i == 0 or names[i] != names[i - 1] for i in range(rows)])
            starts = np.flatnonzero(new)
            offsets = np.r_[begins[0][starts], len(data)]
            own = np.cumsum(new) - 1
            assistant = np.array([r == "assistant" for r in batch.column(1).to_pylist()])
            ranges = pa.StructArray.from_arrays(
                [pa.array((begins[3] - offsets[own])[assistant]), pa.array((begins[4] - begins[3])[assistant])], ["start", "length"])
            counts = np.r_[0, np.cumsum(np.bincount(own[assistant], minlength=len(starts)))]
            parts = np.zeros(len(starts), np.int32)
            parts[0] = part + 1 if last is not None and last == (names[0],) else 0
            last, part = (names[-1],), int(parts[-1])
            yield pa.RecordBatch.from_arrays(
                [keys.take(pa.array(starts)), pa.array(parts),
                 pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string()),
                 pa.ListArray.from_arrays(pa.array(counts, pa.int32()), ranges)], ["conv_id", "part", "formatted", "loss"])

    key = conversations.schema["conv_id"].dataType.simpleString()
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return turns.select("conv_id", "role", "text").mapInArrow(
        run, f"conv_id {key}, part int, formatted string, loss array<struct<start: bigint, length: bigint>>")


def read_turns(formatted: bytes) -> list[tuple[bytes, bytes]]:
    """Role and text of each turn of a formatted text."""
    return [(_BACKSLASH.sub(rb"\1", role), _BACKSLASH.sub(rb"\1", text)) for role, text in _TURN.findall(formatted)]


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations and reads them back: per conversation, its turns and the text under the loss, as digests."""

    def run(batches):
        key, state = None, None

        def result():
            turns, told, chars, loss, size = state
            return {"conv_id": key[0], "n_turns": turns, "turns_sha256": told.hexdigest(), "loss_chars": chars,
                    "loss_sha256": loss.hexdigest(), "formatted_chars": size}

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if key != (row["conv_id"],):
                    if key:
                        done.append(result())
                    key, state = (row["conv_id"],), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                data = row["formatted"].encode()
                for role, text in read_turns(data):
                    state[0] += 1
                    state[1].update(role + b"\n" + text + b"\n")
                for span in row["loss"]:
                    text = _BACKSLASH.sub(rb"\1", data[span["start"]:span["start"] + span["length"]])
                    state[2] += len(text.decode())
                    state[3].update(text)
                state[4] += len(row["formatted"])
            yield pa.RecordBatch.from_pylist(done, schema)
        if key:
            yield pa.RecordBatch.from_pylist([result()], schema)

    parts = format_conversations(conversations)
    from pyspark.sql.pandas.types import to_arrow_type
    schema = pa.schema([("conv_id", to_arrow_type(parts.schema["conv_id"].dataType)), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    # Parts come out in order, each conversation in one task, so they are read back where they are made.
    return parts.mapInArrow(run, f"conv_id {parts.schema['conv_id'].dataType.simpleString()}, n_turns long, turns_sha256 string, "
                                 "loss_chars long, loss_sha256 string, formatted_chars long")
