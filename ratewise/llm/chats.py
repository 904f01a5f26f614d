r"""Format conversations as token ids with a loss mask.

Every turn is ``[INST]role[/INST]text</s>``.  The three control strings are
reserved ids above the tokenizer's own, and roles and texts are encoded by
themselves, so no text can produce a control id or blur into one.  In the
readable form, control strings inside a text get a backslash (``</\s>``,
``[\INST]``), one more than they had, so taking one away restores them.

Turns are encoded where they lie and then joined by conversation as a stream of
sorted rows.  A conversation beyond ``row_tokens`` goes on in further rows, so
none has to fit into memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise import session
from ratewise.llm.encoding import BYTE_LEVEL, encoder, tokenizer_file
from ratewise.llm.storage import store

CONTROLS = ("[INST]", "[/INST]", "</s>")
_PLAIN = re.compile(r"(?:\[/?\\*)(?=INST\])|(?:</?\\*)(?=s>)")
_MARKED = re.compile(r"(\[/?\\*)\\(?=INST\])|(</?\\*)\\(?=s>)")


def escape(text: str) -> str:
    return _PLAIN.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _MARKED.sub(lambda m: m[1] or m[2], text)


def encode_turns(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of each turn, the bounds of its part under the loss mask, and its readable form."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer)
        reserved = [np.array([coder.tokenizer.get_vocab_size() + i], "<u4").tobytes() for i in range(len(CONTROLS))]
        for batch in batches:
            roles = [escape(r or "") for r in batch.column(2).to_pylist()]
            texts = [escape(t or "") for t in batch.column(3).to_pylist()]
            heads = [reserved[0] + r + reserved[1] for r in coder.encode(roles)]
            bodies = coder.encode(texts)
            learned = [r == "assistant" for r in roles]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1),
                pa.array([h + b + reserved[2] for h, b in zip(heads, bodies)], pa.binary()),
                pa.array([len(h) // 4 for h in heads], pa.int64()),
                pa.array([len(h + b * y) // 4 for h, b, y in zip(heads, bodies, learned)], pa.int64()),
                pa.array([f"[INST]{r}[/INST]{t}</s>" for r, t in zip(roles, texts)], pa.string()),
            ], names=["conv_id", "turn", "ids", "learn_from", "learn_to", "text"])

    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"),
                        F.col("text").cast("string"))
    return rows.mapInArrow(run, "conv_id long, turn long, ids binary, learn_from long, learn_to long, text string")


def _join_turns(row_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, part, turns, size = None, 0, [], 0

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(t["ids"] for t in turns), "<u4")
            starts = np.cumsum([0, *(len(t["ids"]) // 4 for t in turns)])[:-1]
            step = np.zeros(len(ids) + 1, np.int32)
            np.add.at(step, starts + [t["learn_from"] for t in turns], 1)
            np.add.at(step, starts + [t["learn_to"] for t in turns], -1)
            return pa.RecordBatch.from_arrays([
                pa.array([at[0]], pa.int64()), pa.array([part], pa.int32()),
                pa.array([ids.astype(np.int32)], pa.list_(pa.int32())),
                pa.array([np.cumsum(step)[:-1] > 0], pa.list_(pa.bool_())),
                pa.array(["".join(t["text"] for t in turns)], pa.string()),
            ], names=["conv_id", "part", "ids", "loss_mask", "text"])

        for batch in batches:
            for turn in batch.to_pylist():
                same = at == (turn["conv_id"],)
                if turns and (not same or size >= row_tokens):
                    yield row()
                    part, turns, size = part + 1, [], 0
                if not same:
                    at, part = (turn["conv_id"],), 0
                turns.append(turn)
                size += len(turn["ids"]) // 4
        if turns:
            yield row()

    return run


def format_conversations(turns: DataFrame, tokenizer: str | None = None, row_tokens: int = 1 << 20) -> DataFrame:
    """``conv_id, part, ids, loss_mask, text`` of conversations given as ``conv_id, turn, role, text``.

    Turns follow each other by number, null first; equal numbers by role and
    text.  The mask covers the texts of assistant turns and nothing else.  Null
    roles and texts are empty; rows with a null ``conv_id`` form one conversation.
    Repeated turns are all kept.  Other columns are ignored.
    """
    coded = encode_turns(turns, tokenizer or tokenizer_file(BYTE_LEVEL))
    return coded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "text").mapInArrow(
        _join_turns(row_tokens),
        "conv_id long, part int, ids array<int>, loss_mask array<boolean>, text string")


def read_conversations(formatted: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """What formatted conversations hold, decoded from their ids: one row of counts and digests for each.

    ``conv_id``, ``n_turns``, ``turns_sha256`` (role, newline, text and newline
    of every turn), ``loss_chars`` and ``loss_sha256`` (all text under the mask)
    and ``formatted_chars``.
    """
    path = tokenizer or tokenizer_file(BYTE_LEVEL)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(path).tokenizer
        first, at, seen = coder.get_vocab_size(), None, None
        decode = lambda ids: unescape(coder.decode(ids.tolist(), skip_special_tokens=False))

        def row() -> pa.RecordBatch:
            n, turns, chars, loss, total = seen
            return pa.RecordBatch.from_pylist([{
                "conv_id": at[0], "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": chars,
                "loss_sha256": loss.hexdigest(), "formatted_chars": total}], schema=DIGESTS)

        for batch in batches:
            for part in batch.to_pylist():
                if at != (part["conv_id"],):
                    if seen:
                        yield row()
                    at, seen = (part["conv_id"],), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids = np.array(part["ids"], np.int64)
                marks = np.flatnonzero(ids >= first).reshape(-1, len(CONTROLS))
                for begin, middle, end in marks:
                    seen[1].update(f"{decode(ids[begin + 1 : middle])}\n{decode(ids[middle + 1 : end])}\n".encode())
                mask = np.diff(np.array([0, *part["loss_mask"], 0], np.int8))
                for begin, end in zip(np.flatnonzero(mask == 1), np.flatnonzero(mask == -1)):
                    learned = decode(ids[begin:end])
                    seen[2] += len(learned)
                    seen[3].update(learned.encode())
                seen[0] += len(marks)
                seen[4] += len(part["text"])
        if seen:
            yield row()

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, write them, and read back what the written ids and masks hold."""
    spark = session.prepare(turns.sparkSession)
    return read_conversations(store(format_conversations(turns), session.TableWriter(spark, "chats"), "formatted"))
