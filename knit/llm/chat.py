r"""Chat transcripts as training text, assembled column by column.

The template writes a turn as ``<|im_start|>role\ntext<|im_end|>\n``.  Strings
that chat templates and tokenizers treat as control marks may also stand in a
text; there they get a backslash after their first character (one more, if some
are there already), so they read as plain text and can be restored exactly.

Headers, texts and ends of all turns of a block are copied into one buffer:
segment lengths give offsets, offsets give the index of every byte's source.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from knit.llm.textbytes import blocks, flat_bytes

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
#: Control marks of common chat templates, split behind their first character:
#: <|...|>, <s>, </s>, <<SYS>>, <</SYS>>, [INST], [/INST].
_MARKS = r"\||/?s>|</?SYS>>|/?INST\]"
_PLAIN, _ESCAPED = rf"([<\[])(\\*)({_MARKS})", rf"([<\[])\\(\\*)({_MARKS})"
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)

SPAN = "array<struct<start:long,stop:long>>"


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, _PLAIN, r"\1\\\2\3")


def unescape(text: str) -> str:
    return re.sub(_ESCAPED, r"\1\2\3", text)


def _escape_role(role: str | None) -> str:
    """Roles stand on a line of their own: line ends and backslashes are written as escapes."""
    return escape(pa.array([(role or "").replace("\\", "\\\\").replace("\n", "\\n")]))[0].as_py()


def _unescape_role(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


def assemble(segments: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Interleaves columns of byte strings row by row: ``data, ends`` of all segments in order.

    Each column is ``data, offsets``.  One buffer is allocated for the whole
    result, and each of its bytes is fetched by its index in the joined columns.
    """
    lengths = np.stack([np.diff(offsets) for _, offsets in segments], axis=1).ravel()
    base = np.cumsum([0] + [len(data) for data, _ in segments[:-1]])
    sources = np.stack([offsets[:-1] + at for (_, offsets), at in zip(segments, base)], axis=1).ravel()
    ends = np.cumsum(lengths)
    index = np.arange(ends[-1] if len(ends) else 0) + np.repeat(sources - (ends - lengths), lengths)
    return np.concatenate([data for data, _ in segments])[index], ends


def _format_turns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The formatted bytes; the end of each turn; start and end of its text."""
    roles = batch.column("role").dictionary_encode()
    headers = pa.array([f"{TURN_START}{_escape_role(r)}\n" for r in roles.dictionary.to_pylist()] + [f"{TURN_START}\n"])
    codes = pc.fill_null(roles.indices, len(headers) - 1)
    end = np.frombuffer(TURN_END.encode(), np.uint8)
    n = len(batch)
    data, ends = assemble(
        [
            flat_bytes(headers.take(codes)),
            flat_bytes(escape(pc.fill_null(batch.column("text"), ""))),
            (np.tile(end, n), np.arange(n + 1) * len(end)),
        ]
    )
    ends = ends.reshape(-1, 3)
    return data, ends[:, 2], ends[:, 0], ends[:, 1]


def _starts(batch: pa.RecordBatch) -> np.ndarray:
    """Where each conversation of a sorted batch starts."""
    codes = batch.column("conv_id").dictionary_encode(null_encoding="encode").indices.to_numpy()
    return np.flatnonzero(np.diff(codes, prepend=-1))


def _whole_conversations(batches):
    """The batches cut anew, so that no conversation's turns stand in two of them."""
    waiting: list[pa.RecordBatch] = []
    for batch in blocks(batches, "text"):
        last = int(_starts(batch)[-1]) if len(batch) else 0
        if not waiting or (last == 0 and waiting[0]["conv_id"][0] == batch["conv_id"][0]):
            if last:
                yield batch.slice(0, last)
            waiting.append(batch.slice(last))
        else:
            yield pa.concat_batches([*waiting, batch.slice(0, last)])
            waiting = [batch.slice(last)]
    if waiting:
        yield pa.concat_batches(waiting)


def _format(batches):
    """Turns in order to conversations, whose texts are stretches of the assembled buffer."""
    for batch in _whole_conversations(batches):
        if not len(batch):
            continue
        data, ends, text_starts, text_ends = _format_turns(batch)
        starts = _starts(batch)
        turns = np.diff(starts, append=len(batch))
        offsets = np.append(0, ends[starts + turns - 1])
        trained = pc.fill_null(pc.equal(batch.column("role"), "assistant"), False).to_numpy(zero_copy_only=False)
        begins = np.repeat(offsets[:-1], turns)[trained]
        spans = pa.StructArray.from_arrays([pa.array(at[trained] - begins) for at in (text_starts, text_ends)], ["start", "stop"])
        spans_before = np.append(0, np.cumsum(trained))[np.append(starts, len(batch))]
        yield pa.record_batch(
            {
                "conv_id": batch.column("conv_id").take(pa.array(starts)),
                "formatted": pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)),
                "loss_spans": pa.ListArray.from_arrays(pa.array(spans_before.astype(np.int32)), spans),
                "n_turns": pa.array(turns),
            }
        )


def format_chats(turns: DataFrame) -> DataFrame:
    """One training text for each conversation: ``conv_id, formatted, loss_spans, n_turns``.

    ``turns`` has ``conv_id, turn, role, text``.  Rows are put in order of
    ``turn`` (ties: role, then text; null first), and repeated rows are kept.
    A null text or role is written as empty; a null ``conv_id`` is one more
    conversation.  ``loss_spans`` are the byte ranges of the assistant's texts
    in ``formatted``, the only parts to train on.  A conversation's turns may
    fill many blocks; only its own text is held together.
    """
    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(_format, f"conv_id long, formatted string, loss_spans {SPAN}, n_turns long")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    return [(_unescape_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def loss_text(formatted: str, spans) -> str:
    """The unescaped text under the loss mask."""
    raw = formatted.encode()
    return "".join(unescape(raw[s["start"] : s["stop"]].decode()) for s in spans)
