"""Digests of formatted conversations, to compare them with their source without the texts."""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame

from knit.llm.chat import format_chats, loss_text, read_turns
from knit.llm.textbytes import blocks

SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _digest(batches):
    for batch in blocks(batches, "formatted"):
        rows = []
        for row in batch.to_pylist():
            turns = read_turns(row["formatted"])
            trained = loss_text(row["formatted"], row["loss_spans"])
            rows.append(
                {
                    "conv_id": row["conv_id"],
                    "n_turns": len(turns),
                    "turns_sha256": sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest(),
                    "loss_chars": len(trained),
                    "loss_sha256": sha256(trained.encode()).hexdigest(),
                    "formatted_chars": len(row["formatted"]),
                }
            )
        ids = pa.array([r["conv_id"] for r in rows], pa.int64())
        yield pa.RecordBatch.from_pylist(rows).set_column(0, "conv_id", ids)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats the conversations and reads each back: turns, their hash, and length and hash of what is trained on."""
    return format_chats(turns).mapInArrow(_digest, SCHEMA)
