"""Topic messages: deduplication by position and safe payload decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trackweave.functions.pickles import decode_payload

MESSAGE_KEY = ["topic", "partition", "offset"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Each ``(topic, partition, offset)`` once; landed copies are identical
    in every column, so a hash ``distinct()`` over all columns suffices."""
    return messages.distinct()


def decoded_messages(messages: DataFrame, keep: list[str] | None = None,
                     dedupe: bool = True, fields: list[str] | None = None) -> DataFrame:
    """Decode every message value into
    ``failed, type_name, track_uri, other_field, reason`` next to the key
    (and any ``keep`` columns), or into the ``fields`` named of these.

    Decoding happens *before* deduplication: copies decode identically, and
    shuffling the narrow decoded rows is far cheaper than shuffling raw
    payloads of up to 100 KB.
    """
    cols = list(dict.fromkeys(MESSAGE_KEY + (keep or [])))
    df = messages.select(*cols, decode_payload("value").alias("d")).select(
        *cols, *[f"d.{f}" for f in fields or ["*"]])
    # Copies decode identically, so distinct rows are distinct messages.
    return df.distinct() if dedupe else df
