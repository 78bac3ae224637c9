"""Dropping repeated messages of a stream, exactly, with little state.

Offsets of a partition are nearly gap-free, so what was seen of it is a few
ranges. They are kept per block of offsets: a full block is one range, however
many messages it had, and a busy partition is spread over tasks by its blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

import trackweave.functions.pickles  # registers by-value shipping of this package

#: Offsets that share one entry of the state.
BLOCK_OFFSETS = 1 << 16


def is_seen(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which offsets lie in one of the sorted, disjoint ranges ``[start, end)``."""
    if not len(starts):
        return np.zeros(len(offsets), bool)
    at = np.searchsorted(starts, offsets, "right") - 1
    return (at >= 0) & (offsets < ends[at])


def add_offsets(starts: np.ndarray, ends: np.ndarray,
                offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges with further distinct offsets that they don't hold yet; neighbours grow together."""
    order = np.argsort(np.concatenate([starts, offsets]))
    firsts = np.concatenate([starts, offsets])[order]
    lasts = np.concatenate([ends, offsets + 1])[order]
    gap = firsts[1:] > lasts[:-1]
    return firsts[np.append(True, gap)], lasts[np.append(gap, True)]


def first_of_each_message(messages: DataFrame, block: int = BLOCK_OFFSETS) -> DataFrame:
    """Stream rows whose ``(topic, partition, offset)`` hasn't come before, however long ago.

    The state holds ranges of offsets, so it grows with the gaps between them and
    not with the messages. Rows without an offset count as one message per
    partition. Timestamps travel as microseconds, which no time zone changes.
    """
    times = [f.name for f in messages.schema if isinstance(f.dataType, T.TimestampType)]
    plain = messages.withColumns({c: F.unix_micros(c) for c in times})
    columns = plain.columns

    def unseen(key: tuple, frames: Iterator[pd.DataFrame], state: Any) -> Iterator[pd.DataFrame]:
        starts, ends = (np.array(x, np.int64) for x in (state.get if state.exists else ((), ())))
        for frame in frames:
            offsets = frame["offset"].fillna(0).astype("int64")
            new = ~offsets.duplicated().to_numpy() & ~is_seen(starts, ends, offsets.to_numpy())
            if new.any():
                starts, ends = add_offsets(starts, ends, offsets.to_numpy()[new])
                yield frame.loc[new, columns]
        state.update((starts.tolist(), ends.tolist()))

    fresh = (plain.withColumn("_block", F.floor(F.col("offset") / F.lit(block)))
             .groupBy("topic", "partition", "_block")
             .applyInPandasWithState(unseen, plain.schema, "starts array<bigint>, ends array<bigint>",
                                     "append", "NoTimeout"))
    return fresh.withColumns({c: F.timestamp_micros(c) for c in times})
