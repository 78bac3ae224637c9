"""Safe decoding of pickled identifier records.

Pickle is the one format here Spark cannot read natively, so decoding runs as
Arrow-batched Python on the executors. Decoding never runs code from the
data: the unpickler refuses every module global (classes and functions
alike) and every persistent id, so such a record is reported as undecodable
instead of being executed.
"""

from __future__ import annotations

import io
import json
import pickle
from decimal import Decimal
from typing import Any, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

import trackweave

# Python workers may not have this package on their path; ship the codec
# with the task by value instead of by import.
cloudpickle.register_pickle_by_value(trackweave)


class RefusingUnpickler(pickle.Unpickler):
    """An unpickler that rebuilds plain data only (dict, list, tuple, str,
    bytes, int, float, bool, None) and refuses anything that names a global."""

    def find_class(self, module: str, name: str) -> Any:
        raise pickle.UnpicklingError(f"refused to load global {module}.{name}")

    def persistent_load(self, pid: Any) -> Any:
        raise pickle.UnpicklingError("refused persistent id")


def storable_text(text: str) -> str:
    """``text`` as a column can hold it: surrogate pairs are joined, and a lone
    surrogate, which has no UTF-8 form, becomes U+FFFD."""
    try:
        text.encode()
    except UnicodeEncodeError:
        return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")
    return text


def _reason(exc: BaseException) -> str:
    text = storable_text(str(exc))
    return f"{type(exc).__name__}: {text}" if text else type(exc).__name__


def load_value(data: bytes | None) -> tuple[bool, Any, str | None]:
    """Decode bytes that must hold exactly one complete pickle.

    Returns ``(ok, obj, reason)``; ``reason`` is set when ``ok`` is false.
    """
    if data is None:
        return False, None, "null value (tombstone)"
    buf = io.BytesIO(data)
    try:
        obj = RefusingUnpickler(buf).load()
    except Exception as exc:  # any decoding failure becomes a reason
        return False, None, _reason(exc)
    if buf.tell() != len(data):
        return False, None, f"{len(data) - buf.tell()} bytes follow the pickle"
    return True, obj, None


def _integer(digits: str) -> int:
    return int(digits) if len(digits) < 4000 else int(Decimal(digits))  # int() refuses several thousand


def _identifier_text(value: Any) -> str | None:
    if isinstance(value, str):
        return storable_text(value)
    if isinstance(value, int) and not isinstance(value, bool):
        return f"{Decimal(value):f}"  # str() refuses integers of several thousand digits
    return None


def identifier_fields(obj: Any) -> tuple[str | None, str | None]:
    """``(track_uri, other_field)`` of a decoded record.

    A dict supplies its exact keys; a string holding a JSON object supplies
    that object's keys. A string URI is kept as is and an integer as its
    decimal text; every other shape (lists, tuples, bare strings, nested or
    missing keys) gives null.
    """
    if isinstance(obj, str):
        try:
            obj = json.loads(obj, parse_int=_integer)
        except (ValueError, RecursionError):
            return None, None
    if not isinstance(obj, dict):
        return None, None
    uri = _identifier_text(obj.get("track_uri"))
    other = obj.get("other_field")
    return uri, storable_text(other) if isinstance(other, str) else None


def display_chars(obj: Any) -> int:
    """Length in code points of the record's Python display text."""
    try:
        return len(str(obj))
    except (RecursionError, ValueError):  # nested too deep, or an integer of too many digits
        return _nested_chars(obj)


# Characters around the items of each kind of container, when it has some and when it is empty.
_AROUND = {list: (2, 2), tuple: (2, 2), dict: (2, 2), set: (2, 5), frozenset: (13, 11)}


def _nested_chars(root: Any) -> int:
    """``len(str(root))`` without recursion: items are measured before what holds them."""
    known: dict[int, int] = {}
    inside: set[int] = set()
    todo = [root]
    while todo:
        obj = todo[-1]
        kind = type(obj)
        if kind not in _AROUND:
            known[id(obj)] = (len(f"{Decimal(obj):f}") if kind is int else len(repr(obj)))
            todo.pop()
            continue
        items = [x for pair in obj.items() for x in pair] if kind is dict else list(obj)
        if id(obj) not in inside:
            inside.add(id(obj))
            ahead = [x for x in items if id(x) not in known and id(x) not in inside]
            if ahead:
                todo.extend(ahead)
                continue
        if id(obj) not in known:
            # What is still open here contains itself, and shows as an ellipsis in its brackets.
            sizes = sum(known.get(id(x), 5) for x in items)
            known[id(obj)] = (_AROUND[kind][not items] + sizes + 2 * max(0, len(items) - 1)
                              + (kind is tuple and len(items) == 1))
        todo.pop()
    return known[id(root)]


DECODED_TYPE = T.StructType(
    [
        T.StructField("failed", T.BooleanType(), False),
        T.StructField("type_name", T.StringType()),
        T.StructField("track_uri", T.StringType()),
        T.StructField("other_field", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
_DECODED_NAMES = [f.name for f in DECODED_TYPE.fields]


def describe_payload(data: bytes | None) -> tuple:
    ok, obj, reason = load_value(data)
    if not ok:
        return True, None, None, None, reason
    uri, other = identifier_fields(obj)
    return False, type(obj).__name__, uri, other, None


@F.pandas_udf(DECODED_TYPE)
def _decode_payloads(values: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([describe_payload(v) for v in values], columns=_DECODED_NAMES)


def decode_payload(value: Column | str) -> Column:
    """Decode a binary column of pickles into
    ``struct<failed, type_name, track_uri, other_field, reason>``."""
    return _decode_payloads(F.col(value) if isinstance(value, str) else value)


ARCHIVE_RECORD_TYPE = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("record_index", T.LongType(), False),
        T.StructField("byte_offset", T.LongType(), False),
        T.StructField("failed", T.BooleanType(), False),
        T.StructField("error", T.StringType()),
        T.StructField("type_name", T.StringType()),
        T.StructField("track_uri", T.StringType()),
        T.StructField("other_field", T.StringType()),
        T.StructField("text_chars", T.LongType()),
        T.StructField("payload", T.BinaryType()),
    ]
)
_ARCHIVE_NAMES = [f.name for f in ARCHIVE_RECORD_TYPE.fields]


def archive_records(path: str, data: bytes, with_payload: bool) -> Iterator[tuple]:
    """Split one archive of back-to-back pickles into records.

    Yields one row per decoded record, numbered from 0. Decoding stops at the
    first record that cannot be decoded (truncation, garbage bytes, a refused
    global); that record yields one failed row and nothing after it is read.
    """
    size = len(data)
    buf = io.BytesIO(data)
    index = 0
    while buf.tell() < size:
        start = buf.tell()
        try:
            obj = RefusingUnpickler(buf).load()
        except Exception as exc:  # the archive ends here
            yield (path, index, start, True, _reason(exc), None, None, None, None, None)
            return
        uri, other = identifier_fields(obj)
        # the record's own bytes are one complete pickle
        payload = data[start:buf.tell()] if with_payload else None
        yield (path, index, start, False, None, type(obj).__name__, uri, other,
               display_chars(obj), payload)
        index += 1


def _row_bytes(row: tuple) -> int:
    return sum(len(v) for v in row if isinstance(v, (str, bytes)))


def split_archives_batches(batches: Iterator[pd.DataFrame], with_payload: bool,
                           rows_per_chunk: int = 5000,
                           bytes_per_chunk: int = 32 << 20) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: (path, content) rows in, archive records out,
    emitted in chunks of at most ``rows_per_chunk`` rows or about
    ``bytes_per_chunk`` bytes, so a large archive (or one with large
    records) never builds one huge frame."""
    chunk: list[tuple] = []
    size = 0
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            for row in archive_records(path, bytes(content), with_payload):
                chunk.append(row)
                size += _row_bytes(row)
                if len(chunk) >= rows_per_chunk or size >= bytes_per_chunk:
                    yield pd.DataFrame(chunk, columns=_ARCHIVE_NAMES)
                    chunk, size = [], 0
    if chunk:
        yield pd.DataFrame(chunk, columns=_ARCHIVE_NAMES)
