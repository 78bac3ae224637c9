"""Plain-Python versions of the pickle and JSON jobs, written straight from
their definitions, to check the Spark jobs row for row."""

from __future__ import annotations

import io
import json
import pickle

import pyarrow.parquet as pq

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def table(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


class NoGlobals(pickle.Unpickler):
    def find_class(self, module, name):
        raise pickle.UnpicklingError("global")


def load_exactly_one(data):
    """(ok, obj) for bytes that must hold one complete pickle."""
    if data is None:
        return False, None
    f = io.BytesIO(data)
    try:
        obj = NoGlobals(f).load()
    except Exception:
        return False, None
    return (f.tell() == len(data)), obj


def field(obj, key, allow_int):
    if isinstance(obj, str):
        try:
            obj = json.loads(obj)
        except ValueError:
            return None
    if not isinstance(obj, dict) or key not in obj:
        return None
    v = obj[key]
    if isinstance(v, str):
        return v
    if allow_int and isinstance(v, int) and not isinstance(v, bool):
        return str(v)
    return None


def valid(uri):
    if uri is None:
        return False
    s = uri.strip()
    return s.startswith("spotify:track:") and len(s.split(":")) == 3


def distinct_messages(root):
    seen = {}
    for m in table(root, "messages"):
        seen.setdefault((m["topic"], m["partition"], m["offset"]), m)
    return seen


def decoded(root):
    out = {}
    for key, m in distinct_messages(root).items():
        ok, obj = load_exactly_one(m["value"])
        if not ok:
            out[key] = dict(failed=True, type_name=None, track_uri=None, other_field=None, m=m)
        else:
            out[key] = dict(failed=False, type_name=type(obj).__name__,
                            track_uri=field(obj, "track_uri", True),
                            other_field=field(obj, "other_field", False), m=m)
    return out


def archive_split(root):
    """{path: (records [(index, obj)], failed_at or None)} for *.pkl objects."""
    out = {}
    for o in table(root, "objects"):
        if not o["path"].endswith(".pkl"):
            continue
        data, recs, failed = o["content"], [], None
        f = io.BytesIO(data)
        while f.tell() < len(data):
            try:
                recs.append((len(recs), NoGlobals(f).load()))
            except Exception:
                failed = len(recs)
                break
        out[o["path"]] = (recs, failed)
    return out
