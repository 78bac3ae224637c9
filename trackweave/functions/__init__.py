"""Column expressions and per-value codecs used across the jobs."""
from trackweave.functions.text import (
    TRACK_URI_PREFIX,
    WHITESPACE,
    is_valid_track_uri,
    is_valid_when_stripped,
    rstrip_ws,
    strip_ws,
)

__all__ = [
    "TRACK_URI_PREFIX",
    "WHITESPACE",
    "is_valid_track_uri",
    "is_valid_when_stripped",
    "rstrip_ws",
    "strip_ws",
]
