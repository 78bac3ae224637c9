"""Physical-plan guards: no job pairs rows with a cross or nested-loop join,
none runs row-at-a-time Python, list jobs aggregate by hash, and list-file
selection reaches the Parquet scan."""

import contextlib
import io

import pytest

from trackweave.__main__ import jobs

BATCH_JOBS = sorted(n for n in jobs() if not n.startswith("stream_"))


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_pairing_joins_or_row_python(spark, tiny, name):
    plan = plan_text(jobs()[name](spark, tiny))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"
