"""Enrichment documents, lookup batching laws, estimates and the batched
service lookup with throttling."""

import json
from collections import Counter, defaultdict

import pytest

from tests import brute
from trackweave.plans import catalog, lists


def _catalog(root):
    return {r["uri"]: r for r in brute.table(root, "track_catalog")}


def _valid_keys(root):
    per_shard = defaultdict(Counter)
    seen = {}
    for r in brute.table(root, "uri_lines"):
        p = r["path"]
        if p.startswith("track_uris/part") and p.endswith(".txt") and "/" not in p[11:]:
            seen[(r["shard"], p, r["line_no"])] = r["line"]
    for (s, _, _), line in seen.items():
        if brute.valid(line):
            per_shard[s][line.strip()] += 1
    return per_shard


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_serialize_documents_round_trip(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    cat = _catalog(sf001)
    rows = catalog.serialize_documents(spark, sf001).collect()
    assert len(rows) == len(cat)
    for r in rows:
        assert "\n" not in r.document and "\\u" not in r.document
        assert json.loads(r.document) == cat[r.uri]


@pytest.mark.parametrize("job", [lists.lookup_batches])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_batch_laws(spark, request, folder, job):
    sf001 = request.getfixturevalue(folder)
    keys = _valid_keys(sf001)
    cat = _catalog(sf001)
    rows = job(spark, sf001).collect()
    assert {(r.shard, r.track_uri) for r in rows} == {(s, u) for s, c in keys.items() for u in c}
    assert len(rows) == sum(len(c) for c in keys.values())
    sizes = defaultdict(Counter)
    for r in rows:
        sizes[r.shard][r.batch_no] += 1
        if hasattr(r, "status"):
            assert r.status == ("found" if r.track_uri in cat else "missing")
    for s, c in sizes.items():
        n = sorted(c)
        assert n == list(range(len(n)))
        assert all(c[b] == 50 for b in n[:-1]) and 1 <= c[n[-1]] <= 50


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_estimates_within_error(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    keys = _valid_keys(sf001)
    for r in lists.approx_distinct_uris_per_shard(spark, sf001).collect():
        exact = len(keys[r.shard])
        assert abs(r.distinct_estimate - exact) <= 0.05 * exact
    total = sum(sum(c.values()) for c in keys.values())
    shares = Counter()
    for c in keys.values():
        shares.update(c)
    got = {r.track_uri: r.share_estimate for r in lists.approx_hot_uris(spark, sf001).collect()}
    for u, n in shares.items():
        share = n / total
        if share >= 0.012:
            assert abs(got[u] - share) <= 0.1 * share
        if share < 0.008:
            assert u not in got


def _keys_df(spark, n_keys=120):
    rows = [(1, f"spotify:track:k{i:04d}") for i in range(n_keys)]
    return spark.createDataFrame(rows, "shard long, track_uri string")
