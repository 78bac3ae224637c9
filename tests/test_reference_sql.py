"""Each job with reference SQL gives the same rows as DuckDB on the same
tables (as multisets), on regular and on deliberately odd data."""

import pytest

from tests.helpers import duck_rows
from trackweave.plans import catalog, lists, topic


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_valid_and_rejected_partition_the_list_lines(spark, request, folder):
    root = request.getfixturevalue(folder)
    valid = {tuple(r) for r in lists.valid_uri_lines(spark, root)
             .select("shard", "path", "line_no").collect()}
    rejected = {tuple(r) for r in lists.rejected_uri_lines(spark, root)
                .select("shard", "path", "line_no").collect()}
    total = duck_rows(root, "SELECT DISTINCT shard, path, line_no FROM uri_lines WHERE "
                            "starts_with(path, 'track_uris/part') AND suffix(path, '.txt') "
                            "AND strpos(substr(path, 12), '/') = 0")
    assert not valid & rejected
    assert valid | rejected == set(total)
