"""The command-line runner lists the jobs and writes a job's result."""

from trackweave.__main__ import jobs


def test_stream_cli_runs_a_backfill(spark, tiny, workdir):
    from trackweave.streaming.__main__ import main as stream_main
    stream_main(["valid_uris", "--landed", tiny, "--landed-glob", "messages.parquet",
                 "--output", f"{workdir}/out", "--checkpoint", f"{workdir}/ck", "--once"])
    from trackweave.plans import topic
    from trackweave.sources.tables import read_table
    got = spark.read.parquet(f"{workdir}/out").count()
    assert got == topic.valid_message_uris(read_table(spark, tiny, "messages")).count()
