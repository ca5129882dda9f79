"""Update logs: a replayed micro-batch lands once, and the latest entry per key wins."""

import tempfile

from wardflow.streaming.sinks import UpdateLog


def test_replayed_batch_is_written_once(spark):
    log = UpdateLog(tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/log", ("k",))
    write = log.writer()
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n bigint")
    write(first, 0)
    write(first, 0)  # the same batch replayed after a failure
    assert log.entries(spark).count() == 2
    write(spark.createDataFrame([("a", 5), (None, 7)], "k string, n bigint"), 1)
    current = {r.k: r.n for r in log.current(spark).collect()}
    assert current == {"a": 5, "b": 2, None: 7}
