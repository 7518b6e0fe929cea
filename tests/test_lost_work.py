"""Fault tolerance: results are unaffected by task retries and cache eviction."""

import numpy as np
from pyspark import TaskContext

from tallymill.jobs.exports import write_top_orders
from tallymill.models import kmeans
from tallymill.plans import inputs, orders
from tallymill.sources import corpus
from tallymill.sources.tables import load_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_corpus_df,
    read_output_lines,
)


def make_fail_once_task():
    """Return a task function that yields its input batches, then fails on the first attempt."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of a task")

    return fail_first_attempt


def test_scan_retry_does_not_duplicate_rows(spark, awkward_tables, tmp_path):
    lines = load_table(spark, awkward_tables, "orders_tbl")
    top_orders = write_top_orders(
        lines.mapInArrow(make_fail_once_task(), lines.schema), f"{tmp_path}/out"
    )
    assert_matches_sql(top_orders.drop("line"), orders.TOP_ORDERS_SQL, awkward_tables)
    assert len(read_output_lines(tmp_path / "out")) == top_orders.count()


def test_writer_failure_does_not_expose_partial_documents(spark, tmp_path, monkeypatch):
    write_files = corpus._write_files
    fail_once = make_fail_once_task()
    monkeypatch.setattr(
        corpus,
        "_write_files",
        lambda target, batches: write_files(target, fail_once(batches)),
    )
    lines = create_corpus_df(
        spark, {f"doc{n}": f"first {n}\nsecond {n}" for n in range(5)}
    )
    corpus.write_corpus(lines.select("doc").distinct(), lines, f"{tmp_path}/out")

    assert list(tmp_path.glob("out/.*.tmp"))
    assert_same_rows(
        corpus.read_corpus(spark, f"{tmp_path}/out"), lines.drop("line_no").collect()
    )


def test_kmeans_recomputes_points_after_cache_eviction(spark, awkward_tables):
    points = inputs.points(spark, awkward_tables)
    centers = inputs.initial_centers(spark, awkward_tables)
    block_manager = spark._jsc.sc().env().blockManager().master()
    n_evictions = 0
    for iteration in kmeans.run_iterations(
        points.mapInArrow(make_fail_once_task(), points.schema), centers
    ):
        for rdd_id in spark._jsc.getPersistentRDDs():
            block_manager.removeRdd(rdd_id, True)
            n_evictions += 1
    assert n_evictions >= iteration.number > 1
    assert np.array_equal(
        iteration.centers.vectors, kmeans.fit(points, centers).centers.vectors
    )
