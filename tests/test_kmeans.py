"""Tests for K-Means and its reports against NumPy reference implementations."""

from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest

from tallymill.cli import main
from tallymill.jobs import clustering as jobs
from tallymill.models import cluster_reports, kmeans, passes
from tallymill.models.blocks import DenseBlock, to_list_array
from tallymill.models.kmeans import Centers
from tallymill.models.seeding import choose_initial_centers
from tallymill.plans import clustering, inputs, streams
from tallymill.sources.frames import create_small_dataframe
from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    write_files,
    read_output_lines,
)


@pytest.fixture
def case(any_tables):
    columns, points = brute_force.load_valid_vectors(any_tables, "point_lines")
    _, initial = brute_force.load_valid_vectors(any_tables, "center_lines")
    steps = brute_force.run_lloyd(points, initial)
    return SimpleNamespace(
        folder=any_tables, columns=columns, points=points, initial=initial, steps=steps
    )


def flatten_centers(centers: np.ndarray, *metrics) -> list[tuple]:
    metrics = [np.broadcast_to(metric, len(centers)).tolist() for metric in metrics]
    return [
        (cid, pos, x, *(metric[cid] for metric in metrics))
        for cid, center in enumerate(centers.tolist())
        for pos, x in enumerate(center)
    ]


def labelled_points(case) -> list[tuple]:
    distances = np.sqrt(
        brute_force.squared_distances(case.points, case.steps[-1].centers)
    )
    columns = (
        case.columns["line_id"],
        case.columns["id"],
        distances.argmin(1),
        distances.min(1),
    )
    return list(zip(*(column.tolist() for column in columns)))


def verify_and_sum_costs(centers_df, points: np.ndarray) -> float:
    """Verify the reported point count and cost of each center, then return the total cost."""
    rows = centers_df.orderBy("cid", "pos").collect()
    centers = np.array([row.x for row in rows]).reshape(-1, 16)
    distances = brute_force.squared_distances(points, centers)
    counts, costs = (
        np.bincount(distances.argmin(1), w, 20) for w in (None, distances.min(1))
    )
    assert_same_rows(rows, flatten_centers(centers, counts, costs))
    return costs.sum()


def create_points_df(spark, vectors):
    return create_small_dataframe(
        spark, enumerate(vectors), "id bigint, vector array<double>"
    )


def make_centers(vectors) -> Centers:
    return Centers(np.arange(len(vectors)), np.array(vectors, dtype=float))


def test_job_and_resumed_job(spark, case):
    last_step = case.steps[-1]
    n_iterations = len(case.steps)
    counts = np.bincount(last_step.labels, minlength=20)
    uninterrupted = clustering.kmeans_job(spark, case.folder)
    assert_same_rows(
        uninterrupted, flatten_centers(last_step.centers, counts, n_iterations, True)
    )
    resumed = clustering.kmeans_resume(spark, case.folder)
    assert_same_rows(resumed, flatten_centers(last_step.centers, 3, n_iterations))


def test_trace(spark, case):
    expected, previous_labels = [], -1
    for iteration, step in enumerate(case.steps, start=1):
        n_reassigned = int((step.labels != previous_labels).sum())
        n_empty = 20 - len(set(step.labels))
        expected.append(
            (
                iteration,
                step.cost,
                n_reassigned,
                n_empty,
                step.shift * (step.shift > 1e-6),
            )
        )
        previous_labels = step.labels
    assert_same_rows(clustering.kmeans_trace(spark, case.folder), expected)


def test_labels(spark, case):
    assert_same_rows(
        clustering.kmeans_label_points(spark, case.folder), labelled_points(case)
    )


def test_outliers(spark, case):
    expected = []
    farthest_first = sorted(
        labelled_points(case), key=lambda p: (-round(p[3], 6), p[0])
    )
    for cid in range(20):
        cluster_points = [point for point in farthest_first if point[2] == cid]
        for rank, (line_id, point_id, _, distance) in enumerate(
            cluster_points[:10], start=1
        ):
            mean_distance = sum(point[3] for point in cluster_points) / len(
                cluster_points
            )
            expected.append((cid, rank, line_id, point_id, distance, mean_distance))
    assert_same_rows(clustering.kmeans_outliers(spark, case.folder), expected)


def compute_cluster_quality(
    points: np.ndarray, last_step: brute_force.LloydIteration
) -> list[tuple]:
    scores = brute_force.silhouette_scores(points, last_step.labels)
    sq_dists = ((points - last_step.centers[last_step.labels]) ** 2).sum(axis=1)
    cluster_masks = {
        cid: last_step.labels == cid for cid in set(last_step.labels.tolist())
    }
    return [
        (
            cid,
            int(mask.sum()),
            sq_dists[mask].sum(),
            sq_dists[mask].max() ** 0.5,
            scores[mask].mean(),
        )
        for cid, mask in cluster_masks.items()
    ]


def test_quality(spark, case):
    expected = compute_cluster_quality(case.points, case.steps[-1])
    assert_same_rows(clustering.kmeans_cluster_quality(spark, case.folder), expected)


@pytest.mark.parametrize(
    "initial", [[[0], [1], [40]], [[0], [999]]], ids=["unsettled", "alone"]
)
def test_quality_evaluates_clusters_from_last_iteration(spark, initial):
    vectors = [[0.0], [0.0], [1.0], [2.0], [9.0], [12.0], [50.0]]
    points = create_points_df(spark, vectors)
    quality = cluster_reports.evaluate_clusters(
        points, kmeans.tally(points, make_centers(initial))
    )
    (step,) = brute_force.run_lloyd(np.array(vectors), np.array(initial), max_rounds=1)
    assert_same_rows(quality, compute_cluster_quality(np.array(vectors), step))


def test_sweep(spark, case):
    expected = []
    for k in (5, 10, 15, 20):
        steps = brute_force.run_lloyd(case.points, case.initial[:k])
        cost = (
            brute_force.squared_distances(case.points, steps[-1].centers)
            .min(axis=1)
            .sum()
        )
        expected.append((k, len(steps), True, k - len(set(steps[-1].labels)), cost))
    assert_same_rows(clustering.kmeans_k_sweep(spark, case.folder), expected)


def test_sampled_fit_cost_is_within_tolerance_of_full_fit(spark, case):
    cost = verify_and_sum_costs(
        clustering.kmeans_sampled(spark, case.folder), case.points
    )
    assert cost <= 1.25 * case.steps[-1].cost


def test_sampled_fit_assigns_center_to_unsampled_outlier(spark):
    rng = np.random.default_rng(0)
    true_centers = rng.normal(size=(6, 4)) * 10
    inliers = true_centers.repeat(300, axis=0) + rng.normal(size=(1800, 4))
    vectors = np.vstack([inliers, [[20_000] * 4]])
    points = create_points_df(spark, vectors.tolist())
    initial = make_centers(true_centers + 1)
    assert points.sample(fraction=0.1, seed=0).filter("vector[0] = 20000").isEmpty()
    cost = kmeans.fit_on_sample(points, initial, min_points=1).costs.sum()
    assert cost <= 1.25 * brute_force.run_lloyd(vectors, initial.vectors)[-1].cost


@pytest.mark.parametrize("any_tables", ["generated"], indirect=True)
def test_initial_centers_explain_most_variance(spark, case):
    centers_df = clustering.kmeans_initial_centers(spark, case.folder)
    total_sum_of_squares = ((case.points - case.points.mean(axis=0)) ** 2).sum()
    assert verify_and_sum_costs(centers_df, case.points) <= total_sum_of_squares / 4
    assert centers_df.filter("n_points > 0").count() == 20 * 16


def test_initial_centers_do_not_depend_on_partitioning(spark, awkward_tables):
    points = inputs.points(spark, awkward_tables)
    baseline, repartitioned = (
        choose_initial_centers(df, 20, 16) for df in (points, points.repartition(7))
    )
    assert np.array_equal(baseline.vectors, repartitioned.vectors)
    assert kmeans.tally(points, baseline).counts.min() >= 1


@pytest.mark.parametrize("n_distinct", [1, 3, 5])
def test_center_count_is_capped_by_distinct_point_count(spark, n_distinct):
    duplicates = [(0, [float(n), 0.0]) for n in range(n_distinct) for _ in range(50)]
    points = create_small_dataframe(
        spark, duplicates + [(1, [-0.0, 0.0])], "id bigint, vector array<double>"
    )
    assert len(choose_initial_centers(points, 4, 2)) == min(4, n_distinct)


def test_embeddings(spark, any_tables):
    rows = sorted(
        brute_force.table(any_tables, "embeddings"), key=lambda row: row["vec_id"]
    )
    rows = [row for row in rows if row["embedding"]]
    rows = [row for row in rows if np.isfinite(np.array(row["embedding"], float)).all()]
    ((dimension, _),) = Counter(len(row["embedding"]) for row in rows).most_common(1)
    rows = [row for row in rows if len(row["embedding"]) == dimension]
    points = np.array([row["embedding"] for row in rows])
    last_step = brute_force.run_lloyd(points, points[:20])[-1]

    expected = []
    for k, center in enumerate(last_step.centers):
        member_indices = np.flatnonzero(last_step.labels == k)
        labels = sorted(
            rows[i]["label"] for i in member_indices if rows[i]["label"] is not None
        )
        top_label = max(labels, key=labels.count, default=None)
        purity = labels.count(top_label) / len(labels) if labels else None
        cost = ((points[member_indices] - center) ** 2).sum()
        expected.append(
            (rows[k]["vec_id"], len(member_indices), cost, top_label, purity)
        )
    assert_same_rows(clustering.kmeans_embeddings(spark, any_tables), expected)


def test_monthly_stream(spark, case):
    months = case.columns["landed_at"].astype("datetime64[M]")
    centers = case.initial
    labels = np.full(len(months), -1)
    for month in np.unique(months):
        in_month = months == month
        labels[in_month] = brute_force.squared_distances(
            case.points[in_month], centers
        ).argmin(1)
        centers = brute_force.compute_centers(case.points, labels, centers)
    expected = flatten_centers(centers, np.bincount(labels, minlength=20))
    assert_same_rows(streams.stream_kmeans(spark, case.folder), expected)


@pytest.mark.parametrize("offset", [0, 1e9, 1e15])
def test_ties_and_near_ties_resolve_exactly_at_large_offsets(offset):
    rng = np.random.default_rng(0)
    points, centers = (rng.integers(0, 4, (n, 3)) + float(offset) for n in (2000, 12))
    labels, sq_dists = DenseBlock(to_list_array(points), 3).nearest(centers)
    expected_sq_dists = brute_force.squared_distances(points, centers)
    assert np.array_equal(labels, expected_sq_dists.argmin(axis=1))
    assert np.array_equal(sq_dists, expected_sq_dists.min(axis=1))


def test_cluster_assignment_does_not_shuffle(spark, awkward_tables):
    assert "Exchange" not in get_physical_plan(
        clustering.kmeans_assign(spark, awkward_tables)
    )


def test_shuffle_aggregation_matches_driver_aggregation(
    spark, awkward_tables, monkeypatch
):
    points = inputs.points(spark, awkward_tables).repartition(6)
    centers = inputs.initial_centers(spark, awkward_tables)
    driver_stats = kmeans.tally(points, centers)
    monkeypatch.setattr(passes, "MAX_FETCHED_VALUES", 0)
    shuffle_stats = kmeans.tally(points, centers)
    assert np.array_equal(shuffle_stats.counts, driver_stats.counts)
    assert np.allclose(shuffle_stats.sums, driver_stats.sums, rtol=1e-12)


@pytest.mark.parametrize("vector", [[1.0], None, [1.0, None], [1.0, float("nan")]])
def test_invalid_vectors_raise_error(spark, vector):
    with pytest.raises(Exception, match="must"):
        kmeans.tally(
            create_points_df(spark, [[0.0, 0.0], vector]), make_centers([[0, 0]])
        )


def test_resumed_fit_skips_completed_iterations(
    spark, awkward_tables, tmp_path, monkeypatch
):
    points = inputs.points(spark, awkward_tables)
    centers = inputs.initial_centers(spark, awkward_tables)
    uninterrupted = kmeans.fit(points, centers)
    calls, real_sum = [], passes.Passes.sum
    monkeypatch.setattr(
        passes.Passes, "sum", lambda *args: calls.append(1) or real_sum(*args)
    )

    assert (
        jobs.fit_with_checkpoints(points, centers, str(tmp_path), max_rounds=2).number
        == 2
    )
    (tmp_path / "0000000003.json").write_text('{"number": 3, "centers_bef')
    for _ in range(2):
        resumed = jobs.fit_with_checkpoints(points, centers, str(tmp_path))
        assert np.array_equal(resumed.centers.vectors, uninterrupted.centers.vectors)
        assert len(calls) == resumed.number == uninterrupted.number
    with pytest.raises(ValueError, match="other initial centres"):
        jobs.fit_with_checkpoints(points, centers.first(3), str(tmp_path))


def test_cli_output_centers_can_initialize_another_run(spark, tmp_path, capsys):
    # Synthetic files; the last point and two of the center files are intentionally invalid.
    contents = {
        "points": "1\t0,0\n2\t0,2\n3\t10,0\n4\t10,2\n5\t5,1\n6\tNaN,1\n",
        "centers": "10\t100,100\n0\t0,1\n2\t10,1\n",
        "twice": "1\t0,1\n+1\t10,1\n",
        "none": "centre\n",
    }
    input_dir = write_files(tmp_path / "in", contents)

    def run_kmeans(output, centers):
        main(
            [
                "kmeans",
                f"{input_dir}/points",
                f"{tmp_path}/{output}",
                centers,
                "--dimension",
                "2",
            ]
        )
        return read_output_lines(tmp_path / output)

    expected_centers = [f"0\t{5 / 3},1.0", "2\t10.0,1.0", "10\t100.0,100.0"]
    assert run_kmeans("first", f"{input_dir}/centers") == expected_centers
    assert "settled in round 2" in capsys.readouterr().out
    rejected = spark.read.parquet(f"{tmp_path}/first/_rejected")
    assert collect_sorted_rows(rejected) == [("bad_number", "6\tNaN,1")]
    assert run_kmeans("again", f"{tmp_path}/first") == expected_centers

    main(
        [
            "initial-centers",
            f"{input_dir}/points",
            f"{tmp_path}/seeds",
            "--k=2",
            "--dimension=2",
        ]
    )
    assert len(run_kmeans("seeded", f"{tmp_path}/seeds")) == 2
    for output, centers, expected_error in [
        ("first", "centers", "already exists"),
        ("unused", "twice", "given twice"),
        ("unused", "none", "no valid initial centre"),
    ]:
        with pytest.raises(SystemExit, match=expected_error):
            run_kmeans(output, f"{input_dir}/{centers}")


def test_writes_centers_and_labelled_points_partitioned_by_cluster(spark, tmp_path):
    points = create_points_df(spark, [[0.0], [2.0], [10.0]])
    jobs.write_labelled_points(points, make_centers([[0], [9]]), f"{tmp_path}/out")
    assert read_output_lines(tmp_path / "out" / "centers") == ["0\t1.0", "1\t10.0"]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/points/cid=1")) == [
        (2, [10.0], 0.0)
    ]
