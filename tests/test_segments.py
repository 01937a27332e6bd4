import numpy as np

from tablewise.plans import segments
from tablewise.plans.segments import elbow, polish, segment


def points(spark, rows):
    return spark.createDataFrame([tuple(map(float, r)) for r in rows], "x double, y double")


def test_polish_ends_at_a_fixed_point(spark):
    rng = np.random.default_rng(1)
    rows = np.vstack([rng.normal(c, 1.5, (300, 2)) for c in [(0, 0), (4, 0), (2, 3)]]).round(2)
    made = np.array(polish(points(spark, rows), ["x", "y"], [[0.0, 0.0], [0.1, 0.0], [0.2, 0.1]]))
    near = ((rows[:, None] - made) ** 2).sum(2).argmin(1)
    assert np.allclose(made, [rows[near == i].mean(0) for i in range(3)])


def test_empty_clusters_start_anew(spark):
    rows = [(0, 0), (0, 1), (10, 0), (10, 1), (50, 50)]
    made = polish(points(spark, rows), ["x", "y"], [[0.0, 0.0], [900.0, 900.0], [901.0, 900.0]])
    assert sorted(made) == [[0.0, 0.5], [10.0, 0.5], [50.0, 50.0]]


def test_fewer_points_than_clusters(spark):
    assigned, centroids = segment(points(spark, [(1, 1), (1, 1), (2, 2)]), ["x", "y"], 5, seeds=2)
    assert centroids == [[1.0, 1.0], [2.0, 2.0]] and assigned.where("cluster IS NULL").count() == 0
    assert elbow(points(spark, [(1, 1), (3, 1)]), ["x", "y"], [1, 2], seeds=1).collect()[1]["wcss"] == 0


def test_runs_share_their_passes(spark, monkeypatch):
    """All runs together need as many passes over the rows as the longest one alone."""
    rows = points(spark, np.random.default_rng(2).uniform(0, 1, (200, 2)).tolist())
    passes, step = [], segments._step
    monkeypatch.setattr(segments, "_step", lambda *given: passes.append(1) or step(*given))

    def count(seeds, first):
        passes.clear()
        segments.best_centroids(rows, ["x", "y"], [3], seeds, first)
        return len(passes)

    assert count(3, 1) == max(count(1, seed) for seed in (1, 2, 3))
