"""Clustering and projection jobs checked against their laws with numpy."""

from collections import defaultdict
from datetime import date, datetime
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from poststream.operators import clusters as grouped
from poststream.operators import history, kmeans
from poststream.plans import clusters
from poststream.plans.log import clean_text_only
from tests import brute, model


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables_dir(request, data_root):
    return str(data_root / request.param)


def _vectors(d):
    rows = {}
    for r in pq.read_table(f"{d}/post_vectors.parquet").to_pylist():
        if r["features"] is not None:
            rows[(r["topic"], r["partition"], r["offset"])] = np.asarray(r["features"], dtype=np.float64)
    return rows


def _components(x):
    c = np.cov(x, rowvar=False)
    vals, vecs = np.linalg.eigh(c)
    order = np.argsort(vals)[::-1]
    comps = []
    for j in order[:2]:
        v = vecs[:, j]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append(v)
    return np.array(comps), vals[order[:2]] / np.trace(c)


def _check_partition_laws(points, labels):
    """3 non-empty clusters, each row nearest its own cluster mean."""
    assert sorted(set(labels.values())) == [0, 1, 2] or len(set(labels.values())) == 3
    groups = defaultdict(list)
    for k, lab in labels.items():
        groups[lab].append(points[k])
    means = {lab: np.mean(v, axis=0) for lab, v in groups.items()}
    for k, lab in labels.items():
        d = {l: np.linalg.norm(points[k] - m) for l, m in means.items()}
        assert d[lab] <= min(d.values()) + 1e-9, (k, lab, d)
    return means


def test_cluster_pass_vectors_laws(spark, tables_dir):
    pts = _vectors(tables_dir)
    rows = clusters.cluster_pass_vectors(spark, tables_dir).collect()
    got = {(r.topic, r.partition, r.offset): r for r in rows}
    assert got.keys() == pts.keys()
    _check_partition_laws(pts, {k: r.label for k, r in got.items()})
    keys = sorted(pts)
    comps, _ = _components(np.stack([pts[k] for k in keys]))
    for k in keys:
        x, y = comps @ pts[k]
        assert brute.close(got[k].x, x, 1e-6) and brute.close(got[k].y, y, 1e-6)
    by_vec = defaultdict(set)
    for k in keys:
        by_vec[pts[k].tobytes()].add((got[k].label, round(got[k].x, 9), round(got[k].y, 9)))
    assert all(len(v) == 1 for v in by_vec.values())


def test_pca_components_match_eigenvectors(spark, tables_dir):
    pts = _vectors(tables_dir)
    comps, explained = _components(np.stack(list(pts.values())))
    rows = sorted(clusters.pca_components(spark, tables_dir).collect(), key=lambda r: r.component)
    assert [r.component for r in rows] == [1, 2]
    for j, r in enumerate(rows):
        assert np.allclose(np.asarray(r.loadings), comps[j], atol=1e-6)
        assert brute.close(r.explained_variance, explained[j], 1e-6)


def test_kmeans_centers_laws(spark, tables_dir):
    pts = _vectors(tables_dir)
    rows = clusters.kmeans_centers(spark, tables_dir).collect()
    assert len(rows) == 3 and sum(r.size for r in rows) == len(pts)
    centers = {r.label: np.asarray(r.center) for r in rows}
    for p in pts.values():
        d = [np.linalg.norm(p - c) for c in centers.values()]
        assert min(d) >= 0
    labels = {}
    for k, p in pts.items():
        labels[k] = min(centers, key=lambda l: np.linalg.norm(p - centers[l]))
    means = _check_partition_laws(pts, labels)
    for lab, m in means.items():
        assert np.allclose(m, centers[lab], atol=1e-9)


def test_cluster_each_tag_laws(spark, tables_dir):
    pts = _vectors(tables_dir)
    rows = clusters.cluster_each_tag(spark, tables_dir).collect()
    per_tag = defaultdict(dict)
    for r in rows:
        per_tag[r.Hashtag][(r.topic, r.partition, r.offset)] = r.label
    ready = {r.Hashtag for r in clusters.snapshot_readiness(spark, tables_dir).collect() if r.ready and r.Hashtag}
    assert set(per_tag) == ready
    for tag, labels in per_tag.items():
        _check_partition_laws({k: pts[k] for k in labels}, labels)


def test_later_vectors_go_to_the_nearest_earlier_centre(spark, tables_dir):
    times = {(r["topic"], r["partition"], r["offset"]): r["embedded_at"] for r in pq.read_table(f"{tables_dir}/post_vectors.parquet").to_pylist()}
    points = _vectors(tables_dir)
    cutoff = datetime(2026, 5, 18, tzinfo=next(iter(times.values())).tzinfo)
    early = {k: v for k, v in points.items() if times[k] < cutoff}
    fit = kmeans.refine(spark.createDataFrame([(v.tolist(),) for v in early.values()], "features array<double>"), list(early.values())[:3])
    assert fit.sizes.sum() == len(early)
    rows = clusters.kmeans_assign_new(spark, tables_dir).collect()
    assert {(r.topic, r.partition, r.offset) for r in rows} == points.keys() - early.keys()
    # Rows with one label share a centre: the distances must fit the earlier clusters of the same job.
    whole = clusters.fit_all(clusters.clusters.vectors(clusters.tables.post_vectors(spark, tables_dir).where(F.col("embedded_at") < F.lit(cutoff))))[1]
    for r in rows:
        away = np.linalg.norm(whole.means - points[r.topic, r.partition, r.offset], axis=1)
        assert abs(r.distance - away.min()) < 1e-6 and abs(away[r.label] - away.min()) < 1e-6


def test_representatives_are_closest(spark, tables_dir):
    points, words = _vectors(tables_dir), {(r.topic, r.partition, r.offset): r.word for r in clean_text_only(spark, tables_dir).collect()}
    rows = clusters.cluster_representatives(spark, tables_dir).collect()
    centers = np.array([r.center for r in sorted(clusters.kmeans_centers(spark, tables_dir).collect())])
    own = defaultdict(list)
    for k, v in points.items():
        away = np.linalg.norm(centers - v, axis=1)
        own[int(away.argmin())].append(away.min())
    for label in range(3):
        picked = sorted((r for r in rows if r.label == label), key=lambda r: r.rank)
        assert [r.rank for r in picked] == list(range(1, min(5, len(own[label])) + 1))
        assert np.allclose([r.distance for r in picked], sorted(own[label])[: len(picked)], atol=1e-9)
        assert all(r.word == words.get((r.topic, r.partition, r.offset)) for r in picked)


def test_one_hashtag_alone(spark, tables_dir):
    keys = {k for k, m in model.log(tables_dir).items() if m["key"] == b"lanternfest"}
    points = {k: v for k, v in _vectors(tables_dir).items() if k in keys}
    rows = clusters.cluster_pass_vectors(spark, tables_dir, hashtag="lanternfest").collect()
    labels = {(r.topic, r.partition, r.offset): r.label for r in rows}
    assert labels.keys() == points.keys()
    _check_partition_laws(points, labels)


def _silhouette(x, labels):
    away = np.square(x[:, None] - x).sum(-1)
    values = []
    for i, own in enumerate(labels):
        same = labels == own
        if same.sum() == 1:
            values.append(0.0)
            continue
        a = away[i, same].sum() / (same.sum() - 1)
        b = min(away[i, labels == other].mean() for other in set(labels.tolist()) - {own})
        values.append((b - a) / max(a, b) if max(a, b) > 0 else 0.0)
    return float(np.mean(values))


def test_cluster_counts_compare_by_cost_and_silhouette(spark, odd_dir):
    x = np.stack(list(_vectors(odd_dir).values()))
    by_k = defaultdict(list)
    for r in clusters.choose_cluster_count(spark, odd_dir).collect():
        by_k[r.k].append(r)
    assert sorted(by_k) == [k for k in range(2, 9) if k <= len(np.unique(x, axis=0))]
    costs = []
    for k, rows in sorted(by_k.items()):
        centers = np.array([r.center for r in sorted(rows, key=lambda r: r.label)])
        away = np.square(x[:, None] - centers).sum(-1)
        labels = away.argmin(1)
        assert [r.label for r in sorted(rows, key=lambda r: r.label)] == list(range(k))
        assert np.bincount(labels, minlength=k).tolist() == [r.size for r in sorted(rows, key=lambda r: r.label)]
        assert all(np.allclose(x[labels == i].mean(0), centers[i], atol=1e-9) for i in range(k))
        assert abs(rows[0].cost - away.min(1).sum()) < 1e-6 * max(1, rows[0].cost)
        assert abs(rows[0].silhouette - _silhouette(x, labels)) < 1e-9
        costs.append(rows[0].cost)
    assert all(b <= a * (1 + 1e-12) for a, b in zip(costs, costs[1:]))


def test_fits_of_few_copied_and_odd_vectors(spark):
    points = spark.createDataFrame([([0.0, 0.0],)] * 5 + [([4.0, 0.0],)] * 2 + [([0.0, 9.0],)], "features array<double>")
    one = kmeans.grow(points)
    three = kmeans.grow(points, kmeans.grow(points, one))
    assert sorted(three.sizes.tolist()) == [1, 2, 5] and three.costs.sum() == 0
    assert kmeans.grow(points, three) is None and kmeans.grow(points.limit(0)) is None
    # Two of these centres start without vectors.
    assert sorted(kmeans.refine(points, [[0.0, 0.0], [90.0, 90.0], [91.0, 90.0]]).sizes.tolist()) == [1, 2, 5]
    for value in (float("nan"), float("inf")):
        odd = points.unionByName(spark.createDataFrame([([value, 1.0],)], "features array<double>"))
        with pytest.raises(ValueError, match="NaN or infinite"):
            kmeans.refine(odd, [[0.0, 0.0], [1.0, 1.0]])
        with pytest.raises(ValueError, match="NaN or infinite"):
            grouped.lloyd(odd.withColumn("g", F.lit(1)), odd.limit(1).selectExpr("1 AS g", "0 AS label", "features AS center"), ["g"])


def test_history_keeps_most_labels(spark, tmp_path):
    rng = np.random.default_rng(3)
    centres, rows = np.array([[0.0, 0.0], [6.0, 0.0], [0.0, 6.0]]), []
    for day in range(5):
        count = 2 if day == 0 else 40  # the first day has too few
        for _ in range(count):
            v = centres[rng.integers(3)] + rng.normal(0, 2.0, 2) + [day, 0.0]
            rows.append((date(2026, 5, 4 + day), len(rows), v.tolist()))
    points = spark.createDataFrame(rows, "day date, offset long, features array<double>")
    found = history.follow(points, str(tmp_path / "days"), "alpha")
    assert sorted({r[0] for r in found}) == [date(2026, 5, 4 + d) for d in range(1, 5)]
    before, centers = {}, {}
    for day in sorted({r[0] for r in found}):
        snapshot = spark.read.parquet(str(tmp_path / "days" / "hashtag=alpha" / f"day={day}"))
        now = {r.offset: r.label for r in snapshot.collect()}
        assert now.keys() == {o for d, o, _ in rows if d <= day}
        means = _check_partition_laws({o: np.array(v) for _, o, v in rows if o in now}, now)
        kept = [sum(p[now[o]] == label for o, label in before.items()) for p in permutations(range(3))]
        assert kept[0] == max(kept)
        for _, label, size, stayed, moved, arrived, center, shift in (r for r in found if r[0] == day):
            own = [o for o in now if now[o] == label]
            assert size == len(own) == stayed + moved + arrived
            assert stayed == sum(before.get(o) == label for o in own) and arrived == sum(o not in before for o in own)
            assert np.allclose(center, means[label])
            assert (shift is None) == (not before) and (shift is None or abs(shift - np.linalg.norm(means[label] - centers[label])) < 1e-9)
        before, centers = now, means


def test_history_of_a_stored_hashtag(spark, odd_dir):
    rows = clusters.cluster_history(spark, odd_dir).collect()
    keys = {k for k, m in model.log(odd_dir).items() if m["key"] == b"lanternfest"}
    count = len(_vectors(odd_dir).keys() & keys)
    last = max((r.day for r in rows), default=None)
    assert sum(r.size for r in rows if r.day == last) == (count if rows else 0)


def test_vectors_without_zeros_are_the_same_vectors(spark):
    rows = [(i, [float(i % 7 == j) * i for j in range(12)] if i % 3 else [1.0 + i + j for j in range(12)]) for i in range(2500)]
    arrays = spark.createDataFrame(rows, "id int, features array<double>").coalesce(1)
    short = grouped.without_zeros(arrays, 12)
    centers = np.array([rows[1][1], rows[3][1], rows[2499][1]])
    want = {r.id: (r.label, r.distance) for r in kmeans.assign(arrays, centers).collect()}
    assert {r.id: (r.label, r.distance) for r in kmeans.assign(short, centers).collect()} == want and len(want) == 2500

    def sizes(batches):
        for _, vectors in kmeans.matrices(batches):
            yield pa.RecordBatch.from_pydict({"rows": [len(vectors)], "same": [vectors.shape[1] == 12]})

    found = short.select("features").mapInArrow(sizes, "rows long, same boolean").collect()
    assert max(r.rows for r in found) <= 1000 and sum(r.rows for r in found) == 2500 and all(r.same for r in found)
