import numpy as np

from pixelmill.functions.png import encode_png
from pixelmill.operators import frechet


def _direct(a: np.ndarray, b: np.ndarray) -> float:
    """The distance from the eigenvalues of the unsymmetric product."""
    c1, c2 = np.cov(a.T), np.cov(b.T)
    roots = np.sqrt(np.clip(np.linalg.eigvals(c1 @ c2).real, 0, None)).sum()
    return float(((a.mean(0) - b.mean(0)) ** 2).sum() + np.trace(c1) + np.trace(c2) - 2 * roots)


def _table(spark, rows):
    return spark.createDataFrame([(k, [float(x) for x in v]) for k, v in rows], "k int, features array<double>")


def test_distances_match_numpy(spark):
    rng = np.random.default_rng(1)
    real = rng.normal(size=(200, 3)) @ rng.normal(size=(3, 3))
    other = 2 + rng.normal(size=(150, 3)) @ rng.normal(size=(3, 3))
    made = _table(spark, [(1, v) for v in other] + [(2, v) for v in real[::-1]] + [(3, real[0])])
    base = _table(spark, [(0, v) for v in real])
    got = {r.k: (r.images, r.distance) for r in frechet.frechet_distances(base, made, 3, ["k"]).collect()}
    assert got[1][0] == 150 and abs(got[1][1] - _direct(real, other)) < 1e-9
    assert got[2] == (200, 0.0) and got[3] == (1, None)
    swapped = frechet.frechet_distances(made.filter("k = 1"), base, 3, ["k"]).first()
    assert abs(swapped.distance - got[1][1]) < 1e-9


def test_features_leave_out_images_that_do_not_decode(spark):
    png = encode_png(np.full((2, 2, 3), 51, dtype=np.uint8))
    df = spark.createDataFrame([(1, bytearray(png)), (2, bytearray(png[:30])), (3, None)], "id int, image binary")
    rows = frechet.image_features(df, lambda p: [p.mean() / 255, p.shape[0]]).collect()
    assert [(r.id, r.features) for r in rows] == [(1, [0.2, 2.0])]
