import math

import numpy as np
from conftest import duck, same_rows

from pixelmill.jobs import tensors as jt

CASES = [
    (jt.attach_noise_schedule, jt.ATTACH_NOISE_SCHEDULE_SQL),
    (jt.min_snr_weights, jt.MIN_SNR_WEIGHTS_SQL),
    (jt.pair_distill_timesteps, jt.PAIR_DISTILL_TIMESTEPS_SQL),
    (jt.loss_report, jt.LOSS_REPORT_SQL),
]


def test_jobs_match_sql(spark, sf_mid, odd_dir):
    for d in (sf_mid, odd_dir):
        for job, sql in CASES:
            assert same_rows(job(spark, d).collect(), duck(d, sql)), (job.__name__, d)


def test_min_snr_worked_cases(spark, sf_mid):
    rows = {r.t: r for r in jt.min_snr_weights(spark, sf_mid).collect()}
    expect = {0: (0.004254, 0.004250), 100: (0.591443, 0.528883), 500: (1.0, 1.0), 999: (1.0, 1.0)}
    for t, (we, wv) in expect.items():
        assert abs(rows[t].weight_epsilon - we) < 5e-6 and abs(rows[t].weight_v - wv) < 5e-6


def test_draw_noise_shapes_and_distribution(spark, sf_mid):
    rows = jt.draw_noise(spark, sf_mid).collect()
    vals = np.concatenate([np.asarray(r.noise.values) for r in rows])
    assert abs(vals.mean()) < 0.05 and abs(vals.std() - 1) < 0.05
    again = {r.sample_id: list(r.noise.values) for r in jt.draw_noise(spark, sf_mid).repartition(5).collect()}
    assert all(again[r.sample_id] == list(r.noise.values) for r in rows)
    assert all(0 <= r.t < 1000 for r in rows)


def test_fine_tune_examples_laws(spark, sf_mid):
    rows = jt.fine_tune_examples(spark, sf_mid).collect()
    sched = {r.t: r for r in jt.attach_noise_schedule(spark, sf_mid).collect()}
    from pixelmill.session import table

    lat = {r.sample_id: r.latent for r in table(spark, sf_mid, "latents").collect()}
    assert rows
    for r in rows:
        a, s, snr = sched[r.t].a, sched[r.t].s, sched[r.t].snr
        x = np.asarray(lat[r.sample_id].values, dtype=np.float64)
        assert np.all(np.isfinite(x))
        rec = a * np.asarray(r.noisy.values) - s * np.asarray(r.target.values)
        assert np.allclose(rec, x, atol=1e-4)
        assert list(r.noisy.shape) == list(lat[r.sample_id].shape)
        assert math.isclose(r.weight, min(snr + 1, 5) / (snr + 1), rel_tol=1e-9)


def test_score_predictions_worked_case(spark):
    from pixelmill.operators.metrics import score_predictions

    df = spark.createDataFrame(
        [("g", ([1], [1.0]), ([1], [0.0]), 1.0), ("g", ([1], [3.0 ** 0.5]), ([1], [0.0]), 0.5)],
        "g string, prediction struct<shape:array<int>,values:array<float>>, "
        "target struct<shape:array<int>,values:array<float>>, w double",
    )
    r = score_predictions(df, ["g"], weight_col="w").collect()[0]
    assert abs(r.loss - 1.25) < 1e-6 and r.rows == 2
