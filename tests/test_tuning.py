import math
import re

import pytest
from pyspark.sql import functions as F

from halfstar.operators import grid, tuning
from halfstar.operators.grid import Score, score_grid
from halfstar.queries.inputs import QueryInputs
from halfstar.scale.frames import session_settings
from tests.brute_force import HOLDOUT, TRAIN, TUNING, ReferenceModel
from tests.helpers import create_model_df, collect_rows

# HotSpot interprets larger methods instead of compiling them, which is ten times slower.
JIT_LIMIT_BYTES = 8000


def test_grid_scores_match_individual_fits(spark, either_route, monkeypatch):
    monkeypatch.setattr(grid, "MAX_SLOTS_PER_PASS", 2)
    # The user and the movie are known, but the movie was never fitted with these genres.
    eval_rows = [
        *TUNING,
        *(TRAIN[0]._replace(genres=genres) for genres in ("Unheard", "Thriller")),
    ]
    lams = [3, 0.0, 1e-7]
    curves = score_grid(
        create_model_df(spark, TRAIN),
        {"unseen": create_model_df(spark, eval_rows)},
        lams,
        score_train=True,
    )
    for name, rows in (("unseen", eval_rows), (grid.TRAIN, TRAIN)):
        assert list(curves[name]) == lams
        for lam, score in curves[name].items():
            model = ReferenceModel(TRAIN, lam)
            missing_count = sum(not model.knows(row) for row in rows)
            assert (score.n, score.n_missing) == (len(rows), missing_count)
            assert score.rmse == pytest.approx(model.rmse(rows), abs=1e-12)


def test_codegen_for_largest_pass_stays_within_jit_limit(
    spark, odd_dir, monkeypatch, capsys
):
    original_scores = grid._scores

    def explain_and_score(moments_df, *args):
        moments_df.explain("codegen")
        return original_scores(moments_df, *args)

    monkeypatch.setattr(grid, "_scores", explain_and_score)
    inputs = QueryInputs(spark, odd_dir)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        tuning.sweep_shrinkage(
            inputs.train,
            inputs.tuning,
            range(grid.MAX_SLOTS_PER_PASS),
            movies=inputs.movies,
        )
    method_sizes = list(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
    )
    assert 2000 < max(method_sizes) < JIT_LIMIT_BYTES


def test_selects_smallest_shrinkage_on_tie():
    errors = {3.0: 4.0, 2.0: 4.0 + 1e-15, 1.0: 4.1}
    assert (
        tuning.select_best_shrinkage(
            {lam: Score(4, 0, error) for lam, error in errors.items()}
        )
        == 2.0
    )


def test_holdout_does_not_affect_shrinkage_selection(spark):
    train_df, tuning_df, holdout_df = (
        create_model_df(spark, rows) for rows in (TRAIN, TUNING, HOLDOUT)
    )
    lams = (0.5, 4.0, 500.0)
    best_lam = min(lams, key=lambda lam: ReferenceModel(TRAIN, lam).rmse(TUNING))
    constant_holdout_df = holdout_df.withColumn(
        "rating", F.lit(ReferenceModel(TRAIN, 0).mu)
    )
    report_df = tuning.build_validation_report(
        train_df, tuning_df, constant_holdout_df, lams
    )
    assert best_lam != 500.0
    assert collect_rows(report_df.select("model", "lam")) == [
        ("plain", 0.0),
        ("final", best_lam),
    ]


def test_backtest_rmse_is_null_without_ratings_after_cutoff(spark):
    ratings_df = create_model_df(spark, TRAIN[:10]).withColumn(
        "ts", F.lit(77).cast("bigint")
    )
    assert collect_rows(tuning.backtest(ratings_df, [5.0])) == [
        (5.0, 77, 10, 0, 0, None)
    ]
