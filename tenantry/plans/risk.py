"""Churn risk model trained on each company's first weeks of adoption.

The features are ten binary milestones, so Spark can aggregate any number of companies into counts for at most
1,024 feature patterns per fold. Logistic regression on those counts is equivalent to fitting on company rows.
"""

from __future__ import annotations

from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, expr, get

from tenantry.functions.columns import derive_columns, to_int_flag, alias_columns
from tenantry.plans.adoption import STAGES, TRIP_THRESHOLDS
from tenantry.scratch import materialize
from tenantry.settings import Settings

FOLDS = 5
MILESTONES = (*STAGES, "first_payment", *(f"trip_{n}" for n in TRIP_THRESHOLDS))

# Ridge penalty per feature. The milestone count is regularized weakly and individual milestones strongly, so
# on small samples the model relies on the count (more milestones, lower risk) instead of overfitting.
PENALTIES = {"early_milestones": 1.0, **{f"early_{name}": 30.0 for name in MILESTONES}}
_INTERCEPT_PENALTY = 0.01
_MAX_NEWTON_STEPS = 100


def build_early_adoption_features(
    companies: DataFrame, settings: Settings
) -> DataFrame:
    """Build the ``fold``, label and features for each non-test company whose activation period has ended."""
    activation_days = settings.activation_days
    period_ended = col("signup_date") < settings.run_date - timedelta(
        days=activation_days
    )
    milestone_flags = {
        f"early_{name}": to_int_flag(
            f"datediff({name}_date, signup_date) <= {activation_days}"
        )
        for name in MILESTONES
    }
    labelled = companies.where(
        expr("NOT is_test AND is_withdrawn IS NOT NULL") & period_ended
    ).select(
        "company_seq",
        "is_withdrawn",
        *alias_columns(
            fold=f"cast(pmod(company_seq, {FOLDS}) AS int)", **milestone_flags
        ),
    )
    return derive_columns(
        labelled, early_milestones=" + ".join(f"early_{name}" for name in STAGES)
    )


def score_out_of_fold(features: DataFrame) -> DataFrame:
    """Add each company's ``risk``, predicted by a model that was trained on the other folds only."""
    features = materialize(features)
    pattern_counts = features.groupBy("fold", *PENALTIES).agg(
        *alias_columns(companies="count(*)", withdrawn="count_if(is_withdrawn)")
    )
    training_data = np.array(sorted(pattern_counts.collect()), dtype=float).reshape(
        -1, len(PENALTIES) + 3
    )
    models = [
        _fit_logistic_regression(training_data[training_data[:, 0] != fold, 1:])
        for fold in range(FOLDS)
    ]
    log_odds = get(array(*map(_log_odds, models)), "fold")
    return derive_columns(features, risk=1 / (1 + exp(-log_odds)))


def compute_held_out_auc(scores: DataFrame) -> DataFrame:
    """Compute ROC AUC for the ``model`` and for the ``fewest_milestones`` baseline.

    Distinct scores are bounded by the number of feature patterns, so the window stays small at any scale.
    """
    rankings = derive_columns(
        scores, model="risk", fewest_milestones="-cast(early_milestones AS double)"
    )
    score_counts = (
        rankings.unpivot(
            ["is_withdrawn", "risk"], ["model", "fewest_milestones"], "ranking", "score"
        )
        .groupBy("ranking", "score")
        .agg(
            *alias_columns(
                left="count_if(is_withdrawn)",
                stayed="count_if(NOT is_withdrawn)",
                risk="sum(risk)",
            )
        )
    )
    negatives_below = (
        F.sum("stayed").over(Window.partitionBy("ranking").orderBy("score"))
        - col("stayed") / 2
    )
    return (
        derive_columns(score_counts, outranked=negatives_below)
        .groupBy("ranking")
        .agg(
            *alias_columns(
                companies="sum(left + stayed)",
                withdrawn_share="sum(left) / sum(left + stayed)",
                mean_risk="if(ranking = 'model', sum(risk) / sum(left + stayed), NULL)",
                auc="try_divide(try_divide(sum(left * outranked), sum(left)), sum(stayed))",
            )
        )
    )


def _fit_logistic_regression(pattern_counts: np.ndarray) -> np.ndarray:
    """Fit the intercept and weights by Newton's method on rows of (features..., company count, churn count)."""
    design_matrix = np.column_stack(
        [np.ones(len(pattern_counts)), pattern_counts[:, :-2]]
    )
    company_counts = pattern_counts[:, -2]
    churn_counts = pattern_counts[:, -1]
    ridge = np.diag([_INTERCEPT_PENALTY, *PENALTIES.values()])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        risk = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = (
            design_matrix.T @ (churn_counts - company_counts * risk) - ridge @ weights
        )
        step = np.linalg.solve(
            (design_matrix.T * company_counts * risk * (1 - risk)) @ design_matrix
            + ridge,
            gradient,
        )
        max_abs_step = np.abs(step).max()
        # Damp the update: a full Newton step can overshoot under perfect separation.
        weights += step / max(1.0, max_abs_step)
        if max_abs_step < 1e-9:
            break
    return weights


def _log_odds(weights: np.ndarray) -> Column:
    intercept, *coefs = weights.tolist()
    return expr(
        " + ".join(
            [
                f"{intercept!r}D",
                *(f"{coef!r}D * {name}" for coef, name in zip(coefs, PENALTIES)),
            ]
        )
    )
