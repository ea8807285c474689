"""Estimate each loan's one-year payoff probability with cross-fitted logistic regression.

Loans are assigned to folds by hashing their id. Each fold is scored by a model trained on the other
folds, so all predictions are out-of-fold and no loan's label leaks into its own score.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolspeed.calibration.linear import LinearModel, sigmoid, train_linear_model
from poolspeed.functions.columns import clip
from poolspeed.functions.rules import is_false_or_null, is_finite
from poolspeed.functions.speeds import cpr_to_smm
from poolspeed.operators.loans import filter_valid_loans
from poolspeed.operators.partitioning import spread
from poolspeed.operators.sweep import assign_block

_RATE_KNOTS_BP = (300, 400, 500, 550, 600, 650, 700, 750, 800, 1000)
_AGE_KNOTS = (0, 12, 30, 60, 180)


def train_payoff_models(loans_df: DataFrame, num_folds: int = 2) -> list[LinearModel]:
    """Train one model per fold on the labelled loans of the other folds.

    If either class is missing from a training set, fall back to an intercept-only model that
    predicts the smoothed payoff rate.
    """
    if num_folds < 2:
        raise ValueError(f"cross-fitting needs at least two folds, got {num_folds}")
    features = _build_features()
    labelled_df = (
        spread(
            filter_valid_loans(loans_df).where(F.col("paid_off").isNotNull()),
            len(features),
            "loan_id",
        )
        .withColumns(
            {
                "fold": _assign_fold(num_folds),
                "label": F.col("paid_off").cast("double"),
                **features,
            }
        )
        .select("fold", "label", *features)
        .persist()
    )
    try:
        label_counts = labelled_df.groupBy("fold", "label").count().collect()

        def train_fold_model(fold: int) -> LinearModel:
            n_negative, n_positive = (
                sum(
                    row["count"]
                    for row in label_counts
                    if row.fold != fold and row.label == label
                )
                for label in (0, 1)
            )
            if not (n_negative and n_positive):
                return LinearModel(
                    math.log((n_positive + 0.5) / (n_negative + 0.5)), {}
                )
            estimator = GeneralizedLinearRegression(
                family="binomial", regParam=1e-3, tol=0.01
            )
            return train_linear_model(
                estimator, labelled_df.where(F.col("fold") != fold), list(features)
            )

        return [train_fold_model(fold) for fold in range(num_folds)]
    finally:
        labelled_df.unpersist()


def score_loans(models: Sequence[LinearModel], loans_df: DataFrame) -> DataFrame:
    """Return the payoff probability and implied SMM for each valid loan."""
    scores = (
        F.when(F.col("fold") == fold, model.score())
        for fold, model in enumerate(models)
    )
    return (
        filter_valid_loans(loans_df)
        .withColumns({"fold": _assign_fold(len(models)), **_build_features()})
        .select(
            "loan_id",
            "paid_off",
            sigmoid(F.coalesce(*scores)).alias("payoff_probability"),
        )
        .withColumn("smm", cpr_to_smm("payoff_probability"))
    )


def _assign_fold(num_folds: int) -> Column:
    return assign_block(["loan_id"], num_folds)


def _build_features() -> dict[str, Column]:
    """Build piecewise-linear rate and age features, normalized loan features and missing flags."""
    score, ltv = F.col("credit_score"), F.col("ltv")
    has_score = score.between(300, 850)
    has_ltv = is_finite(ltv)
    return {
        **_piecewise_linear_features(
            "rate_bp", F.col("note_rate") * 1e4, _RATE_KNOTS_BP
        ),
        **_piecewise_linear_features("age", F.col("age"), _AGE_KNOTS),
        "log_balance": clip(F.log("balance") - 12.0, -4.0, 4.0),
        "term": clip(F.col("original_term") / 360, 0.0, 2.0),
        "score": F.when(has_score, (score - 720.0) / 100).otherwise(0.0),
        "score_missing": is_false_or_null(has_score).cast("double"),
        "leverage": F.when(has_ltv, clip(ltv, 0.0, 2.0) - 0.75).otherwise(0.0),
        "leverage_missing": is_false_or_null(has_ltv).cast("double"),
    }


def _piecewise_linear_features(
    name: str, value: Column, knots: Sequence[int]
) -> dict[str, Column]:
    return {
        f"{name}_{low}_to_{high}": clip((value - low) / (high - low), 0.0, 1.0)
        for low, high in pairwise(knots)
    }
