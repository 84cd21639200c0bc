"""Global feature importance and per-member feature attributions for a fitted churn model."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.risk import risk_tier
from holdfast.ml.boosting import with_score
from holdfast.ml.splits import lot
from holdfast.operators.evaluation import evaluate
from holdfast.operators.features import CATEGORICAL_INPUTS, MODEL_INPUTS, NUMERIC_INPUTS
from holdfast.operators.ordering import with_group_rank
from holdfast.runtime import materialize

# Feature descriptions shown to staff.
FEATURE_DESCRIPTIONS = {
    "days_since_last_checkin": "Days since the last visit",
    "attend_recent_28": "Visits in the last four weeks",
    "attend_prior_29_84": "Visits in the eight weeks before the last four",
    "lifetime_attend": "Visits in all",
    "tenure_days": "Days since the first visit",
    "tenure_bucket": "Tenure group",
    "plan_norm": "Plan",
}


def compute_permutation_importance(
    model: PipelineModel,
    holdout_df: DataFrame,
    baseline_pr_auc: float,
    num_repeats: int,
    seed: int,
) -> DataFrame:
    """Compute the drop in holdout average precision from ``baseline_pr_auc`` when each feature is permuted.

    Each repeat ranks the members in a new random order, and each member takes the feature value of the member now at
    their original rank. Joining on rank gives a true permutation of the whole holdout set.
    """
    repeat = F.col("repeat")
    replicated_df = (
        holdout_df.select("member_id", "churned", *MODEL_INPUTS)
        .withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(num_repeats))))
        .withColumn("lot", lot(seed, "shuffle", repeat))
    )
    ranked_df = materialize(
        with_group_rank(replicated_df, ["repeat"], ["lot", "member_id"])
    )
    permuted_cols = {
        name: F.when(F.col("feature") == name, F.col("lent")[name]).otherwise(
            F.col(name)
        )
        for name in MODEL_INPUTS
    }
    replacements_df = ranked_df.filter(repeat > 0).select(
        "place", "repeat", F.struct(*MODEL_INPUTS).alias("lent")
    )
    permuted_df = (
        ranked_df.filter(repeat == 0)
        .select("place", "churned", *MODEL_INPUTS)
        .join(replacements_df, "place")
        .withColumn("feature", F.explode(F.lit(list(MODEL_INPUTS))))
        .withColumns(permuted_cols)
    )
    pr_auc_drop = F.lit(baseline_pr_auc) - F.col("pr_auc")
    return (
        evaluate(with_score(permuted_df, model), ["feature", "repeat"], top_share=1.0)
        .groupBy("feature")
        .agg(
            F.count("*").alias("repeats"),
            F.lit(baseline_pr_auc).alias("baseline_pr_auc"),
            F.sort_array(F.collect_list(F.struct("repeat", "pr_auc")))["pr_auc"].alias(
                "shuffled_pr_auc"
            ),
            F.avg(pr_auc_drop).alias("importance"),
            F.stddev_pop(pr_auc_drop).alias("importance_std"),
        )
    )


def compute_typical_member(members_df: DataFrame) -> dict[str, int | str]:
    """Return the median of each numeric feature, rounded down, and the mode of each categorical feature."""
    medians = (F.floor(F.median(name)).alias(name) for name in NUMERIC_INPUTS)
    modes = (
        F.mode(name, deterministic=True).alias(name) for name in CATEGORICAL_INPUTS
    )
    return members_df.agg(*medians, *modes).first().asDict()


def _coalition_weights(
    permutations: Sequence[Sequence[str]],
) -> dict[frozenset[str], dict[str, float]]:
    """Map each coalition (a prefix of a feature permutation) to its score's weight in each feature's attribution."""
    weights = defaultdict(lambda: dict.fromkeys(MODEL_INPUTS, 0.0))
    for permutation in permutations:
        for index, name in enumerate(permutation):
            weights[frozenset(permutation[:index])][name] -= 1 / len(permutations)
            weights[frozenset(permutation[: index + 1])][name] += 1 / len(permutations)
    return weights


def compute_feature_attributions(
    model: PipelineModel, members_df: DataFrame, typical_member: Mapping[str, int | str]
) -> DataFrame:
    """Return each member's features, ``score``, ``typical_score`` and an ``effect_<feature>`` attribution per feature.

    Starting from the typical member, features are set to the member's values one at a time, in forward and reverse
    order. A feature's attribution is its mean marginal contribution to the score, which equals its Shapley value when
    interactions are at most pairwise. Attributions always sum to ``score - typical_score``. Requires 14 predictions
    per member.
    """
    coalition_weights = _coalition_weights([MODEL_INPUTS, MODEL_INPUTS[::-1]])
    coalition_ids = {
        coalition: index for index, coalition in enumerate(coalition_weights)
    }
    coalition_id = F.col("blend")
    score = F.col("score")

    def mask_feature(name: str) -> Column:
        in_coalition = coalition_id.isin(
            [index for coalition, index in coalition_ids.items() if name in coalition]
        )
        return F.when(in_coalition, F.col(name)).otherwise(F.lit(typical_member[name]))

    def compute_attribution(name: str) -> Column:
        return F.sum(
            score
            * F.lit([weights[name] for weights in coalition_weights.values()])[
                coalition_id
            ]
        ).alias(f"effect_{name}")

    masked_df = (
        members_df.select(
            "member_id", F.struct(*MODEL_INPUTS).alias("own"), *MODEL_INPUTS
        )
        .withColumn("blend", F.explode(F.lit(list(coalition_ids.values()))))
        .withColumns({name: mask_feature(name) for name in MODEL_INPUTS})
    )
    return (
        with_score(masked_df, model)
        .groupBy(
            "member_id", *(F.col("own")[name].alias(name) for name in MODEL_INPUTS)
        )
        .agg(
            F.max(
                F.when(coalition_id == coalition_ids[frozenset(MODEL_INPUTS)], score)
            ).alias("score"),
            F.max(F.when(coalition_id == coalition_ids[frozenset()], score)).alias(
                "typical_score"
            ),
            *map(compute_attribution, MODEL_INPUTS),
        )
    )


def top_reasons(
    attributions_df: DataFrame,
    typical_member: Mapping[str, int | str],
    max_reasons: int,
) -> DataFrame:
    """Return up to ``max_reasons`` rows per member describing the features that increase their score the most.

    Expects the output of ``compute_feature_attributions``. A member with no positive attributions gets one row with a
    null reason.
    """

    def build_reason(name: str) -> Column:
        member_value = F.col(name).cast("string")
        typical_value = str(typical_member[name])
        return F.struct(
            F.col(f"effect_{name}").alias("contribution"),
            F.lit(name).alias("feature"),
            member_value.alias("member_value"),
            F.lit(typical_value).alias("typical_value"),
            F.concat(
                F.lit(f"{FEATURE_DESCRIPTIONS[name]}: "),
                member_value,
                F.lit(f" (members who stay: {typical_value})"),
            ).alias("reason"),
        )

    positive_reasons = F.filter(
        F.array(*map(build_reason, MODEL_INPUTS)),
        lambda reason: reason["contribution"] > 1e-9,
    )
    ranked_reasons = F.slice(F.sort_array(positive_reasons, asc=False), 1, max_reasons)
    return attributions_df.select(
        "*", F.posexplode_outer(ranked_reasons).alias("place", "why")
    ).select(
        "member_id",
        "score",
        risk_tier(F.col("score")).alias("risk_tier"),
        "typical_score",
        (F.coalesce("place", F.lit(0)) + 1).cast("long").alias("position"),
        *(
            f"why.{name}"
            for name in (
                "feature",
                "member_value",
                "typical_value",
                "contribution",
                "reason",
            )
        ),
    )
