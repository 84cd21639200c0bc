"""Streaming jobs that maintain one row per member: activity features, model scores and externally scored risk.

Rows are pre-aggregated within each task before the state is updated, so a shared account does not cause skew, and
each batch rewrites only the members it changed. There is no watermark, because rows count however late they arrive.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from holdfast.functions.plan_names import OTHER
from holdfast.functions.risk import risk_tier, tier_level
from holdfast.ml.boosting import with_score
from holdfast.operators.joins import build_key_prefilter
from holdfast.operators.labels import exclude_staff
from holdfast.operators.scores import deduplicate_finite_scores
from holdfast.runtime import materialize
from holdfast.settings import Settings
from holdfast.sources import catalog
from holdfast.sources.batches import BATCH, BatchTable, upsert_by
from holdfast.sources.store import Store, Table
from holdfast.streaming.counts import record_new_visitors
from holdfast.streaming.merges import FeatureRefresh
from holdfast.streaming.runner import foreach_batch

LATEST_RISK = Table(
    "latest_risk",
    """member_id string, scored_on date, score double, risk_tier string, previous_tier string, escalated boolean,
    dates_scored bigint, last_two array<struct<scored_on: date, score: double>>""",
)
SEEN_SCORES = Table(
    "seen_scores",
    "scored_on date, member_id string, score double",
    order=("scored_on",),
)


class MemberFeatures:
    """Maintains each member's activity features as of ``day``.

    The stream's state is not tied to a date. A later ``day`` gets its own table from that state without reprocessing
    any input; an earlier ``day`` is not supported.
    """

    name = "streamed_features"
    columns = catalog.ACTIVITY_COLUMNS

    def __init__(self, store: Store, day: date, settings: Settings):
        self.store = store
        self.day = day
        self.visits = FeatureRefresh(
            store, day, settings, state_name=f"{self.name}_state"
        )
        table = Table(f"{self.name}_{day}", f"member_id string, {self.columns}")
        self.members = BatchTable(store, table, upsert_by("member_id"))

    def writers(self, attendance: DataFrame) -> list[DataStreamWriter]:
        self._follow_state()
        return [foreach_batch(attendance, self.store, self.name, self._merge)]

    def read(self) -> DataFrame:
        return self.members.read().drop(BATCH)

    def _merge(self, attendance: DataFrame, batch_id: int) -> None:
        self.visits.merge(attendance, batch_id)
        self._follow_state()

    def _follow_state(self) -> None:
        processed_batch_id = self.members.last_batch()
        latest_batch_id = self.visits.state.last_batch()
        if processed_batch_id < latest_batch_id:
            self.members.write(
                self._described(
                    self.visits.changed_features(self.day, processed_batch_id)
                ),
                latest_batch_id,
            )

    def _described(self, changed_features: DataFrame) -> DataFrame:
        return changed_features


class ChurnScoring(MemberFeatures):
    """Rescores the members whose features as of ``day`` changed, with a fixed model and roster."""

    name = "streamed_scores"
    columns = f"{catalog.INPUT_COLUMNS}, score double, risk_tier string"

    def __init__(
        self,
        store: Store,
        day: date,
        model: PipelineModel | None,
        roster: DataFrame,
        settings: Settings,
    ):
        super().__init__(store, day, settings)
        self.model = model
        self.plans = roster.select("member_id", "plan_norm")

    def _described(self, changed_features: DataFrame) -> DataFrame:
        changed_features = materialize(changed_features)
        plans = self.plans.transform(
            build_key_prefilter(changed_features.select("member_id"))
        )
        members = exclude_staff(
            changed_features.join(plans, "member_id", "left").na.fill(
                {"plan_norm": OTHER}
            )
        )
        return with_score(members, self.model).withColumn(
            "risk_tier", risk_tier(F.col("score"))
        )


class LatestRisk:
    """Maintains each member's latest external score and whether it raised their risk tier.

    Each member's row holds only their two latest scores. Duplicates are detected against a table of previously seen
    scores, which each batch reads only for its own dates.
    """

    def __init__(self, store: Store):
        self.store = store
        self.risk = BatchTable(store, LATEST_RISK, upsert_by("member_id"))
        self.seen = BatchTable(store, SEEN_SCORES)

    def writers(self, scores: DataFrame) -> list[DataStreamWriter]:
        return [foreach_batch(scores, self.store, LATEST_RISK.name, self._update)]

    def _update(self, scores: DataFrame, batch_id: int) -> None:
        new_scores = record_new_visitors(
            self.seen, materialize(deduplicate_finite_scores(scores)), batch_id
        )
        existing = self.risk.read(
            through=batch_id - 1,
            narrow=build_key_prefilter(new_scores.select("member_id")),
        )
        incoming = new_scores.groupBy("member_id").agg(
            F.collect_list(F.struct("scored_on", "score")).alias("arrived")
        )
        newest_first = F.sort_array(
            F.concat("arrived", F.coalesce("last_two", F.array())), asc=False
        )
        merged = incoming.join(existing, "member_id", "left").select(
            "member_id",
            F.slice(newest_first, 1, 2).alias("last_two"),
            (F.coalesce("dates_scored", F.lit(0)) + F.size("arrived")).alias(
                "dates_scored"
            ),
        )
        score = F.get("last_two", 0)["score"]
        previous_score = F.get("last_two", 1)["score"]
        risk_cols = {
            "scored_on": F.get("last_two", 0)["scored_on"],
            "score": score,
            "risk_tier": risk_tier(score),
            "previous_tier": risk_tier(previous_score),
            "escalated": F.coalesce(
                tier_level(score) > tier_level(previous_score), F.lit(False)
            ),
        }
        self.risk.write(merged.withColumns(risk_cols), batch_id)

    def read(self) -> DataFrame:
        return self.risk.read().drop(BATCH, "last_two")
