"""Incremental scoring of purchase probabilities from the action stream."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from buycast.features.assembly import FeatureAssembler
from buycast.models.boosted_trees import PurchaseModel
from buycast.models.fitting import require_no_label_leakage
from buycast.operators.profiles import require_unique_users
from buycast.operators.skew import by_user, lookup_join
from buycast.sources.scratch import materialize
from buycast.sources.table import VersionedTable
from buycast.streaming.job import (
    BUCKET_COLUMN,
    USER_BUCKETS,
    StreamJob,
    append_batch_idempotently,
    get_affected_partitions,
    with_user_bucket,
)

USER_SLOTS = 500_000

# A stored aggregate row uses about as much task memory as this many action rows.
AGGREGATE_WEIGHT = 3


class StreamingScorer(StreamJob):
    """Updates ``prob`` for one cutoff using a saved model, however late actions arrive.

    Each batch is reduced to partial aggregates and appended to the stored ones. Affected users then
    go through the same feature assembly as in batch scoring, so their scores match a run over the
    full log. Aggregates, scores and a snapshot of the profiles, taken on the first run, are
    partitioned into ``user_buckets`` buckets, and a batch reads only the buckets of its own users.
    """

    def __init__(
        self,
        profiles: DataFrame,
        path: str,
        model_path: str,
        cutoff: date,
        user_buckets: int = USER_BUCKETS,
    ) -> None:
        spark = profiles.sparkSession
        self._model = model = PurchaseModel.load(spark, model_path)
        model.task.require_one_category()
        require_no_label_leakage(model.labels_end, cutoff)
        require_unique_users(profiles)
        super().__init__(
            spark,
            path,
            model.task,
            cutoff=cutoff,
            model=model.trees.uid,
            user_buckets=user_buckets,
        )
        self._user_buckets = user_buckets
        self._given_profiles = with_user_bucket(profiles, user_buckets)
        self._assembler = FeatureAssembler([cutoff], self.task, labelled=False)
        self._profiles = VersionedTable(spark, f"{path}/profiles", BUCKET_COLUMN)
        self._tallies = VersionedTable(spark, f"{path}/tallies", BUCKET_COLUMN)
        self._scores = VersionedTable(
            spark, f"{path}/scores", BUCKET_COLUMN, key=["user_id"]
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        self._profiles.ensure(lambda: self._given_profiles)
        schema_ddl = (
            f"user_id bigint, n_actions bigint, prob double, {BUCKET_COLUMN} int"
        )
        self._scores.create(StructType.fromDDL(schema_ddl))
        relevant_df = self._assembler.grid.relevant(stream)
        return {"scores": relevant_df.writeStream.foreachBatch(self._rescore)}

    def read(self) -> DataFrame:
        return self._scores.read().drop(BUCKET_COLUMN)

    def _rescore(self, batch_df: DataFrame, batch_id: int) -> None:
        assembler = self._assembler
        batch_aggs_df = materialize(by_user(batch_df, self._tallied, gather=False))
        append_batch_idempotently(
            self._tallies, batch_aggs_df, batch_id, compact=self._merged
        )
        buckets = get_affected_partitions(batch_aggs_df, BUCKET_COLUMN)
        changed_users_df = batch_aggs_df.select("user_id").distinct()
        candidates_df = self._candidates(self._tallies.read(buckets), changed_users_df)
        assembled_df = assembler.rows(candidates_df, self._profiles.read(buckets))
        scores_df = self._model.score(assembler.describe(assembled_df)).select(
            "user_id", "n_actions", "prob"
        )
        self._scores.upsert(with_user_bucket(scores_df, self._user_buckets))

    def _candidates(self, aggs_df: DataFrame, changed_users_df: DataFrame) -> DataFrame:
        """Return the behavioural features of the candidates in ``changed_users_df``.

        A batch may affect any number of users, so only their hash slots are broadcast. False
        positives from hash collisions are dropped after aggregating to one row per user.
        """
        slot = pmod(xxhash64("user_id"), lit(USER_SLOTS)).alias("slot")
        slots_df = changed_users_df.select(slot).distinct()
        prefiltered_df = lookup_join(
            aggs_df.select("*", slot), slots_df, ["slot"], "sku_id", "semi"
        )
        features_df = by_user(
            prefiltered_df.drop("slot"),
            self._assembler.candidates,
            row_weight=AGGREGATE_WEIGHT,
        )
        return features_df.join(changed_users_df.hint("merge"), "user_id")

    def _tallied(self, actions_df: DataFrame) -> DataFrame:
        return self._merged(self._assembler.grid.spread(actions_df))

    def _merged(self, aggs_df: DataFrame) -> DataFrame:
        return with_user_bucket(
            self._assembler.grid.per_item(aggs_df), self._user_buckets
        )
