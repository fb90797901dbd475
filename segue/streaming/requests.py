"""Streaming jobs that serve recommendation requests and track their outcomes."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.evaluation.follow_ups import count_follow_up_plays
from segue.operators.events import rows_of_users, filter_valid_events
from segue.recommend.model import Model
from segue.recommend.serving import ANSWERED, respond, validate_requests
from segue.schema import REQUIRED_COLUMNS
from segue.sources.exports import write_parquet
from segue.sources.keyed_table import KeyedTable
from segue.sources.versions import ChangeId
from segue.streaming.job import StreamJob


class RequestResponder(StreamJob):
    """Deduplicates requests and serves each one once from a fixed model."""

    def __init__(self, spark: SparkSession, root: str, model: Model) -> None:
        super().__init__(spark, root)
        self.model = model
        self._responses = KeyedTable(spark, f"{root}/responses", ["request_id"])

    def prepare(self, requests: DataFrame) -> DataFrame:
        return validate_requests(self.first_arrivals(requests))

    def apply(self, batch: DataFrame, change_id: ChangeId) -> None:
        self._responses.upsert(respond(self.model, batch), change_id)

    def result(self) -> DataFrame:
        song_ids = F.array_join(F.col("song_ids").cast("array<string>"), ",").alias(
            "song_ids"
        )
        return self._responses.read().select(
            "request_id", "user_id", "outcome", "origin", song_ids
        )


class RequestOutcomes(StreamJob):
    """Serves requests made on or after ``since``, and counts plays within ``days`` after each.

    A request and its plays may arrive in either order, so both are logged. Each batch updates the
    outcomes incrementally by joining new requests to all plays, and earlier requests to new plays.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        model: Model,
        since: date,
        days: int = 7,
    ) -> None:
        super().__init__(spark, root)
        self.model = model
        self.since = since
        self.days = days
        agg_funcs = {
            "origin": F.max,
            "plays_after": F.sum,
            "listed_plays": F.sum,
            "best_rank": F.min,
        }
        agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
        self._outcomes = KeyedTable(
            spark, f"{root}/outcomes", ["request_id", "user_id"], agg_exprs
        )

    def prepare(self, requests: DataFrame, events: DataFrame) -> DataFrame:
        start_time = F.lit(self.since.isoformat()).cast("timestamp_ntz")
        deduped_requests = self.first_arrivals(
            requests.filter(F.col("requested_at") >= start_time)
        )
        events = filter_valid_events(events).filter(F.col("last_played") >= start_time)
        plays = self.first_arrivals(events).select(*REQUIRED_COLUMNS)
        return validate_requests(deduped_requests).unionByName(
            plays, allowMissingColumns=True
        )

    def apply(self, batch: DataFrame, change_id: ChangeId) -> None:
        if self._outcomes.has_applied(change_id):
            return
        responses = respond(self.model, batch.filter(F.col("outcome") == ANSWERED))
        served = responses.select(
            "request_id", "user_id", "requested_at", "origin", "song_ids"
        )
        new_served = write_parquet(
            served, f"{self.root}/served/batch={change_id.number}"
        )
        plays = batch.filter(F.col("outcome").isNull()).select(*REQUIRED_COLUMNS)
        new_plays = write_parquet(plays, f"{self.root}/plays/batch={change_id.number}")

        # The lower time bounds let each log scan skip data that is too old to match.
        all_plays = self._log_since(
            "plays", "last_played", new_served, F.col("requested_at")
        )
        updates = self._match(new_served, all_plays)
        if change_id.number > 0:
            lookback_start = F.col("last_played") - F.make_dt_interval(F.lit(self.days))
            prior_served = self._log_since(
                "served", "requested_at", new_plays, lookback_start
            )
            prior_served = prior_served.filter(F.col("batch") < change_id.number)
            prior_updates = self._match(prior_served, new_plays).filter(
                F.col("plays_after") > 0
            )
            updates = updates.unionByName(prior_updates)
        self._outcomes.upsert(updates, change_id)

    def result(self) -> DataFrame:
        return self._outcomes.read()

    def _log_since(
        self, log_name: str, time_col: str, new_rows: DataFrame, lower_bound: Column
    ) -> DataFrame:
        """Read a log for the users in ``new_rows``, from the minimum ``lower_bound`` onward."""
        min_time = F.lit(
            new_rows.agg(F.min(lower_bound).cast("string")).first()[0]
        ).cast("timestamp_ntz")
        log_rows = self.spark.read.parquet(f"{self.root}/{log_name}").filter(
            F.col(time_col) >= min_time
        )
        return rows_of_users(log_rows, new_rows)

    def _match(self, served: DataFrame, plays: DataFrame) -> DataFrame:
        requests = served.select("request_id", "user_id", "origin")
        return requests.join(
            count_follow_up_plays(served, plays, self.days), "request_id"
        )
