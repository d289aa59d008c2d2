"""Predict image download failures, so that retries can prioritize the requests most likely to succeed.

The failure odds are the host's baseline odds times a factor for whether the URL has previously failed or succeeded
for the keyword. Both come from smoothed counts, so training takes two aggregations and the model is two tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pictrawl.functions.responses import is_successful
from pictrawl.functions.urls import host
from pictrawl.operators.joins import lookup_join
from pictrawl.schemas import URL_KEY
from pictrawl.sinks.tables import load_table, save_table
from pictrawl.workspace import materialize

HELD_OUT_DAYS = 7
# Prior strength: every estimate is smoothed with this many pseudo-observations.
PRIOR_REQUESTS = 10


def _select_outcomes(downloads: DataFrame) -> DataFrame:
    return downloads.select(
        "download_id", *URL_KEY, "fetched_at", (~is_successful()).alias("failed")
    )


def _with_features(
    requests: DataFrame, outcomes: DataFrame, knows: Callable[[Column], Column]
) -> DataFrame:
    """Add ``host`` and ``history``. ``knows`` checks, given an outcome's timestamp, if it was available to the request."""
    failed = F.col("failed")
    fetched_at = F.col("fetched_at")
    first_outcomes = outcomes.groupBy(*URL_KEY).agg(
        F.min(F.when(failed, fetched_at)).alias("first_failure"),
        F.min(F.when(~failed, fetched_at)).alias("first_success"),
    )
    history = F.concat_ws(
        "+",
        *(
            F.when(knows(F.col(f"first_{outcome}")), outcome)
            for outcome in ("failure", "success")
        ),
    )
    return lookup_join(requests, first_outcomes, URL_KEY, "left").select(
        *requests.columns, host(F.col("url")).alias("host"), history.alias("history")
    )


def build_examples(downloads: DataFrame) -> DataFrame:
    """Return each download with its ``failed`` label, its ``host`` and its URL's strictly earlier ``history``."""
    outcomes = materialize(_select_outcomes(downloads))
    features = _with_features(
        outcomes,
        outcomes,
        knows=lambda outcome_time: outcome_time < F.col("fetched_at"),
    )
    return features.select(
        "download_id", "fetched_at", "failed", "host", "history"
    ).distinct()


@dataclass(frozen=True)
class FailureModel:
    """A fitted model: ``hosts`` holds each host's ``host_rate`` and ``effects`` each history's ``odds_factor``."""

    overall_rate: float
    hosts: DataFrame
    effects: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> FailureModel:
        """Fit the model on the output of ``build_examples``."""
        sum_exprs = (F.sum("n").alias("n"), F.sum("failures").alias("failures"))
        group_counts = materialize(
            examples.groupBy("host", "history").agg(
                F.count("*").alias("n"), F.count_if("failed").alias("failures")
            )
        )
        total_requests, total_failures = group_counts.agg(*sum_exprs).fillna(0).first()
        overall_rate = (total_failures + 1) / (total_requests + 2)

        n = F.col("n")
        failures = F.col("failures")
        expected = F.col("expected")
        host_rate = (failures + PRIOR_REQUESTS * overall_rate) / (n + PRIOR_REQUESTS)
        hosts = (
            group_counts.groupBy("host")
            .agg(*sum_exprs)
            .select("host", host_rate.alias("host_rate"))
        )

        def smoothed_odds(count: Column) -> Column:
            return (count + PRIOR_REQUESTS) / (n - count + PRIOR_REQUESTS)

        effects = (
            group_counts.join(hosts, "host")
            .groupBy("history")
            .agg(F.sum(n * F.col("host_rate")).alias("expected"), *sum_exprs)
            .select(
                "history",
                (smoothed_odds(failures) / smoothed_odds(expected)).alias(
                    "odds_factor"
                ),
            )
        )
        return cls(overall_rate, hosts, effects)

    def save(self, path: str) -> None:
        """Write all parameters as one table, so that an interrupted save cannot mix two model versions."""
        overall = self.hosts.sparkSession.range(1).select(
            F.lit("overall"), F.lit(""), F.lit(self.overall_rate)
        )
        hosts = self.hosts.select(F.lit("host"), "host", "host_rate")
        effects = self.effects.select(F.lit("history"), "history", "odds_factor")
        save_table(
            overall.union(hosts).union(effects).toDF("feature", "level", "weight"), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FailureModel:
        """Load the model most recently saved to ``path``."""
        parameters = load_table(spark, path)
        overall, hosts, effects = (
            parameters.filter(F.col("feature") == feature).select("level", "weight")
            for feature in ("overall", "host", "history")
        )
        return cls(
            overall.first().weight,
            hosts.toDF("host", "host_rate"),
            effects.toDF("history", "odds_factor"),
        )

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``host_rate`` and ``failure_probability`` to rows that have ``host`` and ``history``."""
        odds = F.col("odds_factor") * F.col("host_rate") / (1 - F.col("host_rate"))
        return (
            lookup_join(features, self.hosts, ["host"], "left")
            .join(
                F.broadcast(self.effects), "history", "left"
            )  # at most four rows, one per history value
            .fillna({"host_rate": self.overall_rate, "odds_factor": 1.0})
            .select(
                *features.columns,
                "host_rate",
                (odds / (1 + odds)).alias("failure_probability"),
            )
        )

    def score(self, requests: DataFrame, downloads: DataFrame) -> DataFrame:
        """Add ``failure_probability`` to new requests (``keyword``, ``url``), based on past downloads."""
        features = _with_features(
            requests, _select_outcomes(downloads), knows=F.isnotnull
        )
        return self.predict(features).select(*requests.columns, "failure_probability")


def _log_loss(probability_col: str) -> Column:
    return F.avg(
        -F.ln(
            F.when(F.col("failed"), F.col(probability_col)).otherwise(
                1 - F.col(probability_col)
            )
        )
    )


def train_and_evaluate(
    downloads: DataFrame, output_path: str, held_out_days: int = HELD_OUT_DAYS
) -> DataFrame:
    """Train on all but the last ``held_out_days``, save to ``{output_path}/model`` and return holdout predictions.

    Writes the log loss of the model and of a host-rate baseline to ``{output_path}/metrics``.
    """
    examples = materialize(build_examples(downloads))
    cutoff = examples.selectExpr(
        f"string(max(fetched_at) - INTERVAL {held_out_days:d} DAYS)"
    ).first()[0]
    is_training = F.col("fetched_at") <= F.lit(cutoff).cast("timestamp_ntz")
    FailureModel.fit(examples.filter(is_training)).save(f"{output_path}/model")
    predictions = FailureModel.load(
        downloads.sparkSession, f"{output_path}/model"
    ).predict(examples.filter(~is_training))
    metrics = predictions.agg(
        F.count("*").alias("n_held_out"),
        _log_loss("failure_probability").alias("model_log_loss"),
        _log_loss("host_rate").alias("baseline_log_loss"),
    )
    save_table(metrics, f"{output_path}/metrics")
    return predictions.select("download_id", "failed", "failure_probability")
