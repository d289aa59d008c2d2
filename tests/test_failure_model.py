"""Tests for the download failure prediction model."""

from random import Random

import pytest

from pictrawl.models.download_failure import FailureModel, train_and_evaluate
from pictrawl.sinks.tables import load_table
from tests.support.compare import values
from tests.support.rows import timestamp_at, download, table

MINUTES_PER_DAY = 24 * 60


@pytest.fixture(scope="module")
def history() -> list[dict]:
    """Generate a month of downloads in which one host is unreliable and most retries fail."""
    random, rows = Random(0), []
    for url_id in range(1500):
        host, failure_rate = random.choice([("steady", 0.05), ("flaky", 0.5)])
        for attempt in range(3):
            failed = random.random() < (0.9 if attempt else failure_rate)
            url = f"https://{host}.example/{url_id}"
            fetched_at = timestamp_at(url_id * MINUTES_PER_DAY / 50 + attempt)
            rows.append(
                download(len(rows), url, None if failed else b"", fetched_at=fetched_at)
            )
            if not failed:
                break
    return rows


def test_saved_model_beats_host_baseline_on_holdout_and_scores_new_requests(
    spark, history, output
):
    train_and_evaluate(table(spark, "downloads", history), output)
    metrics = load_table(spark, f"{output}/metrics").first()
    assert (
        metrics.n_held_out > 300
        and metrics.model_log_loss < 0.9 * metrics.baseline_log_loss
    )

    urls = [
        f"https://{name}"
        for name in (
            "steady.example/a",
            "new.example",
            "flaky.example/a",
            "flaky.example/b",
        )
    ]
    requests_df = spark.createDataFrame(
        [("owl", url) for url in urls], "keyword string, url string"
    )
    prior_downloads_df = table(spark, "downloads", [download(1, urls[3], None)])
    scored_df = FailureModel.load(spark, f"{output}/model").score(
        requests_df, prior_downloads_df
    )
    assert [
        url for _, url in sorted(values(scored_df, "failure_probability", "url"))
    ] == urls


def test_no_label_leakage_from_own_or_simultaneous_outcomes(spark, history, output):
    def get_predictions(body):
        latest_downloads = [
            download(
                -n,
                "https://steady.example/last",
                body,
                fetched_at=timestamp_at(31 * MINUTES_PER_DAY),
            )
            for n in (1, 2)
        ]
        predictions_df = train_and_evaluate(
            table(spark, "downloads", history + latest_downloads), output
        )
        return values(predictions_df.filter("download_id < 0"), "failure_probability")

    assert get_predictions(b"") == pytest.approx(get_predictions(None))
