"""Test approximate aggregates against exact results, and models on held-out or synthetic data."""

import json
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtimeline.functions.clock import WEEK
from logtimeline.models.client_segments import (
    FEATURES,
    build_client_features,
    segment_clients,
)
from logtimeline.models.error_risk import score_requests, train_error_model
from logtimeline.models.forecast import train_seasonal_model
from logtimeline.models.templates import WILDCARD, assign_templates
from logtimeline.models.unusual_windows import train_baseline_model, score_hours
from logtimeline.operators.traffic import parsed_requests
from logtimeline.queries import learning, traffic
from logtimeline.reports.estimates import (
    daily_client_sketches,
    estimate_distinct_clients,
)
from tests.builders import NOON, at, make_df, make_messages, request
from tests.comparison import rows, fetch_sql_rows


def test_approx_distinct_clients_is_within_tolerance(spark, archive):
    query = """
        SELECT d.site, d.log_day, count(*) FILTER (r.log_day = d.log_day),
            count(DISTINCT client_ip) FILTER (r.log_day = d.log_day), count(DISTINCT client_ip)
        FROM (SELECT DISTINCT site, log_day FROM parsed_requests) d
        JOIN parsed_requests r ON r.site = d.site AND r.log_day BETWEEN d.log_day - 6 AND d.log_day
        GROUP BY ALL"""
    estimates = rows(traffic.approx_distinct_clients(spark, archive))
    for estimate, exact in zip(estimates, fetch_sql_rows(archive, query), strict=True):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], abs=2, rel=0.05)


def test_sketches_are_compact_and_accurate_at_high_cardinality(spark):
    requests_df = spark.range(400_000).selectExpr(
        "'' site",
        "timestamp_seconds(id div 200000 * 86400) moment",
        "string(id % 300000) client_ip",
    )
    sketches_df = daily_client_sketches(requests_df)
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 17_000
    estimates = rows(
        estimate_distinct_clients(sketches_df), "log_day", "clients_1d", "clients_7d"
    )
    assert estimates[1][1:] == pytest.approx((200_000, 300_000), rel=0.03)


def test_approx_size_quantiles_have_bounded_rank_error(spark, sample_archive):
    query = """
        SELECT site, http_method, list(bytes_sent ORDER BY bytes_sent) FROM parsed_requests
        WHERE bytes_sent IS NOT NULL GROUP BY ALL"""
    estimates = rows(traffic.approx_size_quantiles(spark, sample_archive))
    for estimate, (*group_key, sizes) in zip(
        estimates, fetch_sql_rows(sample_archive, query), strict=True
    ):
        assert estimate[:4] == (*group_key, len(sizes), sizes[-1])
        for quantile, size in zip((0.5, 0.95, 0.99), estimate[4:]):
            ranks = np.flatnonzero(np.array(sizes) == size) + 1
            assert np.abs(ranks - quantile * len(sizes)).min() <= 0.002 * len(sizes) + 1


def test_forecast_beats_mean_baseline_on_held_out_week(spark, data_dir):
    archive = str(data_dir / "sf0.1")
    query = """
        SELECT topic, count(*) / 672 FROM topic_messages
        WHERE stamp_us >= epoch_us(DATE '2024-10-01')
            AND greatest(stamp_us, epoch_us(arrived_at)) < epoch_us(DATE '2024-10-29')
        GROUP BY ALL"""
    hourly_pdf = learning.forecast_hourly_traffic(spark, archive).toArrow().to_pandas()
    hourly_pdf["flat"] = hourly_pdf.topic.map(dict(fetch_sql_rows(archive, query)))

    def compute_relative_mae(pdf):
        return (pdf.actual - pdf.forecast).abs().sum() / (
            pdf.actual - pdf.flat
        ).abs().sum()

    assert (hourly_pdf.groupby("topic").size() == 168).all() and (
        hourly_pdf.forecast >= 0
    ).all()
    assert compute_relative_mae(hourly_pdf) < 1
    assert (
        compute_relative_mae(hourly_pdf.groupby("hour_start").sum(numeric_only=True))
        <= 0.7
    )


def test_forecast_ignores_late_and_out_of_window_data(spark):
    training = [request(-3600), request(-7200)]
    excluded = [
        request(0),
        (*request(-9000), NOON),
        request(-(4 * WEEK).total_seconds() - 1),
    ]
    model = rows(train_seasonal_model(make_messages(spark, training + excluded), NOON))
    assert model == rows(train_seasonal_model(make_messages(spark, training), NOON))
    assert sum(expected for *_, expected in model) == pytest.approx(len(training) / 4)


def test_error_model_meets_auc_threshold_on_held_out_data(spark, data_dir):
    scored_pdf = (
        learning.predict_server_errors(spark, str(data_dir / "sf0.1"))
        .toArrow()
        .to_pandas()
    )
    num_positive = scored_pdf.is_error.sum()
    num_negative = (~scored_pdf.is_error).sum()
    u_statistic = (
        scored_pdf.risk.rank()[scored_pdf.is_error].sum()
        - num_positive * (num_positive + 1) / 2
    )
    assert scored_pdf.risk.between(0, 1).all()
    assert u_statistic / (num_positive * num_negative) >= 0.68


def test_error_model_scores_unseen_pages_without_label_leakage(spark, tmp_path):
    model_path = str(tmp_path / "model")
    train_error_model(
        parsed_requests(make_messages(spark, [request(0)] * 5)), model_path
    )
    unseen_df = parsed_requests(
        make_messages(spark, [request(1, "new", 200), request(1, "new", 500)])
    )
    (first,), (second,) = rows(score_requests(unseen_df, model_path), "risk")
    assert 0 < first == second < 1


def test_client_segments_have_low_within_cluster_variance(spark, sample_archive):
    clients_pdf = learning.cluster_clients(spark, sample_archive).toArrow().to_pandas()
    query = """
        SELECT client_ip, count(*), avg((http_method NOT IN ('GET', 'HEAD'))::INT),
            avg((status_code // 100 = 4)::INT), count(user_name) / count(*),
            count(DISTINCT page) / count(*)
        FROM parsed_requests GROUP BY ALL HAVING count(*) >= 10"""
    expected = [row[1:] for row in fetch_sql_rows(sample_archive, query)]
    assert np.allclose(
        clients_pdf.sort_values("client_ip")[["requests", *FEATURES]], expected
    )

    points = clients_pdf[list(FEATURES)]
    centroids = points.groupby(clients_pdf.cluster_no).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (sq_distances.argmin(axis=1) == clients_pdf.cluster_no).mean() >= 0.95
    assigned_sq_distances = sq_distances[
        np.arange(len(clients_pdf)), clients_pdf.cluster_no
    ]
    assert (
        assigned_sq_distances.sum()
        <= 0.45 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("statuses", [[200], [200, 200, 401, 401, 401]])
def test_segment_count_is_limited_to_distinct_client_profiles(spark, statuses):
    messages = [
        request(0, status=code, address=f"192.0.2.{n}")
        for n, code in enumerate(statuses)
    ]
    segments_df = segment_clients(
        build_client_features(parsed_requests(make_messages(spark, messages * 10)))
    )
    profiles = set(rows(segments_df, "cluster_no", "refused_share"))
    assert len(profiles) == len(dict(profiles)) == len(set(statuses))


def test_recovers_templates_from_synthetic_logs(spark):
    # The messages and names are synthetic test data.
    templates = [
        "{n} user {name} signed in from 10.0.0.{n}",
        "{n} user {name} signed out from 10.0.0.{n}",
        "queue {name}: dropped {n} jobs of {name}",
        'GET "{name} {n}" took={n}ms',
        "shutting down",
    ]
    rng = Random(6)
    names = ["ash", "elm", "fir", "oak", "yew"]
    ground_truth = [rng.choice(templates) for _ in range(200)]
    input_rows = [
        (1, line_no, template.format(n=rng.randrange(999), name=rng.choice(names)))
        for line_no, template in enumerate(ground_truth)
    ]
    lines_df = make_df(spark, "file_id int, line_no int, line_text string", input_rows)
    mined = [
        template
        for _, template in rows(assign_templates(lines_df), "line_no", "template")
    ]
    assert (
        dict(zip(ground_truth, mined))[templates[2]]
        == "queue <*>: dropped <*> jobs of <*>"
    )
    assert len(set(zip(ground_truth, mined))) == len(set(mined)) == len(templates)


def test_templates_and_parameters_reconstruct_every_line(spark, archive):
    query = r"""
        SELECT file_id, line_no, regexp_replace(stripped, '[\t-\r\x85\pZ]+', ' ', 'g')
        FROM file_lines"""
    mined = rows(learning.mine_log_templates(spark, archive))
    line_counts = {}
    for row, (*expected_key, text) in zip(
        mined, fetch_sql_rows(archive, query), strict=True
    ):
        *key, template_id, template, line_count, parameters = row
        parts = zip(
            template.split(WILDCARD), [*json.loads(parameters), ""], strict=True
        )
        assert (key, "".join(literal + value for literal, value in parts)) == (
            expected_key,
            text,
        )
        line_counts[template_id] = line_count
    assert sum(line_counts.values()) == len(mined) > 5 * len(line_counts)


def test_flags_only_injected_anomalies(spark):
    rng = np.random.default_rng(8)
    hourly_rows = []
    for hour in range(28 * 24):
        num_requests = int(rng.poisson(400 if 8 <= hour % 24 < 20 else 40))
        rates = (0.03, 0.95, 0.02, 0.05, 0.1)
        counts = [int(rng.binomial(num_requests, rate)) for rate in rates]
        hourly_rows.append(
            ["oak", at(0) + timedelta(hours=hour), num_requests, *counts]
        )
    hourly_rows[10][3] = 200
    hourly_rows[250][4:6] = [0, 0]
    hourly_rows[250][7] = 0
    hourly_rows[490][2:] = [0] * 6
    metric_cols = "requests server_errors responses failures refusals warnings".split()
    ddl = "site string, window_start timestamp, " + ", ".join(
        f"{name} bigint" for name in metric_cols
    )
    hourly_df = make_df(spark, ddl, hourly_rows)
    anomalies_df = score_hours(hourly_df, train_baseline_model(hourly_df)).where(
        "is_unusual"
    )
    assert rows(anomalies_df, "window_start", "main_reason") == [
        (hourly_rows[10][1], "server_errors_high"),
        (hourly_rows[250][1], "answer_ratio_low"),
        (hourly_rows[490][1], "volume_low"),
    ]


def test_scores_every_hour_in_archive(spark, archive):
    scored_df = learning.score_unusual_windows(spark, archive)
    totals_df = scored_df.agg(
        F.sum("requests"), F.sum("responses"), F.count_if(F.isnull("score"))
    )
    query = "SELECT count(status_code), count(log_level), 0 FROM parsed_traffic"
    assert rows(totals_df) == fetch_sql_rows(archive, query)
