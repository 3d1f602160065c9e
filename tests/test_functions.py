"""Tests for scalar column functions against hand-computed expected values."""

from __future__ import annotations

import math
import re
from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailclock.functions import clock, draws, features, loss
from mailclock.runtime import create_local_df
from tests.awkward_tables import EDGE_CASE_CLOCKS


def evaluate_expressions(spark, *expressions, **columns) -> list[tuple]:
    return [
        tuple(row)
        for row in create_local_df(spark, **columns).select(*expressions).collect()
    ]


def test_delay_and_day_part_boundary_values(spark):
    cases = {
        ("14:00", "10:00"): (600, -240, 1200, 1),
        ("09:00", "09:00"): (540, 0, 0, 1),
        ("23:59", "00:00"): (0, -1439, 1, 0),
        ("06:00", "06:59"): (419, 59, 59, 0),
        ("06:00", "07:00"): (420, 60, 60, 1),
        ("12:00", "12:59"): (779, 59, 59, 1),
        ("12:00", "13:00"): (780, 60, 60, 2),
        ("23:00", "24:05"): (1445, 65, 65, 0),
        ("23:50", "-1:30"): (-30, -1460, -20, 0),
        ("23:50", "9:05"): (None, None, None, None),
    }
    sent = clock.parse_minute_of_day(F.col("a"))
    opened = clock.parse_minute_of_day(F.col("b"))
    delays = clock.signed_delay(sent, opened), clock.open_delay_minutes(sent, opened)
    day_part = clock.hour_to_day_part(clock.parse_hour(F.col("b")))
    a, b = zip(*cases)
    assert evaluate_expressions(spark, opened, *delays, day_part, a=a, b=b) == list(
        cases.values()
    )


def test_parse_minute_of_day_matches_reference_on_edge_cases(spark):
    def parse_reference(text):
        fields = [(text or "")[start : start + 2].strip(" ") for start in (0, 3)]
        if all(re.fullmatch(r"[+-]?[0-9]+", field) for field in fields):
            return 60 * int(fields[0]) + int(fields[1])
        return None

    # Synthetic input: every string of up to five characters from an adversarial alphabet.
    texts = [
        "".join(chars) for n in range(6) for chars in product("07-+ \t.", repeat=n)
    ]
    texts += EDGE_CASE_CLOCKS
    actual = evaluate_expressions(
        spark, clock.parse_minute_of_day(F.col("text")), text=texts
    )
    assert [minute for (minute,) in actual] == [parse_reference(text) for text in texts]


def test_wait_minutes_applies_slack_once_without_modulo(spark):
    wait = clock.wait_minutes(F.col("opened"), F.col("prediction"))
    actual = evaluate_expressions(
        spark, wait, opened=[540, 539, 600, 1439], prediction=[555, 555, 555, 0]
    )
    assert actual == [(0,), (1439,), (60,), (1454,)]


def test_send_minute_targets_start_of_day_part(spark):
    minute = clock.day_part_send_minute(F.col("block"))
    assert evaluate_expressions(spark, minute, block=[0, 1, 2]) == [
        (None,),
        (435,),
        (795,),
    ]


def test_utc_date_ignores_session_time_zone(spark):
    day = clock.utc_date(F.timestamp_micros("micros"))
    actual = evaluate_expressions(
        spark, day, micros=[-1, 0, 86_399_999_999, 86_400_000_000]
    )
    assert [d for (d,) in actual] == [
        date(1969, 12, 31),
        *[date(1970, 1, 1)] * 2,
        date(1970, 1, 2),
    ]


def test_feature_encodings(spark):
    x = F.col("x")
    numbers = [1e308, -0.0, math.nan, math.inf, -math.inf, None]
    finite = evaluate_expressions(spark, features.is_finite(x), x=numbers)
    assert [flag for (flag,) in finite] == [True, True, False, False, False, None]
    actual = evaluate_expressions(
        spark,
        features.category_indicator(x),
        features.bin_index(x, [1, 1, 2]),
        x=range(4),
    )
    assert actual == [(1, 0), (0, 0), (0, 2), (1, 3)]


def test_asymmetric_loss_penalizes_late_predictions_100x(spark):
    label = F.lit(600)
    prediction = F.col("prediction")
    expressions = loss.asymmetric_loss(label, prediction), *loss.asymmetric_grad_hess(
        label, prediction
    )
    actual = evaluate_expressions(spark, *expressions, prediction=[540, 660, 600])
    assert actual == [(3600, -120, 2), (360_000, 12_000, 200), (0, 0, 2)]


def test_random_draws_match_distributions_and_are_uncorrelated(spark):
    samples = spark.range(100_000).select(
        draws.uniform("a", "id").alias("a"),
        draws.uniform("b", "id").alias("b"),
        draws.uniform("a", "id", seed=34).alias("reseeded"),
        draws.standard_normal("a", "id").alias("normal"),
        draws.choice("c", "id", among=5).alias("choice"),
    )
    columns = np.array([column.to_numpy() for column in samples.toArrow().columns])
    assert 0 < columns[0].min() and columns[0].max() < 1
    assert columns.mean(axis=1) == pytest.approx([0.5, 0.5, 0.5, 0, 2], abs=0.02)
    assert columns[3].std() == pytest.approx(1, abs=0.01)
    assert np.corrcoef(columns) == pytest.approx(np.eye(5), abs=0.015)
