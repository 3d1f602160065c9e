"""Tests for column discovery, reshaping and the fast-responder label, using hand-computed cases."""

from __future__ import annotations

import pytest

from mailclock.operators.columns import (
    paired_slots,
    prefix_columns,
    select_matching,
    slot_of,
)
from mailclock.operators.emails import get_valid_emails
from mailclock.operators.labels import ResponderRule, label_customers, label_history
from mailclock.operators.reshape import unpivot_pairs
from mailclock.plans.inputs import read_history
from mailclock.runtime import create_local_df
from tests.helpers import assert_tables_equal, to_sorted_rows


def test_slots_pair_by_full_numeric_suffix_with_any_start_index():
    names = ["TO10", "TS1", "X1", "TS0", "TO1", "TS10", "TO0", "ts2"]
    expected = [(0, "TS0", "TO0"), (1, "TS1", "TO1"), (10, "TS10", "TO10")]
    assert paired_slots(names, "TS", "TO") == expected
    assert slot_of("email_ts12") == 12


@pytest.mark.parametrize(
    "names", [["ts1", "to1", "ts2"], ["ts1", "ts01", "to1"], ["x1"]]
)
def test_unpaired_columns_raise(names):
    with pytest.raises(ValueError):
        paired_slots(names)


def test_select_and_prefix_columns_by_name(spark):
    df = create_local_df(spark, x1=[1], ts1=["a"], TS2=["b"])
    assert select_matching(df, "^ts").columns == ["ts1"]
    assert select_matching(df, "^ts", invert=True).columns == ["x1", "TS2"]
    assert prefix_columns(df, "client_", ["x1"]).columns == ["client_x1", "ts1", "TS2"]


def test_unpivot_keeps_slot_numbers_and_drops_incomplete_pairs(spark):
    wide_df = spark.createDataFrame(
        [(1, "a", "b", "c", None, "e", "f")],
        "id INT, S0 STRING, O0 STRING, S1 STRING, O1 STRING, S10 STRING, O10 STRING",
    )
    assert to_sorted_rows(unpivot_pairs(wide_df, ["id"], "S", "O")) == [
        (1, 0, "a", "b"),
        (1, 10, "e", "f"),
    ]


def test_fast_responder_label_boundary_conditions(spark):
    cases = {
        "exactly half of exactly four": ([(10, 1), (20, 2), (300, 1), (400, 2)], 1),
        "only three e-mails": ([(10, 1), (20, 2), (30, 2)], 0),
        "fast in one block only": ([(10, 1), (20, 1), (30, 1), (400, 2)], 0),
        "night counts as a block": ([(10, 0), (20, 1), (300, 1), (400, 2)], 1),
        "sixty minutes is not fast": ([(59, 1), (60, 2), (300, 1), (400, 2)], 0),
        "two of five": ([(10, 1), (20, 2), (300, 1), (400, 2), (500, 2)], 0),
        "never fast": ([(100, 1), (200, 2), (300, 1), (400, 2)], 0),
    }
    rows = [(name, *email) for name, (emails, _) in cases.items() for email in emails]
    emails = spark.createDataFrame(
        rows, "customer_id STRING, delay INT, open_block INT"
    )
    actual = dict(
        label_customers(emails).select("customer_id", "fast_responder").collect()
    )
    assert actual == {name: label for name, (_, label) in cases.items()}


def test_row_wise_labels_match_grouped_labels_with_custom_rule(spark, awkward_dir):
    rule = ResponderRule(within=15, min_rate=0.2, min_emails=2, min_blocks=3)
    history = read_history(spark, awkward_dir)
    row_wise_df = label_history(history, rule)
    emails = get_valid_emails(history)
    grouped_df = emails.join(label_customers(emails, rule), "customer_id").select(
        row_wise_df.columns
    )
    assert row_wise_df.filter("fast_responder = 1").count() > 0
    assert_tables_equal(row_wise_df, grouped_df)
