"""Label fast responders: customers who open emails immediately, at different times of day.

These customers carry no signal about the best send time, so the models must be able to identify
them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailclock.functions.clock import BLOCKS, hour_to_day_part, open_delay_minutes
from mailclock.operators.columns import pin_column
from mailclock.operators.emails import FAST_RESPONSE_MINUTES, nest_emails_by_customer
from mailclock.operators.summaries import total

BLOCK_COLUMNS = tuple(f"block_{block}" for block in BLOCKS)


@dataclass(frozen=True)
class ResponderRule:
    """Thresholds for labeling a customer as a fast responder.

    A fast responder has at least ``min_emails`` emails and opens at least ``min_rate`` of them in
    under ``within`` minutes. The fast opens must span at least ``min_blocks`` time-of-day blocks,
    including the night block.
    """

    within: int = FAST_RESPONSE_MINUTES
    min_rate: float = 0.5
    min_emails: int = 4
    min_blocks: int = 2

    def mostly_fast(self, n_emails: Column, n_fast: Column) -> Column:
        """Return whether the email count and fast-open rate both meet their thresholds."""
        return (n_emails >= self.min_emails) & (
            F.try_divide(n_fast, n_emails) >= self.min_rate
        )

    def label(self, n_emails: Column, n_fast: Column, n_fast_blocks: Column) -> Column:
        """Return 1 for a fast responder and 0 otherwise."""
        return (
            self.mostly_fast(n_emails, n_fast) & (n_fast_blocks >= self.min_blocks)
        ).cast("int")


DEFAULT_RULE = ResponderRule()


def _count_true(conditions: Sequence[Column]) -> Column:
    return sum(
        (F.when(condition, 1).otherwise(0) for condition in conditions), F.lit(0)
    )


def count_fast_opens(
    emails: DataFrame,
    rule: ResponderRule = DEFAULT_RULE,
    carry: Sequence[str] = (),
    also: Sequence[Column] = (),
    weight: Column | int = 1,
) -> DataFrame:
    """Count each customer's emails (``n_emails``) and fast opens (``block_0`` to ``block_2``).

    Rows are weighted by ``weight``. ``carry`` lists customer attributes to pass through, and
    ``also`` supplies extra aggregates. All counts are partially aggregated before the shuffle, so
    high-volume customers do not cause skew.
    """
    fast_block = F.when(F.col("delay") < rule.within, F.col("open_block"))
    return emails.groupBy("customer_id", *carry).agg(
        total(F.lit(weight)).alias("n_emails"),
        *(
            total(F.when(fast_block == b, weight)).alias(c)
            for b, c in zip(BLOCKS, BLOCK_COLUMNS)
        ),
        *also,
    )


def add_responder_label(
    counts: DataFrame, rule: ResponderRule = DEFAULT_RULE
) -> DataFrame:
    """Add the label and its supporting metrics to the output of :func:`count_fast_opens`."""
    n_emails = F.col("n_emails")
    n_fast = F.expr(" + ".join(BLOCK_COLUMNS))
    n_fast_blocks = _count_true([F.col(name) > 0 for name in BLOCK_COLUMNS])
    return counts.withColumns(
        {
            "n_fast": n_fast,
            "fast_rate": F.try_divide(n_fast, n_emails),
            "n_fast_blocks": n_fast_blocks,
            "fast_responder": rule.label(n_emails, n_fast, n_fast_blocks),
        }
    )


def label_customers(
    emails: DataFrame,
    rule: ResponderRule = DEFAULT_RULE,
    carry: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute each customer's label and supporting counts in a single aggregation."""
    return add_responder_label(count_fast_opens(emails, rule, carry, also), rule)


def _delay(email: Column) -> Column:
    return open_delay_minutes(email["sent_minute"], email["open_minute"])


def _fast_blocks(emails_col: str, rule: ResponderRule) -> Column:
    """Return the time-of-day block of each fast open in an array of emails."""
    fast_opens = F.filter(emails_col, lambda email: _delay(email) < rule.within)
    return F.transform(fast_opens, lambda email: hour_to_day_part(email["open_hour"]))


def label_history_customers(
    history: DataFrame, rule: ResponderRule = DEFAULT_RULE
) -> DataFrame:
    """Compute :func:`label_customers` for a wide history's valid emails without a shuffle."""
    valid_df = nest_emails_by_customer(history).select(
        "customer_id", F.array_compact("emails").alias("emails")
    )
    non_empty_df = pin_column(valid_df, "emails").filter("size(emails) > 0")
    counts = non_empty_df.withColumn(
        "fast_blocks", _fast_blocks("emails", rule)
    ).selectExpr(
        "customer_id",
        "bigint(size(emails)) AS n_emails",
        *(
            f"bigint(size(filter(fast_blocks, b -> b = {b}))) AS block_{b}"
            for b in BLOCKS
        ),
    )
    return add_responder_label(counts, rule)


def label_history(
    history: DataFrame,
    rule: ResponderRule = DEFAULT_RULE,
    keep_negative: Column | bool = False,
    list_dropped: bool = False,
) -> DataFrame:
    """Explode a wide history to one row per valid email, with timing and ``fast_responder``.

    The label is computed on the wide row before exploding. For customers matching
    ``keep_negative``, emails with negative open hours are retained and count toward the label.
    With ``list_dropped``, other customers' negative-hour emails are also returned, but they have a
    null label and are excluded from the label calculation.
    """

    def is_retained(email: Column) -> Column:
        return email.isNotNull() & ((email["open_hour"] >= 0) | keep_negative)

    customers = nest_emails_by_customer(history, list_dropped or keep_negative)
    email = F.col("email")
    id_cols = customers.drop("slots", "emails").columns
    label = rule.label(
        *map(F.size, ("kept", "fast_blocks", F.array_distinct("fast_blocks")))
    )
    return (
        customers.withColumn("kept", F.filter("emails", is_retained))
        .withColumn("fast_blocks", _fast_blocks("kept", rule))
        .withColumn("fast_responder", label)
        .transform(pin_column, "fast_responder")
        .selectExpr(
            *id_cols,
            "fast_responder",
            "slots",
            "posexplode_outer(emails) AS (place, email)",
        )
        .filter(email.isNotNull())
        .select(
            *id_cols,
            F.expr("slots[place] AS slot"),
            "email.*",
            _delay(email).alias("delay"),
            (email["open_minute"] >= email["sent_minute"]).alias("same_day"),
            hour_to_day_part(email["open_hour"]).alias("open_block"),
            F.when(is_retained(email), F.col("fast_responder")).alias("fast_responder"),
        )
    )


def build_fast_block_matrix(
    labels: DataFrame, rule: ResponderRule = DEFAULT_RULE
) -> DataFrame:
    """Build a customer-by-block matrix of fast-open counts, with nulls in place of zeros.

    Only customers that satisfy ``rule.mostly_fast`` are included.
    """
    return labels.filter(rule.mostly_fast(F.col("n_emails"), F.col("n_fast"))).select(
        "customer_id",
        *(F.nullifzero(name).alias(name) for name in BLOCK_COLUMNS),
        F.col("n_fast_blocks").alias("n_blocks"),
    )


def compute_label_funnel(
    labels: DataFrame, rule: ResponderRule = DEFAULT_RULE
) -> DataFrame:
    """Count the customers, emails and fast opens remaining after each labeling condition."""
    n_emails = F.col("n_emails")
    n_fast = F.col("n_fast")
    conditions = [
        n_emails > 0,
        n_fast > 0,
        rule.mostly_fast(n_emails, n_fast),
        F.col("fast_responder") == 1,
    ]
    stages = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.count_if(condition).alias("n_customers"),
            total(F.when(condition, n_emails)).alias("n_emails"),
            total(F.when(condition, n_fast)).alias("n_fast"),
        )
        for stage, condition in enumerate(conditions, 1)
    ]
    return labels.agg(F.array(stages).alias("stages")).select(F.inline("stages"))


def sweep_label_thresholds(
    emails: DataFrame,
    limits: Sequence[int] = range(15, 121, 15),
    rule: ResponderRule = DEFAULT_RULE,
) -> DataFrame:
    """Compare the labels at each delay limit with those at ``rule.within`` in a single pass."""
    all_limits = sorted({*limits, rule.within})
    # A block has a fast open if and only if its minimum delay is below the limit.
    customers = emails.groupBy("customer_id").agg(
        F.count("*").alias("n_emails"),
        *(F.expr(f"count_if(delay < {limit}) AS fast_{limit}") for limit in all_limits),
        *(
            F.expr(f"min(delay) FILTER (WHERE open_block = {b}) AS quickest_{b}")
            for b in BLOCKS
        ),
    )

    def label_at_limit(limit: int) -> Column:
        n_blocks = _count_true(
            [F.expr(f"quickest_{block} < {limit}") for block in BLOCKS]
        )
        return rule.label(F.col("n_emails"), F.col(f"fast_{limit}"), n_blocks)

    labeled_df = customers.withColumns(
        {f"label_{limit}": label_at_limit(limit) for limit in all_limits}
    )
    summaries = [
        F.struct(
            F.lit(limit).alias("limit_minutes"),
            total(f"fast_{limit}").alias("n_fast_emails"),
            total(f"label_{limit}").alias("n_responders"),
            F.expr(f"count_if(label_{limit} != label_{rule.within})").alias(
                "n_changed"
            ),
        )
        for limit in limits
    ]
    return labeled_df.agg(F.array(summaries).alias("rows")).select(F.inline("rows"))
