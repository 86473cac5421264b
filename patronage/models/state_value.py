"""Estimate customer value by months of inactivity, using a Markov chain of monthly transitions."""

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    get,
    lead,
    least,
    lit,
    sequence,
    when,
)

from patronage.functions.exact import total
from patronage.functions.months import month_index
from patronage.functions.nulls import all_not_null
from patronage.operators.activity import filter_valid_purchases
from patronage.schema import money_type
from patronage.sources.scratch import materialize


def lifecycle_state_value(
    lines: DataFrame, max_idle_months: int = 12, discount: float = 0.99
) -> DataFrame:
    """Return transition statistics and expected future value for each number of idle months.

    Args:
        lines: the order lines.
        max_idle_months: the final state, which covers this many idle months or more.
        discount: the monthly discount factor for future revenue.
    """
    if not 0 <= discount < 1:
        raise ValueError(f"discount must be at least 0 and below 1, got {discount}")
    states = materialize(
        _count_transitions(_count_purchase_gaps(lines), max_idle_months)
    )
    values = _solve_state_values(states.collect(), max_idle_months, discount)
    return states.withColumn("expected_value", get(lit(values), "idle_months"))


def _count_purchase_gaps(lines: DataFrame) -> DataFrame:
    """Count gaps by length, from each purchase month to the next or to the end of the data."""
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    gap_counts = (
        filter_valid_purchases(lines)
        .groupBy("customer_id", month_index("order_date").alias("month"))
        .agg(F.sum("sales").alias("sales"))
        .select(
            "month",
            (lead("month").over(customer_window) - col("month")).alias("gap"),
            lead("sales").over(customer_window).alias("next_sales"),
        )
        .groupBy("gap", when(~all_not_null("gap"), col("month")).alias("final_month"))
        .agg(count("*").alias("stretches"), F.sum("next_sales").alias("revenue"))
    )
    # This unpartitioned window covers at most two rows per calendar month.
    censored_gap = F.max("final_month").over(Window.partitionBy()) - col("final_month")
    return gap_counts.select(
        coalesce("gap", censored_gap).alias("months"),
        all_not_null("gap").alias("ends_in_purchase"),
        "stretches",
        "revenue",
    )


def _count_transitions(gap_counts: DataFrame, max_idle_months: int) -> DataFrame:
    """Aggregate transitions by state. An n-month gap adds one from each of states 0 to n - 1."""
    state = col("idle_months")
    months = col("months")
    visits = when(state == max_idle_months, months - max_idle_months).otherwise(1)
    is_purchase = col("ends_in_purchase") & (
        least(months - 1, lit(max_idle_months)) == state
    )
    step_count = F.sum(visits * col("stretches"))
    revenue = total(when(is_purchase, col("revenue")), money_type(38)).cast("double")
    return (
        gap_counts.withColumn(
            "idle_months", explode(sequence(lit(0), lit(max_idle_months)))
        )
        .filter(state < months)
        .groupBy(state)
        .agg(
            step_count.alias("step_count"),
            (
                F.sum(when(is_purchase, col("stretches")).otherwise(0)) / step_count
            ).alias("buy_probability"),
            (revenue / step_count).alias("next_month_revenue"),
        )
    )


def _solve_state_values(
    states: list[Row], max_idle_months: int, discount: float
) -> list[float]:
    """Solve the Bellman equation V = revenue + discount * transitions @ V."""
    num_states = max_idle_months + 1
    transitions = np.zeros((num_states, num_states))
    revenue = np.zeros(num_states)
    for row in states:
        transitions[row.idle_months, 0] += row.buy_probability
        transitions[row.idle_months, min(row.idle_months + 1, max_idle_months)] += (
            1 - row.buy_probability
        )
        revenue[row.idle_months] = row.next_month_revenue
    return np.linalg.solve(
        np.eye(num_states) - discount * transitions, revenue
    ).tolist()
