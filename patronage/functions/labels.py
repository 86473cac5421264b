"""Column expressions for customer status and value segment."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, date_add, datediff, lit, when

from patronage.limits import Limits

# Possible values of customer_status and value_segment.
ACTIVE = "Active"
CHURNED = "Churned"
HIGH_VALUE = "High Value"
MID_VALUE = "Mid Value"
LOW_VALUE = "Low Value"


def is_active(
    last_order_date: Column | str, as_of_date: Column | str, churn_days: Column | int
) -> Column:
    """Check whether the last order is at most `churn_days` old; false if its date is null."""
    return coalesce(datediff(as_of_date, last_order_date) <= churn_days, lit(False))


def customer_status(
    last_order_date: Column | str, as_of_date: Column | str, limits: Limits
) -> Column:
    """Classify the customer as 'Active' or 'Churned' on `as_of_date`."""
    return when(
        is_active(last_order_date, as_of_date, limits.churn_days), ACTIVE
    ).otherwise(CHURNED)


def churn_date(last_order_date: Column | str, limits: Limits) -> Column:
    """Return the first date on which a customer with no further orders counts as churned."""
    return date_add(last_order_date, limits.churn_days + 1)


def value_segment(revenue: Column, limits: Limits) -> Column:
    """Map a lifetime value to its segment, treating null as low value."""
    return (
        when(revenue >= lit(limits.high_value), HIGH_VALUE)
        .when(revenue >= lit(limits.mid_value), MID_VALUE)
        .otherwise(LOW_VALUE)
    )
