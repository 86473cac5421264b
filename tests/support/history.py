"""Load the purchase history into pandas for brute-force checks."""

import pandas as pd

from tests.support.tables import read_rows


def load_dated_lines(data_dir, *required_columns):
    """Load order lines whose customer, order date and `required_columns` are not null.

    `age` is the number of days before the latest order date among those lines.
    """
    lines = pd.DataFrame(read_rows(data_dir))
    lines = lines.dropna(subset=["customer_id", "order_date", *required_columns])
    dates = pd.to_datetime(lines.order_date)
    return lines.assign(
        age=(dates.max() - dates).dt.days,
        month=dates.dt.year * 12 + dates.dt.month,
        sales=[amount or 0 for amount in lines.sales],
    )
