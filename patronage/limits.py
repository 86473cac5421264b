"""Business thresholds for customer churn and value segmentation."""

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Limits:
    """Thresholds for customer status and value segment.

    Attributes:
        churn_days: maximum days since the last order for a customer to count as active.
        high_value: minimum lifetime value for the high-value segment.
        mid_value: minimum lifetime value for the mid-value segment.
    """

    churn_days: int = 90
    high_value: Decimal | int = 3000
    mid_value: Decimal | int = 1000

    def __post_init__(self) -> None:
        if self.churn_days < 0:
            raise ValueError(f"churn_days must not be negative, got {self.churn_days}")
        if self.mid_value > self.high_value:
            raise ValueError(
                f"mid_value {self.mid_value} exceeds high_value {self.high_value}"
            )


DEFAULT_LIMITS = Limits()
