"""Customer lifecycle, retention and lifetime-value analytics on PySpark."""

from patronage.limits import Limits

__all__ = ["Limits"]
