"""The four entities of an order line: order, customer, product and item.

Strings are compared exactly, so an id whose attributes vary between lines has one row per variant.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame


@dataclass(frozen=True)
class Entity:
    """A table projected from the order lines.

    Attributes:
        name: the name used in reports.
        grain: the key columns expected to identify a row.
        attributes: the non-key columns.
        distinct: whether to drop duplicate rows.
    """

    name: str
    grain: tuple[str, ...]
    attributes: tuple[str, ...]
    distinct: bool = True

    @property
    def columns(self) -> list[str]:
        """The grain columns followed by the attribute columns."""
        return [*self.grain, *self.attributes]

    def of(self, lines: DataFrame, *aggregates: Column) -> DataFrame:
        """Extract the entity's rows, grouping by all its columns if `aggregates` are given."""
        if aggregates:
            return lines.groupBy(self.columns).agg(*aggregates)
        projected = lines.select(self.columns)
        return projected.distinct() if self.distinct else projected


ORDERS = Entity(
    "orders",
    ("order_id",),
    (
        "order_date",
        "ship_date",
        "ship_mode",
        "country",
        "city",
        "state",
        "postal_code",
        "region",
    ),
)
CUSTOMERS = Entity("customers", ("customer_id",), ("customer_name", "segment"))
PRODUCTS = Entity(
    "products", ("product_id",), ("product_name", "category", "sub_category")
)
ORDER_ITEMS = Entity(
    "order_items",
    ("order_id", "product_id"),
    ("sales", "quantity", "discount", "profit"),
    distinct=False,
)
ENTITIES = (ORDERS, CUSTOMERS, PRODUCTS, ORDER_ITEMS)
