"""Warehouse layers for queries, either computed on demand or read from a built warehouse."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from patronage.functions.nulls import all_not_null
from patronage.limits import DEFAULT_LIMITS, Limits
from patronage.operators import customers, orders
from patronage.operators.entities import CUSTOMERS
from patronage.plans import catalog
from patronage.plans.warehouse import read_stored_limits
from patronage.schema import LINE_COLUMNS
from patronage.sources.scratch import materialize
from patronage.sources.store import TableStore


class Layers:
    """Lazily builds each layer and its upstream dependencies on first access.

    Args:
        lines: the typed order lines.
        limits: the churn and value thresholds.
        share_base: materialize the order-level table once, for callers that need several of
            `base`, `facts` and the per-customer layers. Otherwise each layer computes only the
            columns it uses.
    """

    def __init__(
        self,
        lines: DataFrame,
        limits: Limits = DEFAULT_LIMITS,
        *,
        share_base: bool = False
    ) -> None:
        self.lines = lines
        self.limits = limits
        self._share_base = share_base

    @cached_property
    def customers(self) -> DataFrame:
        """The distinct combinations of customer ID, name and segment."""
        return CUSTOMERS.of(self.lines)

    @cached_property
    def base(self) -> DataFrame:
        """The order-level table."""
        base = orders.order_level_base(self.lines)
        return materialize(base) if self._share_base else base

    @cached_property
    def facts(self) -> DataFrame:
        """The fact table."""
        return orders.build_order_facts(
            self.base if self._share_base else materialize(self.base)
        )

    @cached_property
    def totals(self) -> DataFrame:
        """The materialized per-customer totals."""
        return materialize(customers.aggregate_customer_totals(self.base))

    @cached_property
    def lifespans(self) -> DataFrame:
        """The totals pruned to order counts and dates, which halves the computation."""
        totals = customers.aggregate_customer_totals(self.base)
        return materialize(totals.select("customer_id", *customers.LIFESPAN_COLUMNS))

    @cached_property
    def profiles(self) -> DataFrame:
        """The summary metrics, with one row per customer."""
        return customers.build_customer_profiles(self.totals, self.limits)

    @cached_property
    def summary(self) -> DataFrame:
        """The behaviour summary."""
        return customers.build_behavior_summary(self.customers, self.profiles)

    @cached_property
    def dimension(self) -> DataFrame:
        """The customer dimension, built from the same totals as the summary."""
        return customers.dim_customers(self.customers, self.totals, self.limits)

    @cached_property
    def dimension_alone(self) -> DataFrame:
        """The customer dimension built from `lifespans`, for callers that need no amounts."""
        return customers.dim_customers(self.customers, self.lifespans, self.limits)

    def with_lines(self, new_lines: DataFrame) -> "Layers":
        """Return the order and profile layers after appending `new_lines` (`BASE_INPUT_COLUMNS`).

        The current and updated totals are materialized in a single pass, so comparing them
        reads and shuffles the history only once.
        """
        history = self.lines.select(
            *orders.BASE_INPUT_COLUMNS, lit(True).alias("is_earlier")
        )
        lines = history.unionByName(new_lines.withColumn("is_earlier", lit(False)))
        base = orders.order_level_base(lines, earlier=col("is_earlier"))
        previous_totals = customers.previous_totals_struct().alias("earlier")
        combined_totals = materialize(
            customers.aggregate_customer_totals(base, previous_totals)
        )
        self.totals = combined_totals.filter(all_not_null("earlier")).select(
            "customer_id", "earlier.*"
        )
        updated_layers = Layers(lines.drop("is_earlier"), self.limits)
        updated_layers.totals = combined_totals.drop("earlier")
        return updated_layers


class StoredLayers(Layers):
    """Layers read from a built warehouse, without reprocessing the order lines.

    If the thresholds differ from the warehouse's, statuses and value tiers are recomputed from
    the stored totals.
    """

    def __init__(self, store: TableStore, limits: Limits | None = None) -> None:
        stored_limits = read_stored_limits(store)
        super().__init__(
            store.read(catalog.STAGING).select(LINE_COLUMNS), limits or stored_limits
        )
        self.customers = store.read(catalog.CUSTOMERS)
        self.base = store.read(catalog.BASE)
        self.facts = store.read(catalog.FACTS)
        self.totals = self.lifespans = store.read(catalog.CUSTOMER_TOTALS)
        if self.limits == stored_limits:
            self.summary = store.read(catalog.SUMMARY)
            self.dimension = self.dimension_alone = store.read(catalog.DIMENSION)

    def with_lines(self, new_lines: DataFrame) -> Layers:
        """Return the layers after appending `new_lines`. The previous totals are already stored."""
        return Layers(
            self.lines.select(orders.BASE_INPUT_COLUMNS).unionByName(new_lines),
            self.limits,
        )
