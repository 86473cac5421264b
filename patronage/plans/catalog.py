"""Names of the tables written by the batch jobs."""

from patronage.operators import entities

LANDING = "landed_text"
STAGING = "staged_lines"
ORDERS = "entity_orders"
CUSTOMERS = "entity_customers"
PRODUCTS = "entity_products"
ORDER_ITEMS = "entity_order_items"
BASE = "order_level_base"
FACTS = "fact_customer_orders"
DIMENSION = "dim_customers"
SUMMARY = "customer_behavior_summary"

ENTITY_TABLES = {
    ORDERS: entities.ORDERS,
    CUSTOMERS: entities.CUSTOMERS,
    PRODUCTS: entities.PRODUCTS,
    ORDER_ITEMS: entities.ORDER_ITEMS,
}
MODELLED_TABLES = (*ENTITY_TABLES, BASE, FACTS, DIMENSION, SUMMARY)
# The ten warehouse tables, in dependency order.
WAREHOUSE_TABLES = (LANDING, STAGING, *MODELLED_TABLES)

# Data quality violations, stored for data owners to review.
REJECTED_FILES = "refused_files"
REJECTED_LOADS = "refused_loads"
DUPLICATE_ORDERS = "repeated_orders"
FIRST_ORDERS_WITH_GAP = "first_orders_with_gap"
QUARANTINED_CORRECTIONS = "quarantined_corrections"
VIOLATION_TABLES = (
    REJECTED_FILES,
    REJECTED_LOADS,
    DUPLICATE_ORDERS,
    FIRST_ORDERS_WITH_GAP,
    QUARANTINED_CORRECTIONS,
)

# Build and model quality reports.
BUILD_AUDIT = "build_audit"
STATUS_REPORT = "status_report"
REPORT_TABLES = (BUILD_AUDIT, STATUS_REPORT)
CHURN_QUALITY = "churn_quality"
FORECAST_QUALITY = "forecast_quality"
OFFER_QUALITY = "offer_quality"

# State tables for incremental runs.
EXPORT_FILES = "export_files"
CUSTOMER_TOTALS = "customer_totals"
APPLIED_CORRECTIONS = "applied_corrections"
APPLIED_MESSAGES = "applied_messages"
ROW_COUNTS = "row_tally"
CUSTOMER_COUNTS = "customer_tally"
PRODUCT_COUNTS = "product_tally"

# Downstream tables published from the warehouse.
PROFILES = "customer_profiles"
SNAPSHOTS = "customer_snapshots"
STAR_FACTS = "star_order_lines"
STAR_CUSTOMERS = "star_customers"
STAR_PRODUCTS = "star_products"
STAR_LOCATIONS = "star_places"

# Outputs of the load with record-level validation.
LOADED_LINES = "loaded_lines"
QUARANTINED_RECORDS = "quarantined_records"
FILE_AUDIT = "file_accounts"
