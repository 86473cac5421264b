"""Identity resolution for customer accounts that belong to the same buyer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lower, translate

from patronage.functions.exact import total
from patronage.functions.nulls import all_not_null
from patronage.operators.components import connected_components
from patronage.operators.skew import null_safe_join
from patronage.schema import money_type
from patronage.sources.scratch import materialize

_IDENTITY_COLUMNS = ["name", "postal_code"]


def linked_accounts(lines: DataFrame) -> DataFrame:
    """Return each account with the id, size and total sales of its group.

    Accounts are linked when they used the same name, ignoring case and spaces, with the same
    postal code. Each group is a connected component, identified by its minimum customer id.
    """
    lines = lines.filter(all_not_null("customer_id"))
    components = connected_components(_build_identity_edges(lines)).withColumnRenamed(
        "node", "customer_id"
    )
    accounts = materialize(
        lines.groupBy("customer_id")
        .agg(F.sum("sales").alias("sales"))
        .join(components, "customer_id", "left")
        .select(
            "customer_id", coalesce("root", "customer_id").alias("group_id"), "sales"
        )
    )
    group_totals = accounts.groupBy("group_id").agg(
        count("*").alias("group_size"),
        total("sales", money_type(30)).alias("group_sales"),
    )
    return null_safe_join(accounts.drop("sales"), group_totals, ["group_id"])


def _build_identity_edges(lines: DataFrame) -> DataFrame:
    """Link accounts that share an identity to its minimum customer id, avoiding all-pairs edges."""
    # A capital sigma's lowercase form depends on word boundaries, so normalise both forms to one.
    normalised_name = translate(lower("customer_name"), "ς ", "σ")
    identities = (
        lines.select("customer_id", "customer_name", "postal_code")
        .distinct()
        .select("customer_id", normalised_name.alias("name"), "postal_code")
    )
    identities = materialize(identities).filter(
        (col("name") != "") & (col("postal_code") != "")
    )
    shared_identities = (
        identities.groupBy(_IDENTITY_COLUMNS)
        .agg(
            F.min("customer_id").alias("smallest"),
            F.max("customer_id").alias("largest"),
        )
        .filter(col("smallest") < col("largest"))
    )
    return null_safe_join(identities, shared_identities, _IDENTITY_COLUMNS).select(
        "customer_id", "smallest"
    )
