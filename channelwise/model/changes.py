"""Invoice versioning from the ERP's change data capture (CDC) feed.

Each change contains the full invoice, and a higher ``change_id`` means a newer version. Storing that id
with each invoice makes the merge safe against duplicate, late and out-of-order deliveries.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from channelwise.functions.columns import alias_columns
from channelwise.operators.ranking import first_per_key
from channelwise.sources.schemas import ERP_TABLES

INVOICE_KEY = "num_nota"
INVOICE_COLUMNS = ERP_TABLES["movnfs"].columns


def build_initial_versions(invoices: DataFrame) -> DataFrame:
    """Build the initial invoice snapshot, with a null ``change_id`` so that any change supersedes it."""
    return invoices.selectExpr(
        *INVOICE_COLUMNS, "bigint(NULL) AS change_id", "'kept' AS merge_result"
    )


def compute_customer_fingerprint(customers: DataFrame) -> str:
    """Compute a checksum that changes when a customer is added or removed, or its tax id changes."""
    return customers.selectExpr(
        "concat_ws(':', count(*), bit_xor(xxhash64(customer_id, tax_id)))"
    ).first()[0]


def select_newer_versions(changes: DataFrame, stored_versions: DataFrame) -> DataFrame:
    """Return the latest change for each invoice, if it is newer than the stored version.

    ``replaced`` is the previously stored invoice, or null. ``merge_result`` is ``inserted`` for an invoice
    that is not in the initial snapshot, and ``updated`` otherwise.
    """
    latest_changes = first_per_key(changes, [INVOICE_KEY], [desc("change_id")])
    previous_versions = stored_versions.select(
        INVOICE_KEY,
        *alias_columns(
            replaced=f"struct({', '.join(INVOICE_COLUMNS)})",
            held_change_id="change_id",
            predates_feed="merge_result <> 'inserted'",
        ),
    )
    upserts = latest_changes.join(previous_versions, INVOICE_KEY, "left").where(
        "(change_id <= held_change_id) IS NOT TRUE"
    )
    return upserts.selectExpr(
        *INVOICE_COLUMNS,
        "change_id",
        "if(predates_feed, 'updated', 'inserted') AS merge_result",
        "replaced",
    )


def to_signed_deltas(upserts: DataFrame) -> DataFrame:
    """Convert ``select_newer_versions`` output to deltas: ``sign`` is 1 for new versions, -1 for replaced ones."""
    retractions = upserts.where("replaced IS NOT NULL").selectExpr(
        "replaced.*", "-1 AS sign"
    )
    return upserts.selectExpr(*INVOICE_COLUMNS, "1 AS sign").union(retractions)
