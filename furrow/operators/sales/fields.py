"""Field definitions for sales on the JSON topic."""

from __future__ import annotations

from pyspark.sql import Column

from furrow.functions.json_fields import JsonField
from furrow.functions.times import to_plausible_timestamp

TRANSACTION_ID = JsonField("transaction_id")
PRODUCT_ID = JsonField("product_id")
CATEGORY = JsonField("category")
QUANTITY = JsonField("quantity")
PRICE = JsonField("price")
TIMESTAMP = JsonField("timestamp")

# Maps each JSON field to its sales table column, in serialization order.
TABLE_COLUMNS = {
    TRANSACTION_ID: "transaction_id",
    PRODUCT_ID: "product_id",
    CATEGORY: "category",
    QUANTITY: "quantity",
    PRICE: "price",
    TIMESTAMP: "ts",
}


def sale_time() -> Column:
    """Return a parsed sale's timestamp; null unless the field is integer epoch milliseconds in a plausible range."""
    return to_plausible_timestamp(TIMESTAMP.integer)
