"""The business rules that the audits apply, by source table."""

from __future__ import annotations

from tillhouse.operators.quality import WARN, RowCheck, not_null
from tillhouse.plans.silver.layer import POSITIVE_PRICE_CHECK

# Row-level checks that every current record should pass.
ROW_RULES = {
    "products": [POSITIVE_PRICE_CHECK],
    "order_items": [
        RowCheck("positive_quantity", "quantity", "quantity > 0", severity=WARN),
        RowCheck(
            "line_arithmetic",
            "line_amount",
            "line_amount = quantity * unit_price",
            severity=WARN,
        ),
    ],
    "orders": [
        RowCheck(
            "total_not_negative", "total_amount", "total_amount >= 0", severity=WARN
        )
    ],
}

# Checks for each daily load, with the failure thresholds that trigger a warning or block the load.
LOAD_RULES = {
    "orders": [
        not_null("order_id", "order_key"),
        not_null("customer_id", "order_customer", error_above=10),
    ],
    "order_items": [
        RowCheck(
            "line_quantity", "quantity", "quantity > 0", warn_above=2, error_above=20
        ),
        not_null("product_id", "line_product", severity=WARN),
    ],
}
