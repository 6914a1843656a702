"""An e-commerce test dataset small enough to verify by hand. All people and addresses are synthetic.

Primary keys are valid, but customer C9, product P9 and order O9 are intentionally missing. Order O2 has
two line items and two payments to catch fan-out from joining before aggregating.
"""

from decimal import Decimal

from tillhouse.functions.dates import utc

TABLES = {
    "raw_customers": [
        (
            "C1",
            " Ada ",
            "Lee",
            " Ada@Example.COM ",
            " us",
            utc(2024, 1, 31, 23, 59, 59),
        ),
        ("C2", "\tBo", "Kim", "bo@example.com", "US", utc(2024, 1, 1)),
        ("C3", "Cy", "Roy", "cy@example.com", "us", utc(2024, 1, 15, 12)),
        ("C4", "Di", "Fox", "di@example.com", "de", utc(2024, 2, 1)),
        ("C5", "Ed", "Poe", "ed@example.com", "US", utc(2024, 1, 20, 8)),
    ],
    "raw_products": [
        ("P1", " Atlas", "Books ", Decimal("100"), Decimal("50"), utc(2023, 1, 1)),
        ("P2", "Scarf", "Apparel", Decimal("50"), Decimal("35"), utc(2023, 1, 1)),
        ("P3", "Leaflet", "Books", Decimal("0"), Decimal("1"), utc(2023, 1, 1)),
        (
            "P4",
            "Radio",
            "Electronics",
            Decimal("200"),
            Decimal("100.01"),
            utc(2023, 1, 1),
        ),
        (
            "P5",
            "Camera",
            "Electronics",
            Decimal("200.02"),
            Decimal("99.02"),
            utc(2023, 1, 1),
        ),
    ],
    "raw_orders": [
        ("O1", "C1", " Completed", utc(2024, 3, 1)),
        ("O2", "C2", "SHIPPED", utc(2024, 3, 1, 23, 59, 59)),
        ("O3", "C3", "cancelled", utc(2024, 3, 2, 10)),
        ("O4", "C2", "returned", utc(2024, 3, 2, 11)),
        ("O5", "C1", "completed", utc(2024, 3, 1, 12)),
        ("O6", "C9", "completed", utc(2024, 3, 3, 9)),
        ("O7", "C3", "pending", utc(2024, 3, 3, 10)),
    ],
    "raw_order_items": [
        ("I1", "O1", "P1", 5, Decimal("100")),
        ("I2", "O2", "P1", 1, Decimal("100")),
        ("I3", "O2", "P2", 2, Decimal("50")),
        ("I4", "O3", "P2", 3, Decimal("50")),
        ("I5", "O4", "P2", 1, Decimal("50")),
        ("I6", "O6", "P9", 1, Decimal("10")),
        ("I7", "O9", "P1", 9, Decimal("100")),
    ],
    "raw_payments": [
        ("Y1", "O1", " Credit_Card", Decimal("500"), "SUCCESS ", utc(2024, 3, 1)),
        ("Y2", "O2", "bank_transfer", Decimal("200"), "success", utc(2024, 3, 2)),
        ("Y3", "O2", "bank_transfer", Decimal("50"), "refunded", utc(2024, 3, 5)),
        ("Y4", "O3", "credit_card", Decimal("150"), "failed", utc(2024, 3, 2, 10)),
        ("Y5", "O4", "credit_card", Decimal("50"), "refunded", utc(2024, 3, 2, 11)),
        ("Y6", "O6", "credit_card", Decimal("25"), "refunded", utc(2024, 3, 3, 9)),
    ],
}
