"""Report tests for edge cases, using small inputs and hand-calculated expected results."""

from datetime import date
from decimal import Decimal

from tests.worked import customer, line, order, payment, product
from tillhouse.functions.dates import utc
from tillhouse.reports import jobs


def test_cash_flow_groups_payments_by_utc_date(run_on):
    payments = [
        payment("o", 10, at=utc(2025, 1, 1, 23, 59, 59, 999_999), method=" Card"),
        payment("o", 99, "failed"),
        payment("o", 4, "refunded", utc(2025, 1, 2)),
        payment("o", -1, "refunded", method=None),
        payment("o", 99, at=None),
    ]
    assert run_on(jobs.daily_cash_flow, raw_payments=payments) == [
        (date(2025, 1, 1), "card", 2, 10, 0, 10, 10),
        (date(2025, 1, 1), None, 1, 0, -1, 1, 1),
        (date(2025, 1, 2), "card", 1, 0, 4, -4, 6),
    ]


def test_revenue_trend_windows_use_calendar_days(run_on):
    orders = [order("a", at=utc(2024, 12, 31)), order("b", at=utc(2025, 12, 30))]
    rows = run_on(
        jobs.revenue_trend,
        raw_orders=orders,
        raw_order_items=[line("a", 5), line("b", 2)],
    )
    assert len(rows) == 365
    assert [rows[day_offset][1:] for day_offset in (0, 6, 7, 27, 28, 364)] == [
        (5, 5, 5, 5, None),
        (0, 5, 5, 0, None),
        (0, 0, 5, 0, None),
        (0, 0, 5, 0, None),
        (0, 0, 0, 0, None),
        (2, 2, 2, 2, 5),
    ]


def test_refund_rounding_remainder_goes_to_top_product_with_lowest_id(run_on):
    order_items = [
        *(line("o", 10, id_) for id_ in "cba"),
        line("o", -4, "d"),
        line("o", 50, None),
    ]
    refunds = [payment("o", 2, "refunded")]
    assert run_on(
        jobs.refund_allocation,
        raw_orders=[order("o")] * 2,
        raw_order_items=order_items,
        raw_payments=refunds,
    ) == [
        ("a", 10, Decimal("0.66"), Decimal("9.34")),
        ("b", 10, Decimal("0.67"), Decimal("9.33")),
        ("c", 10, Decimal("0.67"), Decimal("9.33")),
        ("d", -4, 0, -4),
    ]


def test_rollup_distinguishes_null_dimensions_from_subtotals(run_on):
    assert run_on(
        jobs.sales_margin_rollup,
        raw_customers=[customer("c", country=" fr"), customer("c", country="US")],
        raw_products=[product("p", cost=3)],
        raw_orders=[order("a"), order("b", "returned")],
        raw_order_items=[
            line("a", 10, quantity=2),
            line("a", 7, "unlisted"),
            line("b", 99),
        ],
    ) == [
        ("category", "2025-01", "FR", "toys", 1, 2, 20, 14),
        ("category", "2025-01", "FR", None, 1, 1, 7, 0),
        ("country", "2025-01", "FR", None, 1, 3, 27, 14),
        ("month", "2025-01", None, None, 1, 3, 27, 14),
        ("total", None, None, None, 1, 3, 27, 14),
    ]


def test_cohort_curve_uses_calendar_months_and_full_cohort_size(run_on):
    order_times = {
        "before": utc(2024, 11, 30),
        "same month": utc(2024, 12, 1),
        "later": utc(2025, 2, 1),
    }
    assert run_on(
        jobs.cohort_value_curve,
        raw_customers=[
            customer("c"),
            *(customer(id_, signup=utc(2024, 12, 31)) for id_ in "cd"),
        ],
        raw_orders=[
            order(id_, at=ordered_at) for id_, ordered_at in order_times.items()
        ],
        raw_order_items=[line(id_, "0.01") for id_ in order_times],
    ) == [
        ("2024-12", 0, 2, 1, Decimal("0.01"), Decimal("0.01"), Decimal("0.01")),
        ("2024-12", 2, 2, 1, Decimal("0.01"), Decimal("0.02"), Decimal("0.01")),
    ]


def test_tiers_upgrade_and_downgrade_at_exact_thresholds(run_on):
    amounts_by_month = dict(enumerate(["149.99", "0.01", "349.99", "0.01", "-0.01"], 1))
    assert run_on(
        jobs.customer_tier_migration,
        raw_orders=[
            order(str(month), at=utc(2025, month, 1)) for month in amounts_by_month
        ],
        raw_order_items=[
            line(str(month), amount) for month, amount in amounts_by_month.items()
        ],
    ) == [
        ("c", "2025-01", "Prospect", "Occasional", Decimal("149.99")),
        ("c", "2025-02", "Occasional", "Regular", 150),
        ("c", "2025-04", "Regular", "VIP", 500),
        ("c", "2025-05", "VIP", "Regular", Decimal("499.99")),
    ]


def test_tied_customers_get_equal_rfm_scores(run_on):
    purchases = [("a", 1, 40), ("b", 2, 10), ("c", 2, 10), ("d", 1, 2), ("d", 3, 3)]
    assert run_on(
        jobs.customer_rfm_scores,
        raw_orders=[
            order(f"{customer_id}{day}", at=utc(2025, 1, day), by=customer_id)
            for customer_id, day, _ in purchases
        ],
        raw_order_items=[
            line(f"{customer_id}{day}", amount)
            for customer_id, day, amount in purchases
        ],
    ) == [
        ("a", date(2025, 1, 1), 1, 40, 1, 1, 4),
        ("b", date(2025, 1, 2), 1, 10, 2, 1, 2),
        ("c", date(2025, 1, 2), 1, 10, 2, 1, 2),
        ("d", date(2025, 1, 3), 2, 5, 4, 4, 1),
    ]


def test_top_products_returns_ten_and_breaks_ties_by_id(run_on):
    prices = dict.fromkeys("kjihgfedcba", 1) | {"z": 2}
    assert run_on(
        jobs.top_products_per_category,
        raw_products=[*map(product, prices), product("loose", None)],
        raw_orders=[order("o")] * 2,
        raw_order_items=[
            *(line("o", price, id_) for id_, price in prices.items()),
            line("o", 9, "loose"),
        ],
    ) == [
        ("2025-01", "toys", rank, id_, 2, 2 * prices[id_])
        for rank, id_ in enumerate("zabcdefghi", 1)
    ]


def test_abc_thresholds_are_inclusive_at_80_and_95_percent(run_on):
    order_items = [
        line("o", amount, id_) for id_, amount in zip("bacdef", (40, 40, 15, 5, 0, -7))
    ]
    assert run_on(
        jobs.product_abc_classes, raw_orders=[order("o")], raw_order_items=order_items
    ) == [
        ("a", 40, 1, 40, "A"),
        ("b", 40, 2, 80, "A"),
        ("c", 15, 3, 95, "B"),
        ("d", 5, 4, 100, "C"),
    ]
