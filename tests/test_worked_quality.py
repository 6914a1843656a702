"""Test edge cases of the data quality jobs against hand-computed results."""

from datetime import timedelta
from decimal import Decimal

from tests.support import make_df, collect_sorted_rows
from tests.worked import NEW_YEAR, customer, line, order, payment, product
from tillhouse.functions.dates import utc
from tillhouse.functions.text import to_lower
from tillhouse.models.staging import stg_customers
from tillhouse.plans.jobs import mart_totals_reconciliation
from tillhouse.plans.project import TABLES
from tillhouse.quality import jobs
from tillhouse.quality.rules import check_report

CENT = Decimal("0.01")


def test_unique_violations_distinguish_exact_duplicates_from_conflicts(run_on):
    orders = [order("copy", None)] * 2 + [
        order("split"),
        order("split", "Shipped"),
        order("Split"),
        *[order(None)] * 2,
    ]
    assert run_on(jobs.unique_violations, raw_orders=orders) == [
        ("raw_orders", "order_id", "copy", 2, 1),
        ("raw_orders", "order_id", "split", 2, 2),
    ]


def test_not_null_violations_list_null_columns_per_row(run_on):
    orders = [order("a", at=None, by=None)] * 2 + [order("b", "", by="null")]
    assert (
        run_on(
            jobs.not_null_violations,
            raw_orders=orders,
            raw_order_items=[line("a", 0, quantity=0)],
        )
        == [("raw_orders", "a", "customer_id,order_timestamp")] * 2
    )


def test_statuses_are_normalised_before_validation(run_on):
    orders = [
        order("o", status)
        for status in (" SHIPPED\t", "Canceled", "canceled ", " ", None)
    ]
    assert run_on(
        jobs.accepted_values_violations,
        raw_orders=orders,
        raw_payments=[payment("o", 1, "shipped")],
    ) == [
        ("stg_orders", "order_status", "", 1),
        ("stg_orders", "order_status", "canceled", 2),
        ("stg_payments", "payment_status", "shipped", 1),
    ]


def test_check_report_counts_one_failure_per_distinct_invalid_tier(spark):
    df = make_df(
        spark,
        "customer_id string, customer_tier string",
        zip("abcd", ["VIP", "Gold", "Gold", None]),
    )
    report_df = check_report(
        {"dim_customers": df}, {"dim_customers": TABLES["dim_customers"].rules}
    )
    expected = [
        ("accepted_values", 1, "fail"),
        ("not_null", 0, "pass"),
        ("unique", 0, "pass"),
    ]
    assert (
        collect_sorted_rows(report_df.select("test_kind", "failures", "status"))
        == expected
    )


def test_column_profile_computes_metrics_by_data_type(run_on):
    payments = [
        payment("o", "-0.000000001", "　"),
        payment("o", 7, "😀😀 ", None),
        payment("o", 7, None),
    ]
    profile = {
        row[:2]: row[2:]
        for row in run_on(jobs.column_value_profile, raw_payments=payments)
    }
    assert len(profile) == 27
    assert profile["raw_payments", "payment_status"] == (
        3,
        1,
        1,
        2,
        3,
        None,
        None,
        None,
        None,
    )
    assert profile["raw_payments", "amount"] == (
        3,
        0,
        None,
        None,
        None,
        Decimal("-1e-9"),
        7,
        None,
        None,
    )
    assert profile["raw_payments", "payment_timestamp"] == (
        3,
        1,
        None,
        None,
        None,
        None,
        None,
        NEW_YEAR,
        NEW_YEAR,
    )
    assert profile["raw_orders", "order_id"] == (
        0,
        0,
        0,
        0,
        None,
        None,
        None,
        None,
        None,
    )


def test_orphan_keys_and_refunds_cause_discrepancies_between_marts(run_on):
    assert run_on(
        mart_totals_reconciliation,
        raw_customers=[customer("c")],
        raw_products=[product("p")],
        raw_orders=[order("a"), order("b", by="stranger")],
        raw_order_items=[line("a", 100), line("a", 3, "unlisted"), line("b", 20)],
        raw_payments=[payment("a", 10, "refunded")],
    ) == [
        ("dim_customers", 103, 93, -20, -20),
        ("fct_customer_lifetime_value", None, 93, None, -20),
        ("fct_daily_revenue", 123, 113, 0, 0),
        ("fct_orders", 123, 113, 0, 0),
        ("fct_product_performance", 120, 120, -3, 7),
    ]


def test_payments_are_reconciled_against_amount_due_rounded_to_cents(run_on):
    statuses = dict.fromkeys("abcd", "completed") | {
        "e": "returned",
        "f": "cancelled",
        "g": "pending",
    }
    payments = [
        payment("a", "1.01"),
        payment("b", "1.02"),
        payment("c", 1),
        payment("e", 1, "refunded"),
    ]
    amount_due = 1 + CENT
    assert run_on(
        jobs.payment_reconciliation,
        raw_orders=[order(*pair) for pair in statuses.items()],
        raw_order_items=[line(id_, "1.005") for id_ in statuses],
        raw_payments=[*payments, payment("d", 5, "failed"), payment("f", 5)],
    ) == [
        ("b", "completed", "overpaid", amount_due, amount_due + CENT, 0, CENT),
        ("c", "completed", "underpaid", amount_due, 1, 0, -CENT),
        ("d", "completed", "unpaid", amount_due, 0, 0, -amount_due),
        ("e", "returned", "refund_mismatch", amount_due, 0, 1, -CENT),
        ("f", "cancelled", "cancelled_not_settled", amount_due, 5, 0, 5),
    ]


def test_duplicate_charge_window_is_ten_minutes_inclusive(run_on):
    timestamps = {
        id_: NEW_YEAR + timedelta(seconds=seconds)
        for id_, seconds in zip("abcd", (0, 0, 600, 1200.000001))
    }
    payments = [
        payment("o", 5, at=paid_at, id_=id_) for id_, paid_at in timestamps.items()
    ]
    extra_payments = [
        payment("o", 5, at=timestamps["d"], id_="a"),
        payment("o", 6, id_="e"),
        *[payment("copied", 5, id_="f")] * 2,
    ]
    assert run_on(jobs.duplicate_charges, raw_payments=payments + extra_payments) == [
        ("o", "card", 5, "b", NEW_YEAR, "a", 0),
        ("o", "card", 5, "c", timestamps["c"], "b", 600_000_000),
    ]


def test_duplicate_accounts_use_earliest_signup_as_primary(run_on):
    duplicates = [
        customer("a", " É@x", None),
        customer("c", "é@X"),
        customer("b", "é@x", utc(2026, 1, 1)),
    ]
    extra_customers = [
        customer("b", "é@x"),
        *[customer("d", "alone")] * 2,
        customer("e", " "),
        customer("f", ""),
    ]
    assert run_on(
        jobs.duplicate_accounts, raw_customers=duplicates + extra_customers
    ) == [("é@x", id_, "b", 3) for id_ in "abc"]


def test_case_conversion_is_unaffected_by_turkish_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    # These email addresses are synthetic test data.
    rows = [
        customer("a", "ÉMILIE@MAIL.COM", country="éi"),
        customer("b", "ILIE@MAIL.COM", country="it"),
    ]
    raw_df = make_df(spark, "raw_customers", rows)
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        staged_rows = collect_sorted_rows(
            stg_customers(raw_df).select("email", "country")
        )
        lowercased_emails = collect_sorted_rows(raw_df.select(to_lower("email")))
    finally:
        locale.setDefault(original_locale)
    assert staged_rows == [("ilie@mail.com", "IT"), ("émilie@mail.com", "ÉI")]
    assert lowercased_emails == [row[:1] for row in staged_rows]
