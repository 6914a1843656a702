"""Definitions of the project's sixteen tables: dependencies, documentation and data quality tests."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.models import finance, marketing, operations
from tillhouse.quality.freshness import FreshnessRule
from tillhouse.quality.rules import ACCEPTED_VALUES, NOT_NULL, Rule, key_rules
from tillhouse.sources.annotations import Annotations
from tillhouse.sources.schemas import RAW_COLUMNS, get_primary_key
from tillhouse.sources.warehouse import MARTS, RAW, STAGING

DOMAINS = FINANCE, MARKETING, OPERATIONS = ("finance", "marketing", "operations")

# PII columns that contain synthetic values in every table where they appear.
SYNTHETIC_COLUMNS = {
    "first_name": "Given name; synthetic, not a real person's",
    "last_name": "Family name; synthetic, not a real person's",
    "email": "Email address; synthetic, in a domain that receives no mail",
}


@dataclass(frozen=True)
class Table:
    """Definition of a raw table, staging view or mart.

    A mart's ``compute`` takes one DataFrame per name in ``inputs``. ``gross_column`` and
    ``net_column`` name the amount columns used to reconcile totals across marts.
    """

    name: str
    layer: str
    notes: Annotations
    rules: tuple[Rule, ...]
    inputs: tuple[str, ...] = ()
    compute: Callable[..., DataFrame] | None = None
    freshness: FreshnessRule | None = None
    gross_column: str | None = None
    net_column: str | None = None


def _define_source_and_staging(
    name: str, grain: str, freshness: FreshnessRule | None = None
) -> tuple[Table, Table]:
    """Define a raw table and its staging view, which share a primary key and PII columns."""
    raw_name = f"raw_{name}"
    key = get_primary_key(raw_name)
    pii = {
        column: description
        for column, description in SYNTHETIC_COLUMNS.items()
        if column in RAW_COLUMNS[raw_name]
    }

    def build_annotations(suffix: str) -> Annotations:
        return Annotations(
            f"One row per {grain}, {suffix}",
            {key: f"Identifies the {grain}", **pii},
            tuple(pii),
        )

    return (
        Table(
            raw_name,
            RAW,
            build_annotations("as the shop exported it"),
            key_rules(key),
            freshness=freshness,
        ),
        Table(
            f"stg_{name}",
            STAGING,
            build_annotations("cleaned for the marts"),
            key_rules(key),
            inputs=(raw_name,),
        ),
    )


# Freshness thresholds are in days: warn, then error.
SOURCES, STAGING_VIEWS = zip(
    _define_source_and_staging(
        "customers", "customer account", FreshnessRule("signup_date", 7, 30)
    ),
    _define_source_and_staging(
        "products", "product", FreshnessRule("created_at", 730, 1000)
    ),
    _define_source_and_staging(
        "orders", "order", FreshnessRule("order_timestamp", 2, 7)
    ),
    _define_source_and_staging("order_items", "order line"),
    _define_source_and_staging(
        "payments", "payment or refund", FreshnessRule("payment_timestamp", 2, 7)
    ),
)
FRESHNESS_RULES = {
    source.name: source.freshness for source in SOURCES if source.freshness
}

MART_TABLES = (
    Table(
        "fct_orders",
        MARTS,
        Annotations(
            "Each order with what it contained, what was paid and refunded, and what it earned",
            {
                "order_id": "Identifies the order",
                "customer_id": "The account that placed the order",
            },
            tags=(FINANCE,),
        ),
        rules=(*key_rules("order_id"), Rule("customer_id", NOT_NULL)),
        inputs=("stg_orders", "stg_order_items", "stg_payments"),
        compute=finance.fct_orders,
        gross_column="gross_order_amount",
        net_column="net_order_revenue",
    ),
    Table(
        "fct_daily_revenue",
        MARTS,
        Annotations(
            "Orders, revenue and average order value for each day",
            {"order_date": "The UTC day on which the orders were placed"},
            tags=(FINANCE,),
        ),
        rules=key_rules("order_date"),
        inputs=("fct_orders",),
        compute=finance.fct_daily_revenue,
        gross_column="total_gross_revenue",
        net_column="total_net_revenue",
    ),
    Table(
        "dim_customers",
        MARTS,
        Annotations(
            "Each customer with their order history, lifetime spend and tier",
            {
                "customer_id": "Identifies the customer account",
                **SYNTHETIC_COLUMNS,
                "customer_tier": "The band in which the customer's net spend falls",
            },
            synthetic=tuple(SYNTHETIC_COLUMNS),
            tags=(MARKETING,),
        ),
        rules=(
            *key_rules("customer_id"),
            Rule("customer_tier", ACCEPTED_VALUES, marketing.CUSTOMER_TIERS),
        ),
        inputs=("stg_customers", "fct_orders"),
        compute=marketing.dim_customers,
        gross_column="lifetime_gross_spend",
        net_column="lifetime_net_spend",
    ),
    Table(
        "fct_customer_lifetime_value",
        MARTS,
        Annotations(
            "What the customers of each signup month and country have been worth so far",
            {
                "signup_cohort_month": "The UTC month of signup, as yyyy-MM",
                "country": "The country given at signup",
            },
            tags=(MARKETING,),
        ),
        rules=(Rule("signup_cohort_month", NOT_NULL), Rule("country", NOT_NULL)),
        inputs=("dim_customers",),
        compute=marketing.fct_customer_lifetime_value,
        net_column="cohort_cumulative_revenue",
    ),
    Table(
        "dim_products",
        MARTS,
        Annotations(
            "Each product with its margin and margin tier",
            {
                "product_id": "Identifies the product",
                "margin_tier": "The band in which the margin percentage falls",
            },
            tags=(OPERATIONS,),
        ),
        rules=(
            *key_rules("product_id"),
            Rule("margin_tier", ACCEPTED_VALUES, operations.MARGIN_TIERS),
        ),
        inputs=("stg_products",),
        compute=operations.dim_products,
    ),
    Table(
        "fct_product_performance",
        MARTS,
        Annotations(
            "How much of each product was ordered, sold and sent back",
            {"product_id": "Identifies the product"},
            tags=(OPERATIONS,),
        ),
        rules=key_rules("product_id"),
        inputs=("dim_products", "stg_order_items", "stg_orders"),
        compute=operations.fct_product_performance,
        gross_column="total_gross_sales",
        net_column="net_sales_amount",
    ),
)

# Topological order: every table must come after its dependencies.
TABLES = {table.name: table for table in (*SOURCES, *STAGING_VIEWS, *MART_TABLES)}


def with_upstream(names: Iterable[str]) -> list[Table]:
    """Return the named tables and their transitive dependencies in topological order."""
    required = set(names)
    if unknown := required - TABLES.keys():
        raise ValueError(f"Unknown tables: {', '.join(sorted(unknown))}")
    for table in reversed(TABLES.values()):
        if table.name in required:
            required.update(table.inputs)
    return [table for table in TABLES.values() if table.name in required]


def get_domain_marts(domain: str) -> list[str]:
    """Return the names of the marts tagged with ``domain``."""
    if domain not in DOMAINS:
        raise ValueError(f"Unknown domain {domain!r}; choose from {', '.join(DOMAINS)}")
    return [table.name for table in MART_TABLES if domain in table.notes.tags]
