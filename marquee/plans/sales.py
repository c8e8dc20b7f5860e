"""Jobs pricing checkouts and relating events to the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import catalog as C
from marquee.operators import landing as L
from marquee.operators import sales as S
from marquee.plans.landing import _inputs
from marquee.session import materialize
from marquee.sources.tables import read_table


def _pricing_inputs(spark: SparkSession, root: str):
    messages, subjects = _inputs(spark, root, [L.CHECKOUT_TOPIC, L.CART_TOPIC])
    checkouts = L.land_topic(messages, subjects, L.CHECKOUT_TOPIC)
    # The cart table keeps the earliest record per cart, which copies do not change.
    adds = L.land_topic(messages, subjects, L.CART_TOPIC, extra=("timestamp",), dedupe=False)
    cart_table = S.carts(read_table(spark, root, "stored_carts"), adds)
    latest = C.latest_catalog(read_table(spark, root, "catalog_lines"))
    return checkouts, cart_table, latest


def price_checkouts(spark: SparkSession, root: str) -> DataFrame:
    """Checkouts with the movie and purchase amount of their cart's item."""
    return S.price_checkouts(*_pricing_inputs(spark, root))


def checkout_prices_at_sale(spark: SparkSession, root: str) -> DataFrame:
    """Checkouts at the price of the catalog in force when they happened, so later changes leave past sales alone."""
    return S.checkout_prices_at_sale(price_checkouts(spark, root), C.delivered_prices(read_table(spark, root, "catalog_lines")))


def unmatched_checkouts(spark: SparkSession, root: str) -> DataFrame:
    """Checkouts that cannot be priced, with the reason."""
    return S.unmatched_checkouts(*_pricing_inputs(spark, root))


def checkout_sales(spark: SparkSession, root: str) -> DataFrame:
    """Total sales and checkouts per movie over the whole checkout topic."""
    return S.checkout_sales(S.price_checkouts(*_pricing_inputs(spark, root)))


def orphan_item_refs(spark: SparkSession, root: str) -> DataFrame:
    """Views and cart adds per item id that resolves to no catalog movie."""
    messages, subjects = _inputs(spark, root, [L.ITEM_VIEW_TOPIC, L.CART_TOPIC])
    views = L.land_topic(messages, subjects, L.ITEM_VIEW_TOPIC)
    adds = L.land_topic(messages, subjects, L.CART_TOPIC)
    latest = C.latest_catalog(read_table(spark, root, "catalog_lines"))
    return S.orphan_item_refs(views, adds, latest)


def catalog_topic_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest published catalog event per movie on the catalog topic."""
    messages, subjects = _inputs(spark, root, [L.CATALOG_TOPIC])
    # Copies share broker time, partition and offset, so the latest pick is the same row.
    events = L.land_topic(messages, subjects, L.CATALOG_TOPIC, keep=("partition", "offset"),
                          extra=("timestamp",), dedupe=False)
    return S.catalog_topic_latest(events)


def movie_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Views, cart adds, priced checkouts, revenue and conversion rates per catalog movie."""
    checkouts, cart_table, latest = _pricing_inputs(spark, root)
    latest = materialize(latest)   # one row per movie, read three times below
    messages, subjects = _inputs(spark, root, [L.ITEM_VIEW_TOPIC, L.CART_TOPIC])
    views = L.land_topic(messages, subjects, L.ITEM_VIEW_TOPIC)
    adds = L.land_topic(messages, subjects, L.CART_TOPIC)
    return S.movie_funnel(views, adds, S.price_checkouts(checkouts, cart_table, latest), latest)


def payment_mix_daily(spark: SparkSession, root: str) -> DataFrame:
    """Checkouts, priced checkouts and revenue per UTC day and payment method as sent."""
    return S.payment_mix_daily(*_pricing_inputs(spark, root))


def cart_abandonment(spark: SparkSession, root: str, limit_hours: float = 24) -> DataFrame:
    """Carts and abandoned carts per movie and day, a cart being abandoned without a checkout in ``limit_hours``."""
    messages, subjects = _inputs(spark, root, [L.CHECKOUT_TOPIC, L.CART_TOPIC])
    checkouts = L.land_topic(messages, subjects, L.CHECKOUT_TOPIC, dedupe=False, only=["cart_id"])
    adds = L.land_topic(messages, subjects, L.CART_TOPIC, extra=("timestamp",), dedupe=False, only=["cart_id", "item_id"])
    filled = S.carts(read_table(spark, root, "stored_carts"), adds, ("item_id", "timestamp"))
    return S.cart_abandonment(filled, checkouts, C.latest_catalog(read_table(spark, root, "catalog_lines")), limit_hours)


def catalog_topic_drift(spark: SparkSession, root: str) -> DataFrame:
    """Movies whose latest published catalog event differs from the current catalog files."""
    return S.catalog_topic_drift(C.latest_catalog(read_table(spark, root, "catalog_lines")),
                                 catalog_topic_latest(spark, root))
