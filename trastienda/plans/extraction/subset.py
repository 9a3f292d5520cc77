"""Build a small, deterministic sample of the shop in which orders and lines belong to the sampled users."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.operators.joins import MAX_BROADCAST_KEYS
from trastienda.operators.selection import top_n_rows, limit_per_key, sample_rows
from trastienda.runtime import materialize
from trastienda.schema import CATEGORIES, LINES, ORDERS, PRODUCTS, USERS
from trastienda.sources.dataset import Shop


@dataclass(frozen=True)
class SubsetLimits:
    """Row limits for each table and the seed used to sample users."""

    seed: str = "42"
    users: int = 500
    orders_per_user: int = 2
    orders: int = 500
    lines: int = 500
    products: int = 120
    categories: int = 15


def linked_subset(shop: Shop, limits: SubsetLimits) -> dict[str, DataFrame]:
    """Return the sampled rows keyed by table name, with their rank in ``posicion``.

    Child rows are ranked by parent rank and then by their own ID, so a limit may truncate the last parent's children.
    Products and categories are limited to their first page, regardless of which ones the sampled lines reference.
    """
    users = materialize(sample_rows(shop.users, USERS.key, limits.users, limits.seed))
    user_orders = _join_parent_ranks(shop.orders, users, USERS.key, limits.users)
    first_orders = limit_per_key(
        user_orders, [USERS.key], [ORDERS.key], limits.orders_per_user
    )
    orders = materialize(
        top_n_rows(first_orders, ["parent_rank", ORDERS.key], limits.orders)
    )
    order_lines = _join_parent_ranks(shop.lines, orders, ORDERS.key, limits.orders)
    return {
        CATEGORIES.name: top_n_rows(
            shop.categories, [CATEGORIES.key], limits.categories
        ),
        PRODUCTS.name: top_n_rows(shop.products, [PRODUCTS.key], limits.products),
        USERS.name: users,
        ORDERS.name: orders,
        LINES.name: top_n_rows(order_lines, ["parent_rank", LINES.key], limits.lines),
    }


def _join_parent_ranks(
    children: DataFrame, parents: DataFrame, join_key: str, max_parents: int
) -> DataFrame:
    ranks = parents.selectExpr(join_key, "posicion AS parent_rank")
    return children.join(
        F.broadcast(ranks) if max_parents <= MAX_BROADCAST_KEYS else ranks, join_key
    )
