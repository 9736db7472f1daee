"""Referential integrity checks for the gold layer, where foreign keys are not enforced."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from sluicebox.operators.frames import skew_safe_join, union_with_labels


class Relation(NamedTuple):
    """A relationship in which the `child` table references `parent` through `foreign_key`."""

    child: str
    child_id: str
    foreign_key: str
    parent: str


RELATIONS = {
    "order_customer": Relation("orders", "order_id", "customer_id", "customers"),
    "item_order": Relation("items", "order_item_id", "order_id", "orders"),
    "item_product": Relation("items", "order_item_id", "product_id", "products"),
    "payment_order": Relation("payments", "payment_id", "order_id", "orders"),
    "product_vendor": Relation("products", "product_id", "vendor_id", "vendors"),
}


def find_orphans(
    tables: Mapping[str, DataFrame], relations: Mapping[str, Relation] = RELATIONS
) -> DataFrame:
    """Return `relation, child_id, parent_id` for rows whose non-null foreign key has no parent.

    `tables` maps the table names used in `relations` to their active or current rows.
    """

    def find_relation_orphans(relation: Relation) -> DataFrame:
        key = relation.foreign_key
        child_df = (
            tables[relation.child].select(relation.child_id, key).dropna(subset=key)
        )
        orphans_df = skew_safe_join(
            child_df, tables[relation.parent].select(key), [key], "left_anti"
        )
        return orphans_df.selectExpr(
            f"{relation.child_id} AS child_id", f"string({key}) AS parent_id"
        )

    return union_with_labels(
        {name: find_relation_orphans(rel) for name, rel in relations.items()},
        "relation",
    )
