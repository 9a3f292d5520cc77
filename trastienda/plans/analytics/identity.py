"""Entity resolution: find accounts that likely belong to the same person despite having different emails."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.functions.contacts import normalize_email, normalize_phone
from trastienda.functions.text import full_name
from trastienda.operators.components import group_by_shared_values
from trastienda.operators.joins import skew_join
from trastienda.operators.near_matches import one_edit_pairs
from trastienda.runtime import materialize


def similar_names(users: DataFrame) -> DataFrame:
    """Return same-city user pairs whose full names are within edit distance 1 (case-insensitive, accent-sensitive)."""
    names = users.filter("ciudad IS NOT NULL").select(
        "usuario_id", F.lower("ciudad"), F.lower(full_name("nombre", "apellido"))
    )
    return one_edit_pairs(names.toDF("id", "area", "text")).toDF(
        "usuario_a", "usuario_b", "ciudad", "distance"
    )


def contact_groups(accounts: DataFrame) -> DataFrame:
    """Group accounts into connected components by shared email or phone number.

    Returns each account with its group's lowest id and size. ``accounts`` may contain multiple rows per
    ``usuario_id``. Contacts are normalized before comparison, and emails without ``@`` are ignored.
    """
    accounts = accounts.filter("usuario_id IS NOT NULL").selectExpr(
        "usuario_id AS node", "email", "telefono"
    )
    links = (
        accounts.select(
            "node",
            normalize_email("email").alias("email"),
            normalize_phone("telefono").alias("phone"),
        )
        .selectExpr(
            "node",
            "explode(array(IF(contains(email, '@'), email, NULL), phone)) AS value",
        )
        .filter("value IS NOT NULL")
    )
    labels = group_by_shared_values(materialize(links))
    groups = labels.groupBy("label").agg(
        F.expr("min(node) AS group_id"), F.expr("count(*) AS group_size")
    )
    return (
        accounts.select("node")
        .distinct()
        .join(skew_join(labels, groups, "label"), "node", "left")
        .selectExpr("node", "coalesce(group_id, node)", "coalesce(group_size, 1)")
        .toDF("usuario_id", "group_id", "group_size")
    )
