"""Tests against an embedded Derby database that runs in the test session's process."""

import pytest

from tests.support import (
    assert_same_rows,
    category,
    make_df,
    collect_rows,
    user,
)
from trastienda.schema import CATEGORIES, USERS
from trastienda.sources.database import Database


@pytest.fixture
def database(spark):
    return Database.from_session(spark)


def test_insert_missing_recovers_from_concurrent_write_conflict(
    spark, database, monkeypatch
):
    categories_df = make_df(spark, "categorias", [category(1, "a"), category(2, "b")])
    database.create_if_absent(CATEGORIES)
    database.insert_missing(CATEGORIES, categories_df.filter("categoria_id = 1"))

    readers = iter([lambda _: categories_df.limit(0), database.read, database.read])
    monkeypatch.setattr(database, "read", lambda table: next(readers)(table))
    database.insert_missing(CATEGORIES, categories_df)
    assert_same_rows(database.read(CATEGORIES), collect_rows(categories_df))


def test_insert_missing_skips_conflict_on_secondary_unique_key(spark, database):
    database.create_if_absent(USERS, all_constraints=True)
    for rows in ([user(1)], [user(2, email=user(1)["email"]), user(3)]):
        database.insert_missing(USERS, make_df(spark, "usuarios", rows))
    assert_same_rows(database.users.select("usuario_id"), [(1,), (3,)])
