"""Check that approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import connect_duckdb, collect_rows
from trastienda.definitions import sql_definition
from trastienda.plans.estimates.queries import (
    approx_active_customers,
    approx_category_reach,
    approx_ticket_quantiles,
)


@pytest.fixture(params=["odd rows", "large enough to be inexact"])
def data_dir(request, odd_dir, data_root):
    return odd_dir if request.param == "odd rows" else str(data_root / "sf0.1")


def assert_counts_close(estimated, exact, exact_columns):
    assert len(estimated) == len(exact)
    for estimated_row, exact_row in zip(sorted(estimated), sorted(exact)):
        assert estimated_row[:exact_columns] == exact_row[:exact_columns]
        assert estimated_row[exact_columns:] == pytest.approx(
            exact_row[exact_columns:], rel=0.05, abs=2
        )


def test_category_reach(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT categoria, periodo, count(*), count(DISTINCT usuario_id), count(DISTINCT pedido_id)
        FROM (
            SELECT *, unnest([strftime(mes, '%Y-%m'), strftime(mes, '%Y'), 'all']) AS periodo
            FROM ({sql_definition("delivered_lines")})
        )
        GROUP BY ALL""")
    assert_counts_close(
        collect_rows(approx_category_reach(spark, data_dir)),
        exact.fetchall(),
        exact_columns=3,
    )


def test_active_customers(spark, data_dir):
    daily_buyers = (
        connect_duckdb(data_dir)
        .sql("SELECT fecha_pedido, list(usuario_id) FROM pedidos GROUP BY ALL")
        .fetchall()
    )

    def count_active(end_date, window_days):
        return len(
            set().union(
                *(
                    buyers
                    for day, buyers in daily_buyers
                    if 0 <= (end_date - day).days < window_days
                )
            )
        )

    exact = [
        (
            day,
            len(buyers),
            *(count_active(day, window_days) for window_days in (7, 30, 365)),
        )
        for day, buyers in daily_buyers
    ]
    assert_counts_close(
        collect_rows(approx_active_customers(spark, data_dir)), exact, exact_columns=2
    )


def test_ticket_quantiles(spark, data_dir):
    groups = connect_duckdb(data_dir).sql("""
        SELECT CAST(date_trunc('month', fecha_pedido) AS DATE), pais, list(total ORDER BY total)
        FROM pedidos JOIN usuarios USING (usuario_id)
        GROUP BY ALL""")
    totals_by_group = {
        (month, country): totals for month, country, totals in groups.fetchall()
    }
    for month, country, n, *estimates in collect_rows(
        approx_ticket_quantiles(spark, data_dir)
    ):
        totals = totals_by_group.pop((month, country))
        assert n == len(totals)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(totals, estimate) + 1
            max_rank = bisect_right(totals, estimate)
            tolerance = 0.005 * n + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * n <= max_rank + tolerance
    assert not totals_by_group
