"""Forecasts of delivered revenue per category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.runtime import materialize
from trastienda.schema import MONEY_SUM

# The moving-average window for a category's level, and the weight of its seasonal factor versus the shop-wide one.
LEVEL_MONTHS = 6
OWN_SEASON_WEIGHT = 0.3


def revenue_forecast(sales: DataFrame, cutoff: date, horizon: int) -> DataFrame:
    """Forecast ``horizon`` months, at most twelve, from the month of ``cutoff`` on, given the category report.

    A forecast is the category's recent level, which carries its trend, times a seasonal factor: how the same month
    a year ago stood to the level before it. One category's factor is noisy, so it is blended with that of the whole
    shop. Without a year of history the factor is 1. ``actual`` is shown beside the forecast and never feeds it.
    """
    if not 1 <= horizon <= 12:
        raise ValueError("The horizon must be from 1 to 12 months.")
    start_month = f"DATE'{cutoff.replace(day=1)}'"
    series = materialize(
        sales.selectExpr(
            "categoria", "ingresos", f"int(months_between(mes, {start_month})) AS step"
        )
        .groupBy("categoria")
        .agg(
            F.expr("map_from_entries(collect_list(struct(step, ingresos))) AS revenue"),
            F.expr("int(count_if(step < 0)) AS history_months"),
            F.expr(f"{_level_expr(before=0)} AS level"),
            F.expr(f"{_level_expr(before=-12)} AS old_level"),
        )
        .filter("history_months > 0")
        .selectExpr("*", f"explode(sequence(0, {horizon - 1})) AS step")
        .selectExpr(
            "* EXCEPT (revenue)",
            f"CAST(coalesce(revenue[step], 0) AS {MONEY_SUM}) AS actual",
            "IF(old_level > 0, greatest(double(revenue[step - 12]), 0), NULL) AS year_ago",
        )
    )
    shop_seasonality = series.groupBy("step").agg(
        F.expr("coalesce(try_divide(sum(year_ago), sum(old_level)), 1) AS shop_factor")
    )
    category_factor = "coalesce(try_divide(year_ago, old_level), shop_factor)"
    return series.join(shop_seasonality, "step").selectExpr(
        "categoria",
        f"add_months({start_month}, step) AS mes",
        "history_months",
        "actual",
        f"level * (shop_factor + {OWN_SEASON_WEIGHT} * ({category_factor} - shop_factor)) AS forecast",
    )


def _level_expr(before: int) -> str:
    """Build SQL for the trailing mean revenue before a month offset, excluding months that predate the category."""
    total = f"sum(double(ingresos)) FILTER (WHERE step BETWEEN {before - LEVEL_MONTHS} AND {before - 1})"
    return f"greatest({total} / least({LEVEL_MONTHS}, greatest({before} - min(step), 1)), 0)"
