"""Small tables behind a dashboard: ranked leaders, hourly demand and the choices of list filters."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenlytics.functions.measures import dec


def top_fillings_by_hour(by_hour: DataFrame, k: int = 6) -> DataFrame:
    """Hourly orders and quantity of the ``k`` fillings ordered most over the whole day."""
    leaders = by_hour.groupBy("filling").agg(F.sum("qty").alias("_q")).orderBy(F.desc("_q"), "filling").limit(k)
    return by_hour.join(F.broadcast(leaders.select("filling")), "filling").select("pickup_hour", "filling", "orders", "qty")


def _board(report: DataFrame, board: str, name: str, rating: Column, order: list[Column], k: int) -> DataFrame:
    place = F.row_number().over(Window.orderBy(*order))
    leaders = report.orderBy(*order).limit(k)
    return leaders.select(F.lit(board).alias("board"), place.cast("int").alias("pos"), F.col(name).alias("name"), "orders",
                          "qty", "sales", rating.cast("string").alias("rating"))


def management_leaderboards(fillings: DataFrame, branches: DataFrame, products: DataFrame) -> DataFrame:
    """The leading fillings, branches and products of the management reports, ranked from 1."""
    most = lambda *names: [F.desc(n) for n in names]
    return (_board(fillings, "fillings", "filling", F.col("tier"), [*most("qty", "sales"), F.col("filling")], 12)
            .unionByName(_board(branches, "branches", "branch", F.lit(None), [F.col("sales_rank"), F.col("orders_rank"), F.col("branch")], 12))
            .unionByName(_board(products, "products", "product", F.col("segment"), [*most("sales", "qty"), F.col("product")], 20)))


def work_list_filters(queue: DataFrame, actions: DataFrame) -> DataFrame:
    """The values that each filter of the production queue and the action list offers, in display order."""
    def facet(rows: DataFrame, view: str, name: str, value: Column, order: Column) -> DataFrame:
        found = rows.select(value.alias("value"), order.alias("_order")).groupBy("value").agg(F.min("_order").alias("_order"))
        place = F.row_number().over(Window.orderBy(F.asc_nulls_last("_order"), "value"))
        return found.select(F.lit(view).alias("view"), F.lit(name).alias("facet"), "value", place.cast("int").alias("pos"))

    none = F.lit(0)
    facets = [facet(queue, "queue", "hour_range", F.col("hour_range"), F.col("pickup_hour"))]
    facets += [facet(queue, "queue", c, F.col(c), none) for c in ("branch", "status")]
    facets += [facet(actions, "actions", c, F.col(c), none) for c in ("branch", "priority")]
    facets.append(facet(actions.select(F.explode("actions").alias("reason")), "actions", "reason", F.col("reason"), none))
    return reduce(DataFrame.unionByName, facets)


def week_ahead_demand(main_items: DataFrame, first_day: dt.date, weeks: int = 8) -> DataFrame:
    """For the seven days from ``first_day``: what each branch has booked of a product and filling, and the
    mean quantity of the same weekday over the ``weeks`` before.

    A past line counts for one day of the week only, so one aggregation gives both figures.
    """
    first = F.lit(first_day)
    day = F.date_add(first, F.pmod(F.datediff("pickup_date", first), F.lit(7)).cast("int"))
    near = main_items.where(F.col("pickup_date").between(F.lit(first_day - dt.timedelta(7 * weeks)), F.lit(first_day + dt.timedelta(6))))
    qty = lambda which: dec(F.coalesce(F.sum(F.when(which, F.col("qty"))), F.lit(0)))
    booked = F.col("pickup_date") >= first
    return near.groupBy(day.alias("day"), "branch", "product", "filling").agg(
        qty(booked).alias("booked_qty"), (qty(~booked).cast("double") / weeks).alias("usual_qty")).withColumnRenamed("day", "pickup_date")


def follow_up_board(actions: DataFrame) -> DataFrame:
    """Per branch and state: actions, urgent ones, those with a phone, and their orders."""
    return actions.groupBy("branch", "state").agg(
        F.count("*").alias("actions"), F.count_if(F.col("priority").isin("critical", "high")).alias("urgent"),
        F.count_if(F.coalesce(F.col("phone"), F.lit("")) != "").alias("with_phone"),
        F.count_distinct("order_key").alias("orders"))
