"""Regional views of the clicks: top products per day and area, and each
area's share of the clicks on a category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.columns import present_id, text_date
from clickloom.operators.ranking import top_n_per_group


def top_products_per_area(actions: DataFrame, cities: DataFrame, products: DataFrame,
                          n: int | None = 3) -> DataFrame:
    """The first ``n`` products by clicks in each (day, area).

    Clicks are first counted per (date, city, product) in every map task, so
    the join with the city table sees one row per such key, not one per
    click.  Rows whose city is not in the city table are dropped; a null area
    is a group of its own.  Product name and brand flag are looked up for the
    ranked rows only (a left join: unknown products keep null names).  Spark
    broadcasts the dimension tables when their measured size is small and
    shuffles them otherwise.
    """
    product = present_id("click_product_id")
    clicks = (actions.where(product.isNotNull())
              .groupBy("date", "city_id", F.col("click_product_id").alias("product_id"))
              .agg(F.count(F.lit(1)).alias("n")))
    areas = cities.select("city_id", "area")
    per_area = (clicks.join(areas, "city_id")
                .groupBy("date", "area", "product_id")
                .agg(F.sum("n").alias("click_count")))
    ranked = top_n_per_group(per_area, ["date", "area"],
                             [F.col("click_count").desc(), F.col("product_id").asc()], n)
    names = products.select("product_id", "product_name", "extend_info")
    return (ranked.join(names, "product_id", "left")
            .select(text_date("date").alias("date"), "area", "product_id", "click_count",
                    "rank", "product_name", "extend_info"))


def area_category_share(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Each sales area's clicks per category and its share of the category.

    ``click_share`` is the area's clicks on the category over the clicks on
    the category in all known areas.  Clicks are counted per (city,
    category) before the join with the city table; rows of unknown cities
    are dropped and a null area is a group of its own.  The per-category
    totals come from a window over at most (areas x categories) rows.
    """
    click = present_id("click_category_id")
    per_city = (actions.where(click.isNotNull())
                .groupBy("city_id", F.col("click_category_id").alias("category_id"))
                .agg(F.count(F.lit(1)).alias("n")))
    per_area = (per_city.join(cities.select("city_id", "area"), "city_id")
                .groupBy("area", "category_id").agg(F.sum("n").alias("click_count")))
    total = F.sum("click_count").over(Window.partitionBy("category_id"))
    return per_area.select("area", "category_id", "click_count",
                           (F.col("click_count") / total).alias("click_share"))
