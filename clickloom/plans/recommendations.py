"""Products a user may like, learned from what all users click, order and pay for."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.columns import id_list, present_id
from clickloom.operators.ranking import rank_all, top_n_per_group
from clickloom.session import cut_lineage

# How much one use of a product says about its user's taste.
CLICK_WEIGHT, ORDER_WEIGHT, PAY_WEIGHT = 1.0, 3.0, 5.0

FACTORS = 16
ROUNDS = 8
SEED = 17


def product_uses(actions: DataFrame) -> DataFrame:
    """Weight of each product a user clicked, ordered or paid for.  It grows
    with the logarithm of the uses, so that no bot outweighs everyone else."""
    def weighted(products, weight: float):
        return F.transform(products, lambda p: F.struct(p.alias("product_id"), F.lit(weight).alias("weight")))

    none = F.array().cast("array<bigint>")
    clicked = present_id("click_product_id")
    uses = F.concat(weighted(F.when(clicked.isNotNull(), F.array(clicked)).otherwise(none), CLICK_WEIGHT),
                    weighted(F.coalesce(id_list("order_product_ids"), none), ORDER_WEIGHT),
                    weighted(F.coalesce(id_list("pay_product_ids"), none), PAY_WEIGHT))
    return (actions.select("user_id", F.inline(uses)).groupBy("user_id", "product_id")
            .agg(F.log1p(F.sum("weight")).alias("weight")))


def product_recommendations(actions: DataFrame, n: int = 10) -> DataFrame:
    """``n`` products new to each user, the most promising first.

    Users and products get factors by alternating least squares on implicit
    use.  Spark scores blocks of users against blocks of products and keeps the
    best of each user; a user of m products asks for enough to have ``n`` left
    without them, so the candidates grow with the uses and not with users times
    products.  A user gets fewer than ``n`` only if no other product occurs.
    """
    uses = cut_lineage(product_uses(actions))
    if uses.isEmpty():
        return uses.select("user_id", "product_id", F.col("weight").alias("score"), F.lit(1).alias("rank"))
    # The solver needs ids that fit an int.
    users = rank_all(uses.groupBy("user_id").agg(F.count(F.lit(1)).alias("used")), [F.col("user_id")], "user") \
        .withColumn("user", F.col("user").cast("int"))
    products = rank_all(uses.select("product_id").distinct(), [F.col("product_id")], "product") \
        .withColumn("product", F.col("product").cast("int"))
    numbered = uses.join(users, "user_id").join(products, "product_id").select("user", "product", "weight")
    solver = ALS(userCol="user", itemCol="product", ratingCol="weight", implicitPrefs=True, rank=FACTORS,
                 maxIter=ROUNDS, alpha=10.0, regParam=0.1, seed=SEED)
    model = solver.fit(numbered)

    # Users who used up to 4, 16, 64, ... products ask for so many more.
    asks = F.ceil(F.log(4.0, F.greatest("used", F.lit(4)))).cast("int")
    steps = users.select("user", asks.alias("step"))
    candidates = None
    for step in sorted(r.step for r in steps.select("step").distinct().collect()):
        best = model.recommendForUserSubset(steps.where(F.col("step") == step), n + 4 ** step)
        candidates = best if candidates is None else candidates.unionByName(best)
    fresh = (candidates.select("user", F.inline("recommendations"))
             .join(numbered, ["user", "product"], "left_anti"))
    best = top_n_per_group(fresh, ["user"], [F.desc("rating"), F.col("product")], n)
    return (best.join(users, "user").join(products, "product")
            .select("user_id", "product_id", F.col("rating").cast("double").alias("score"), "rank"))
