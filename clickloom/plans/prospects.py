"""Users likely to pay soon, learned from what users did before they paid.

Time before the day of the forecast is cut into periods as long as the
forecast.  Each past period is an example: what users had done before it, and
whether they paid in it.  The latest one is kept out of the learning and tells
how well the scores single out the payers.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.columns import id_list, text_date
from clickloom.session import cut_lineage
from clickloom.sources.actions import action_kind

KINDS = ("search", "click", "order", "pay")
# Past periods to learn from, besides the one kept out.
LEARN_PERIODS = 12


def _examples(actions: DataFrame, as_of: str, horizon_days: int) -> DataFrame:
    """One row per user and period that the user was seen before: ``features``
    of the time before it, and whether the user ``paid`` in it.  Period -1
    starts with ``as_of``, period 0 ends before it, and so on into the past."""
    kind = action_kind(F.col("click_category_id"), id_list("order_category_ids"), id_list("pay_category_ids"),
                       F.col("search_keyword"))
    before = F.datediff(F.lit(as_of).cast("date"), text_date("date"))
    dated = actions.select("user_id", before.alias("before"), kind.alias("kind")).where("before > 0")
    periods = (dated.groupBy("user_id", F.floor((F.col("before") - 1) / horizon_days).alias("period"))
               .agg(*(F.count_if(F.col("kind") == k).alias(k) for k in KINDS)))
    # A user's periods fit one row: with a week each there are 52 a year.
    users = periods.groupBy("user_id").agg(F.collect_list(F.struct("period", *KINDS)).alias("history"))
    rows = users.withColumn("period", F.explode(F.sequence(F.lit(-1), F.lit(LEARN_PERIODS))))

    def total(kind: str, when) -> Column:
        return F.aggregate(F.filter("history", lambda h: when(h.period - F.col("period"))), F.lit(0).cast("long"),
                           lambda n, h: n + h[kind])

    last = [total(k, lambda ago: ago == 1) for k in KINDS]
    earlier = [total(k, lambda ago: ago > 1) for k in KINDS]
    since = F.array_min(F.filter(F.transform("history", lambda h: h.period - F.col("period")), lambda ago: ago > 0))
    features = F.array(*((n > 0).cast("double") for n in last), *(F.log1p(n) for n in last + earlier),
                       F.log(since.cast("double")))
    return (rows.where(since.isNotNull())
            .select("user_id", "period", array_to_vector(features).alias("features"),
                    (total("pay", lambda ago: ago == 0) > 0).cast("double").alias("paid")))


def likely_buyers(actions: DataFrame, as_of: str, horizon_days: int = 7) -> tuple[DataFrame, DataFrame]:
    """The chance of each user seen before ``as_of`` to pay within
    ``horizon_days`` from then on, and a report on the scores.

    The report has one row: how many users and payers the period before
    ``as_of`` had, the share of pairs of a payer and another user that the
    scores put in the right order (null if one of both is missing), and the
    mean score.  Without a past period to learn from, every score is 0.
    """
    examples = cut_lineage(_examples(actions, as_of, horizon_days))
    learns = examples.where("period > 0")
    if learns.isEmpty():
        scored = examples.withColumn("score", F.lit(0.0))
    else:
        model = LogisticRegression(labelCol="paid", regParam=1e-4, maxIter=50).fit(learns)
        scored = model.transform(examples).withColumn("score", vector_to_array("probability")[1])
    tested = scored.where("period = 0")
    report = tested.agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col("paid") == 1).alias("payers"),
                        F.avg("score").alias("mean_score"))
    counts = report.first()
    ordered = None
    if 0 < counts.payers < counts.users:
        ordered = BinaryClassificationEvaluator(labelCol="paid", rawPredictionCol="score").evaluate(tested)
    return (scored.where("period = -1").select("user_id", "score"),
            report.withColumn("pairs_in_order", F.lit(ordered).cast("double")))
