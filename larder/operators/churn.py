"""Which customers are about to stop buying, learnt from those who did."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.customers import whole_days
from larder.session import stored


def customer_snapshots(tx: DataFrame, days: int = 90, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Recency, frequency and spend of each customer at the latest sale ('now') and ``days`` earlier ('past').

    Past rows say whether the customer has bought since (``churned``) and belong to 'train' or 'test' by a
    hash of the customer. One pass over the transactions serves both snapshots.
    """
    ends = tx.agg(F.max("timestamp").alias("now")).withColumn("past", F.col("now") - F.expr(f"INTERVAL {days} DAY"))
    timed = tx.crossJoin(F.broadcast(ends))

    def until(end: str):
        seen = F.col("timestamp") <= F.col(end)
        return F.struct(
            F.lit(end).alias("snapshot"),
            whole_days(F.max(F.when(seen, F.col("timestamp"))), F.first(end)).cast("int").alias("recency"),
            F.count(F.when(seen, 1)).alias("frequency"),
            F.coalesce(F.sum(F.when(seen, F.col("total_price"))), F.lit(0.0)).alias("monetary"),
            whole_days(F.min(F.when(seen, F.col("timestamp"))), F.first(end)).cast("int").alias("known_days"),
        )

    both = timed.groupBy("customer_id").agg(
        F.array(until("now"), until("past")).alias("_at"), (F.max("timestamp") <= F.first("past")).cast("int").alias("_gone")
    )
    rows = both.select("customer_id", "_gone", F.inline("_at")).where("frequency > 0")
    past = F.col("snapshot") == "past"
    drawn = F.pmod(F.xxhash64(F.lit(seed), "customer_id"), F.lit(10_000)) < int(test_share * 10_000)
    rows = rows.select("snapshot", "customer_id", "recency", "frequency", "monetary", "known_days", "_gone")
    return rows.withColumns(
        {"churned": F.when(past, F.col("_gone")), "split": F.when(past, F.when(drawn, "test").otherwise("train"))}
    ).drop("_gone")


def churn_risk(snapshots: DataFrame) -> DataFrame:
    """Adds ``churn_probability``, learnt from the train rows; NULL where they all churned or none did."""
    usual_gap = F.col("known_days") / F.col("frequency")
    signals = {
        "_quiet": F.log1p("recency"),
        "_often": F.log1p("frequency"),
        "_spent": F.log1p(F.greatest("monetary", F.lit(0.0))),
        "_known": F.log1p("known_days"),
        "_overdue": F.log1p(F.col("recency") / (usual_gap + 1)),
    }
    rows = stored(snapshots.withColumns(signals), "churn-rows")
    train = rows.where("split = 'train'")
    result = [c for c in snapshots.columns if c != "known_days"]
    if train.select("churned").distinct().count() < 2:
        return rows.select(*result, F.lit(None).cast("double").alias("churn_probability"))
    learner = LogisticRegression(labelCol="churned", regParam=0.001)
    model = Pipeline(stages=[VectorAssembler(inputCols=list(signals), outputCol="features"), learner]).fit(train)
    return model.transform(rows).select(*result, vector_to_array("probability")[1].alias("churn_probability"))


def churn_metrics(scored: DataFrame) -> DataFrame:
    """How well the probabilities order the test customers: their number, churn rate and ROC area."""
    test = scored.where("split = 'test' and churn_probability is not null")
    about = test.agg(F.count("*").alias("n"), F.avg("churned").alias("churn_rate"), F.avg("churn_probability").alias("mean_probability"))
    both = test.select("churned").distinct().count() == 2
    area = BinaryClassificationEvaluator(labelCol="churned", rawPredictionCol="churn_probability", numBins=0).evaluate(test) if both else None
    return about.withColumn("roc_auc", F.lit(area).cast("double"))
