"""How well the effects model would have predicted each month's reviews from what had arrived before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import schema as S
from revlens.operators import effects as E
from revlens.operators.joins import attach
from revlens.plans.models import DEFAULT_PENALTY, FIVE_KEY, MODEL_KEYS
from revlens.plans.reviews import ReviewTables
from revlens.session import stage, work_dir

KEYS = [MODEL_KEYS[k] for k in FIVE_KEY]


def _month(day: Column) -> Column:
    return F.trunc(day, "month")


def monthly_backtest(spark: SparkSession, data_dir: str, lam: float = DEFAULT_PENALTY) -> DataFrame:
    """``(month, n_train, n_scored, rmse, baseline_rmse)`` for each month in which reviews are dated.

    A month's model is trained on the reviews that had arrived before it began (UTC) and aren't dated in it or later, and predicts all reviews
    dated in it, however late they arrived.  The reviews are summed once, by the first month that may train on them; a month's model is
    fitted on the running sums up to it, so reviews that arrive later never change an earlier month.
    """
    rt = ReviewTables.of(spark, data_dir)
    folder = work_dir(spark, "backtest")
    months = [r[0] for r in rt.prepared.select(_month(F.col(S.REVIEW_DAY))).where(F.col(S.REVIEW_DAY).isNotNull()).distinct().collect()]
    months = sorted(months)
    arrived = F.to_utc_timestamp(S.INGESTED_AT, F.current_timezone()).cast("date")
    usable = F.add_months(_month(F.greatest(arrived, F.col(S.REVIEW_DAY))), 1)
    first = F.size(F.filter(F.lit(months) if months else F.array().cast("array<date>"), lambda m: m < usable))
    rows = rt.prepared.select(S.SCORE, *KEYS, first.alias("_since"))
    mu = E.training_mean(rows, S.SCORE) or 0.0
    chain = list(range(len(KEYS)))
    sums = stage(E.level_sums(rows, S.SCORE, KEYS, E.chain_pairs([chain]), mu, "_since").table.withColumn("since", F.col("grp")), f"{folder}/level_sums")

    totals = {r["since"]: (r["n"], r["s"]) for r in sums.where(F.col("part") == "total").select("since", "n", "s").collect()}
    history, n, s = [], 0, 0.0
    for p, month in enumerate(months):
        more_n, more_s = totals.get(p, (0, 0.0))
        n, s = n + more_n, s + more_s
        history.append((month, p, n, mu + s / n if n else mu))
    grid = E.EffectGrid(mu, KEYS, [lam] * len(months), [h[3] for h in history], sums, folder)

    known = spark.createDataFrame(history, "month date, p int, n_train long, mean double").where("n_train > 0")
    scored = rt.prepared.select(S.SCORE, *KEYS, _month(F.col(S.REVIEW_DAY)).alias("month"))
    scored = scored.join(F.broadcast(known), "month")
    prediction = F.col("mean")
    for k, (key, table) in enumerate(zip(KEYS, grid.fit_chain(chain) if months else [])):
        effects = table.select(F.col(E.LEVEL).alias(f"_level{k}"), F.col("effects").alias(f"_effects{k}"))
        scored = attach(scored, effects, E.as_level(scored[key]).eqNullSafe(F.col(f"_level{k}")), materialize=False)
        prediction = prediction + F.coalesce(F.get(f"_effects{k}", F.col("p")), F.lit(0.0))
    root_mean = lambda error: F.sqrt(F.avg(error * error))
    return scored.groupBy("month", "n_train").agg(
        F.count(F.lit(1)).alias("n_scored"),
        root_mean(F.col(S.SCORE) - prediction).alias("rmse"),
        root_mean(F.col(S.SCORE) - F.col("mean")).alias("baseline_rmse"),
    )
