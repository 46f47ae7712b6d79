"""Rating-model jobs: baselines, sequential effects models, penalty tuning,
holdout validation and the second, unpenalised effects system.

All tuned models share one fit of every penalty of the grid (see
:mod:`revlens.operators.effects`); the fit is made once per session and data
folder and its effect tables are kept as parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revlens import schema as S
from revlens.operators import effects as E
from revlens.operators.joins import small_side
from revlens.operators.splits import TEST, TRAIN, VALIDATION
from revlens.plans.common import SPLIT_CTE
from revlens.plans.reviews import ReviewTables, kept
from revlens.session import stage, work_dir

# Keys of the effects models, in the order models add them.
HOTEL, ACTIVITY, DAY, CITY, CONTINENT, NATIONALITY = range(6)
MODEL_KEYS = [S.HOTEL_NAME, S.ACTIVITY, S.REVIEW_DAY, S.CITY, S.CONTINENT, S.NATIONALITY]

# Tuned models: each adds one key to the one before; m7_bis swaps continent for nationality.
TUNED_MODELS = {
    "m3": [HOTEL],
    "m4": [HOTEL, ACTIVITY],
    "m5": [HOTEL, ACTIVITY, DAY],
    "m6": [HOTEL, ACTIVITY, DAY, CITY],
    "m7": [HOTEL, ACTIVITY, DAY, CITY, CONTINENT],
    "m7_bis": [HOTEL, ACTIVITY, DAY, CITY, NATIONALITY],
}
FIVE_KEY = TUNED_MODELS["m7_bis"]
CONTINENT_MODEL = TUNED_MODELS["m7"]

# Penalties 0, 0.25, ..., 20.
PENALTIES = [i * 0.25 for i in range(81)]
DEFAULT_PENALTY = 5.0

# The second system: reviewer activity, day count and stored total as categories.
SECOND_KEYS = [S.ACTIVITY, S.N_DAYS, S.STORED_TOTAL]
SECOND_MODELS = {"s2_m2": [0], "s2_m3": [0, 1], "s2_m4": [0, 1, 2]}


def _rows(rt: ReviewTables) -> DataFrame:
    return rt.split_rows(TRAIN, TEST)


@kept
def _fitted_grid(rt: ReviewTables, lambdas: tuple[float, ...]) -> E.EffectGrid:
    return E.fit_effect_grid(_rows(rt), S.SCORE, MODEL_KEYS, list(TUNED_MODELS.values()), lambdas, work_dir(rt.spark, "effects"), "split", TRAIN)


def effect_grid(rt: ReviewTables, lambdas: list[float] = PENALTIES) -> E.EffectGrid:
    """The fitted grid of the tuned models; with penalties of the full grid, always that one."""
    return _fitted_grid(rt, tuple(PENALTIES if set(lambdas) <= set(PENALTIES) else lambdas))


def _effect_rows(grid: E.EffectGrid, chain: list[int], lam: float) -> DataFrame:
    parts = [
        t.select(
            F.lit(pos + 1).alias("key_index"),
            F.lit(grid.keys[j]).alias("key_name"),
            E.LEVEL,
            "effect",
            F.col("n_train").cast("long").alias("n_train"),
        )
        for pos, (j, t) in enumerate(zip(chain, grid.at(chain, lam)))
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Baselines ---------------------------------------------------------------------

def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the training mean for every test review and score it (model m1)."""
    rt = ReviewTables.of(spark, data_dir)
    mu = E.training_mean(rt.train, S.SCORE)
    err = F.col(S.SCORE) - F.lit(mu)
    return rt.test.agg(
        F.sqrt(F.avg(err * err)).alias("rmse"), F.count(F.lit(1)).alias("n_scored")
    ).select(F.lit("m1").alias("model"), F.lit(mu).cast("double").alias("mu"), "rmse", "n_scored")


def _hotel_effect(rt: ReviewTables, lam: float) -> DataFrame:
    mu = E.training_mean(rt.train, S.SCORE)
    return rt.train.groupBy(S.HOTEL_NAME).agg(
        (F.sum(F.col(S.SCORE) - F.lit(mu)) / (F.count(F.lit(1)) + F.lit(float(lam)))).alias("effect"),
        F.count(F.lit(1)).alias("n_train"),
    )


def hotel_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hotel's mean deviation of training scores from the training mean."""
    return _hotel_effect(ReviewTables.of(spark, data_dir), 0.0)


def regularized_hotel_effect(spark: SparkSession, data_dir: str, lam: float = DEFAULT_PENALTY) -> DataFrame:
    """Hotel effects shrunk towards zero: the deviation sum over (reviews + penalty)."""
    return _hotel_effect(ReviewTables.of(spark, data_dir), lam)


def hotel_effect_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the plain hotel-effect model (m2) on the test reviews."""
    rt = ReviewTables.of(spark, data_dir)
    mu = E.training_mean(rt.train, S.SCORE)
    effects = small_side(_hotel_effect(rt, 0.0).select(F.col(S.HOTEL_NAME).alias(E.LEVEL), "effect"))
    scored = E.predict(rt.test, mu, [(S.HOTEL_NAME, effects)])
    err = F.col(S.SCORE) - F.col("prediction")
    return scored.agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.count(F.lit(1)).alias("n_scored")).select(
        F.lit("m2").alias("model"), "rmse", "n_scored"
    )


# Sequential effects ----------------------------------------------------------------

def sequential_effects(spark: SparkSession, data_dir: str, lam: float = DEFAULT_PENALTY) -> DataFrame:
    """The five-key model's effect of every level seen in train, fitted key after key."""
    grid = effect_grid(ReviewTables.of(spark, data_dir), [lam])
    return _effect_rows(grid, FIVE_KEY, lam)


def hotel_address_effects(spark: SparkSession, data_dir: str, lam: float = DEFAULT_PENALTY) -> DataFrame:
    """The five-key model's effects with hotels told apart by address, so two hotels of one name have their own."""
    rt = ReviewTables.of(spark, data_dir)
    rows = _rows(rt).withColumn(S.HOTEL_ADDRESS, F.trim(S.HOTEL_ADDRESS))
    keys = [S.HOTEL_ADDRESS, *(MODEL_KEYS[k] for k in FIVE_KEY[1:])]
    chain = list(range(len(keys)))
    grid = E.fit_effect_grid(rows, S.SCORE, keys, [chain], [lam], work_dir(spark, "address-effects"), "split", TRAIN)
    return _effect_rows(grid, chain, lam)


def continent_model_effects(spark: SparkSession, data_dir: str, lam: float = DEFAULT_PENALTY) -> DataFrame:
    """The model whose fifth key is the reviewer continent; no continent is one level."""
    grid = effect_grid(ReviewTables.of(spark, data_dir), [lam])
    return _effect_rows(grid, CONTINENT_MODEL, lam)


def predict_additive(spark: SparkSession, data_dir: str, lam: float = DEFAULT_PENALTY) -> DataFrame:
    """Predictions of the five-key model for the test and validation reviews."""
    rt = ReviewTables.of(spark, data_dir)
    grid = effect_grid(rt, [lam])
    tables = grid.at(FIVE_KEY, lam)
    rows = rt.split_rows(TEST, VALIDATION).select(S.REVIEW_ID, "split", *MODEL_KEYS)
    out = E.predict(rows, grid.mu, [(MODEL_KEYS[j], t) for j, t in zip(FIVE_KEY, tables)])
    return out.select(S.REVIEW_ID, "split", "prediction", "n_unseen")


# Tuning -------------------------------------------------------------------------------

@kept
def _sweep(rt: ReviewTables) -> DataFrame:
    grid = effect_grid(rt, PENALTIES)
    sse = E.grid_sse(grid, TUNED_MODELS, TEST)
    table = sse.select(
        "model",
        F.col("lam").alias("lambda"),
        E.rmse_from_sse(F.col("sse"), F.col("n_scored")).alias("rmse"),
    )
    return stage(table, f"{rt.root}/lambda_sweep")


def lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of every tuned model at each penalty from 0 to 20 in steps of 0.25."""
    return _sweep(ReviewTables.of(spark, data_dir))


def _best(sweep: DataFrame) -> DataFrame:
    order = Window.partitionBy("model").orderBy(F.round("rmse", 9).asc_nulls_last(), F.col("lambda").asc())
    return sweep.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1).drop("_r")


@kept
def _tuned(rt: ReviewTables) -> DataFrame:
    spark = rt.spark
    mu = E.training_mean(rt.train, S.SCORE)
    err = F.col(S.SCORE) - F.lit(mu)
    m1 = rt.test.agg(F.sqrt(F.avg(err * err)).alias("test_rmse")).select(
        F.lit(1).alias("step"), F.lit("m1").alias("model"), F.lit("").alias("keys"),
        F.lit(None).cast("double").alias("best_lambda"), "test_rmse",
    )
    sweep = _sweep(rt)
    m2 = sweep.where((F.col("model") == "m3") & (F.col("lambda") == 0.0)).select(
        F.lit(2).alias("step"), F.lit("m2").alias("model"), F.lit(S.HOTEL_NAME).alias("keys"),
        F.col("lambda").alias("best_lambda"), F.col("rmse").alias("test_rmse"),
    )
    steps = spark.createDataFrame(
        [(3 + n, m, ",".join(MODEL_KEYS[j] for j in chain)) for n, (m, chain) in enumerate(TUNED_MODELS.items())],
        "step int, model string, keys string",
    )
    tuned = _best(sweep).join(steps, "model").select(
        "step", "model", "keys", F.col("lambda").alias("best_lambda"), F.col("rmse").alias("test_rmse")
    )
    return stage(m1.unionByName(m2).unionByName(tuned), f"{rt.root}/tuned_models")


def tuned_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every effects model tuned on the test set, beside the mean and plain hotel baselines."""
    return _tuned(ReviewTables.of(spark, data_dir))


def continent_model_effects_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the reviewer's continent or nationality is the better fifth key, each model at its tuned penalty."""
    rt = ReviewTables.of(spark, data_dir)
    n_scored = rt.test.count()
    return _tuned(rt).where(F.col("model").isin("m7", "m7_bis")).select(
        "model", F.element_at(F.split("keys", ","), -1).alias("fifth_key"), "best_lambda", "test_rmse",
        F.lit(n_scored).cast("long").alias("n_scored"),
    )


@kept
def final_model(rt: ReviewTables) -> tuple[float, float, list[tuple[str, DataFrame]]]:
    """The five-key model at its tuned penalty: the penalty, the training mean and each key's written effects."""
    lam = _tuned(rt).where(F.col("model") == "m7_bis").first()["best_lambda"]
    grid = effect_grid(rt, PENALTIES)
    effects = [
        (MODEL_KEYS[j], stage(t, f"{rt.root}/final_model/effects_{MODEL_KEYS[j]}"))
        for j, t in zip(FIVE_KEY, grid.at(FIVE_KEY, lam))
    ]
    return (lam, grid.mu, effects)


@kept
def _holdout(rt: ReviewTables) -> DataFrame:
    lam, mu, effects = final_model(rt)
    rows = rt.validation.select(S.REVIEW_ID, S.SCORE, *MODEL_KEYS)
    scored = E.predict(rows, mu, effects)
    err = F.col(S.SCORE) - F.col("prediction")
    result = scored.agg(
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.count(F.lit(1)).alias("n_scored"),
        F.count_if(F.col("n_unseen") > 0).alias("n_unseen"),
    ).select(
        F.lit("final").alias("model"), F.lit("validation").alias("eval_split"),
        F.lit(float(lam)).alias("lambda"), "rmse", "n_scored", "n_unseen",
    )
    return stage(result, f"{rt.root}/final_model/validation_score")


def holdout_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-key model at its tuned penalty, fitted on train, scored once on validation."""
    return _holdout(ReviewTables.of(spark, data_dir))


TAG_MODELS = {"m7_bis": list(range(len(FIVE_KEY))), "m7_bis_tags": list(range(len(FIVE_KEY) + 2))}


@kept
def _tag_model(rt: ReviewTables) -> DataFrame:
    path = f"{rt.root}/tag_model"
    keys = [*(MODEL_KEYS[k] for k in FIVE_KEY), S.TRIP, S.PARTY]
    rows = rt.split_rows(TRAIN, TEST, VALIDATION)
    grid = E.fit_effect_grid(rows, S.SCORE, keys, list(TAG_MODELS.values()), PENALTIES, path, "split", TRAIN)

    def errors(split: str) -> DataFrame:
        rmse = E.rmse_from_sse(F.col("sse"), F.col("n_scored")).alias("rmse")
        return E.grid_sse(grid, TAG_MODELS, split).select("model", F.col("lam").alias("lambda"), rmse)

    best = stage(_best(errors(TEST)).withColumnRenamed("rmse", "test_rmse"), f"{path}/best")
    lam = best.where(F.col("model") == "m7_bis_tags").first()["lambda"]
    for key, table in list(zip(keys, grid.at(TAG_MODELS["m7_bis_tags"], lam)))[-2:]:
        stage(table, f"{path}/tuned_{key}")
    scored = best.join(errors(VALIDATION), ["model", "lambda"]).select(
        "model", F.col("lambda").alias("best_lambda"), "test_rmse", F.col("rmse").alias("validation_rmse")
    )
    return stage(scored, f"{path}/errors")


def trip_tag_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the kind of trip and the travel party improve the five-key model.

    Both models are tuned on test and scored on validation from one set of sums per level.
    The tuned effects of trip and party are written beside the other model tables.
    """
    return _tag_model(ReviewTables.of(spark, data_dir))


# Second system ----------------------------------------------------------------------------

@kept
def _second_grid(rt: ReviewTables) -> E.EffectGrid:
    return E.fit_effect_grid(
        _rows(rt), S.SCORE, SECOND_KEYS, [SECOND_MODELS["s2_m4"]], [0.0],
        f"{rt.root}/second-system", "split", TRAIN,
    )


def second_system_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised sequential effects of activity, day count and stored total as categories."""
    grid = _second_grid(ReviewTables.of(spark, data_dir))
    return _effect_rows(grid, SECOND_MODELS["s2_m4"], 0.0)


def second_system(rt: ReviewTables) -> tuple[float, list[tuple[str, DataFrame]]]:
    """The second system's full model: the training mean and each key's effects."""
    grid = _second_grid(rt)
    return grid.mu, list(zip(SECOND_KEYS, grid.at(SECOND_MODELS["s2_m4"], 0.0)))


def second_system_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second system's nested models scored on test, and the full one on validation."""
    rt = ReviewTables.of(spark, data_dir)
    grid = _second_grid(rt)
    tables = grid.at(SECOND_MODELS["s2_m4"], 0.0)
    rows = rt.split_rows(TEST, VALIDATION).select("split", S.SCORE, *SECOND_KEYS)
    preds = {}
    for name, chain in SECOND_MODELS.items():
        p = E.predict(rows, grid.mu, [(SECOND_KEYS[j], tables[j]) for j in chain], out_col="prediction")
        preds[name] = p.select("split", S.SCORE, "prediction").withColumn("model", F.lit(name))
    union = preds["s2_m2"].unionByName(preds["s2_m3"]).unionByName(preds["s2_m4"])
    err = F.col(S.SCORE) - F.col("prediction")
    scores = union.groupBy("model", "split").agg(
        F.sqrt(F.avg(err * err)).alias("rmse"), F.count(F.lit(1)).alias("n_scored")
    )
    keep = (F.col("split") == TEST) | ((F.col("model") == "s2_m4") & (F.col("split") == VALIDATION))
    return scores.where(keep).select("model", F.col("split").alias("eval_split"), "rmse", "n_scored")


# Reference SQL ----------------------------------------------------------------------------
# The statements below restate the models the direct way, one residual pass per
# key over the rows with the penalty grid joined on, and are used to test the jobs.

_MODEL_BASE = f""",
d AS (SELECT e.*, s.split FROM enriched e JOIN splits s USING (review_id)),
tr AS (SELECT * FROM d WHERE split = 'train'),
mu_t AS (SELECT avg(reviewer_score) AS mu FROM tr)"""


def _fit_sql(model: str, keys: list[str], lam_sql: str) -> str:
    levels = ", ".join(f"CAST(tr.{k} AS VARCHAR) AS l{i}" for i, k in enumerate(keys))
    parts = [
        f"{model}_lam AS (SELECT {lam_sql} AS lam)",
        f"{model}_x0 AS (SELECT tr.review_id, {levels}, l.lam, tr.reviewer_score - mu_t.mu AS r "
        f"FROM tr, mu_t, {model}_lam l)",
    ]
    for i in range(len(keys)):
        parts.append(
            f"{model}_b{i} AS (SELECT l{i} AS level, lam, sum(r) / (count(*) + lam) AS effect, "
            f"count(*) AS n_train FROM {model}_x{i} GROUP BY l{i}, lam)"
        )
        parts.append(
            f"{model}_x{i + 1} AS (SELECT x.* REPLACE (x.r - b.effect AS r) FROM {model}_x{i} x "
            f"JOIN {model}_b{i} b ON b.level IS NOT DISTINCT FROM x.l{i} AND b.lam = x.lam)"
        )
    return ",\n".join(parts)


def _predict_sql(model: str, keys: list[str], rows: str) -> str:
    joins = "\n".join(
        f"LEFT JOIN {model}_b{i} b{i} ON b{i}.level IS NOT DISTINCT FROM CAST(h.{k} AS VARCHAR) AND b{i}.lam = l.lam"
        for i, k in enumerate(keys)
    )
    pred = " + ".join(f"coalesce(b{i}.effect, 0)" for i in range(len(keys)))
    unseen = " + ".join(f"CAST(b{i}.effect IS NULL AS INTEGER)" for i in range(len(keys)))
    return (
        f"{model}_p AS (SELECT h.review_id, h.split, h.reviewer_score, l.lam, mu_t.mu + {pred} AS prediction, "
        f"{unseen} AS n_unseen FROM {rows} h, mu_t, {model}_lam l\n{joins})"
    )


_GRID_SQL = "CAST(unnest(range(0, 81)) AS DOUBLE) * 0.25e0"


def _effects_table_sql(keys: list[str], lam: str) -> str:
    from revlens.plans.common import ENRICHED_SPLIT_CTE

    rows = "\nUNION ALL\n".join(
        f"SELECT {i + 1} AS key_index, '{k}' AS key_name, level, effect, n_train FROM m_b{i}"
        for i, k in enumerate(keys)
    )
    return f"WITH {ENRICHED_SPLIT_CTE}{_MODEL_BASE},\n{_fit_sql('m', keys, lam)}\n{rows}"


def _tuned_sql_parts() -> tuple[str, str]:
    from revlens.plans.common import ENRICHED_SPLIT_CTE

    ctes = [f"te AS (SELECT * FROM d WHERE split = 'test')"]
    sweeps = []
    for name, chain in TUNED_MODELS.items():
        keys = [MODEL_KEYS[j] for j in chain]
        ctes.append(_fit_sql(name, keys, _GRID_SQL))
        ctes.append(_predict_sql(name, keys, "te"))
        sweeps.append(
            f"SELECT '{name}' AS model, lam AS lambda, sqrt(avg((reviewer_score - prediction) ^ 2)) AS rmse "
            f"FROM {name}_p GROUP BY lam"
        )
    head = f"WITH {ENRICHED_SPLIT_CTE}{_MODEL_BASE},\n" + ",\n".join(ctes)
    return head, "\nUNION ALL\n".join(sweeps)


_TUNED_HEAD, _SWEEP_BODY = _tuned_sql_parts()

LAMBDA_SWEEP_SQL = f"{_TUNED_HEAD}\n{_SWEEP_BODY}"

TUNED_MODELS_SQL = f"""{_TUNED_HEAD},
sweep AS ({_SWEEP_BODY}),
best AS (SELECT model, "lambda", rmse, row_number() OVER (PARTITION BY model ORDER BY round(rmse, 9), "lambda") AS r FROM sweep),
steps AS (SELECT * FROM (VALUES {", ".join(f"({3 + n}, '{m}', '{','.join(MODEL_KEYS[j] for j in c)}')" for n, (m, c) in enumerate(TUNED_MODELS.items()))}) v(step, model, keys))
SELECT 1 AS step, 'm1' AS model, '' AS keys, CAST(NULL AS DOUBLE) AS best_lambda,
       (SELECT sqrt(avg((te.reviewer_score - mu_t.mu) ^ 2)) FROM te, mu_t) AS test_rmse
UNION ALL
SELECT 2, 'm2', 'hotel_name', 0.0, (SELECT rmse FROM sweep WHERE model = 'm3' AND "lambda" = 0)
UNION ALL
SELECT steps.step, steps.model, steps.keys, best."lambda", best.rmse FROM best JOIN steps USING (model) WHERE r = 1"""

SEQUENTIAL_EFFECTS_SQL = _effects_table_sql([MODEL_KEYS[j] for j in FIVE_KEY], "5.0e0")
CONTINENT_MODEL_EFFECTS_SQL = _effects_table_sql([MODEL_KEYS[j] for j in CONTINENT_MODEL], "5.0e0")
SECOND_SYSTEM_EFFECTS_SQL = _effects_table_sql(SECOND_KEYS, "0.0e0")


def _predict_additive_sql() -> str:
    from revlens.plans.common import ENRICHED_SPLIT_CTE

    keys = [MODEL_KEYS[j] for j in FIVE_KEY]
    return (
        f"WITH {ENRICHED_SPLIT_CTE}{_MODEL_BASE},\nho AS (SELECT * FROM d WHERE split IN ('test', 'validation')),\n"
        f"{_fit_sql('m', keys, '5.0e0')},\n{_predict_sql('m', keys, 'ho')}\n"
        "SELECT review_id, split, prediction, n_unseen FROM m_p"
    )


PREDICT_ADDITIVE_SQL = _predict_additive_sql()


CHOSEN_PENALTY_SQL = f"""{_TUNED_HEAD},
sweep AS ({_SWEEP_BODY}),
chosen AS (SELECT "lambda" FROM (SELECT "lambda", row_number() OVER (ORDER BY round(rmse, 9), "lambda") AS r
           FROM sweep WHERE model = 'm7_bis') WHERE r = 1)"""


def _holdout_sql() -> str:
    keys = [MODEL_KEYS[j] for j in FIVE_KEY]
    return f"""{CHOSEN_PENALTY_SQL},
va AS (SELECT * FROM d WHERE split = 'validation'),
{_predict_sql('m7_bis', keys, 'va').replace('m7_bis_p AS', 'vp AS')}
SELECT 'final' AS model, 'validation' AS eval_split, (SELECT "lambda" FROM chosen) AS "lambda",
       sqrt(avg((reviewer_score - prediction) ^ 2)) AS rmse, count(*) AS n_scored,
       count(*) FILTER (WHERE n_unseen > 0) AS n_unseen
FROM vp WHERE lam = (SELECT "lambda" FROM chosen)"""


HOLDOUT_VALIDATION_SQL = _holdout_sql()


def _second_validation_sql() -> str:
    from revlens.plans.common import ENRICHED_SPLIT_CTE

    ctes = [f"ho AS (SELECT * FROM d WHERE split IN ('test', 'validation'))"]
    ctes.append(_fit_sql("s", SECOND_KEYS, "0.0e0"))
    selects = []
    for name, chain in SECOND_MODELS.items():
        keys = [SECOND_KEYS[j] for j in chain]
        ctes.append(_predict_sql("s", keys, "ho").replace("s_p AS", f"{name}_p AS"))
        selects.append(
            f"SELECT '{name}' AS model, split AS eval_split, sqrt(avg((reviewer_score - prediction) ^ 2)) AS rmse, "
            f"count(*) AS n_scored FROM {name}_p GROUP BY split"
        )
    body = "\nUNION ALL\n".join(selects)
    return (
        f"WITH {ENRICHED_SPLIT_CTE}{_MODEL_BASE},\n" + ",\n".join(ctes)
        + f"\nSELECT * FROM ({body}) WHERE eval_split = 'test' OR model = 's2_m4'"
    )


SECOND_SYSTEM_VALIDATION_SQL = _second_validation_sql()


def _simple_sql(body: str) -> str:
    from revlens.plans.common import SPLIT_CTE

    return f"""WITH {SPLIT_CTE},
d AS (SELECT c.*, s.split FROM clean c JOIN splits s USING (review_id)),
tr AS (SELECT * FROM d WHERE split = 'train'),
te AS (SELECT * FROM d WHERE split = 'test'),
mu_t AS (SELECT avg(reviewer_score) AS mu FROM tr){body}"""


MEAN_BASELINE_SQL = _simple_sql(
    "\nSELECT 'm1' AS model, mu, sqrt(avg((reviewer_score - mu) ^ 2)) AS rmse, count(*) AS n_scored FROM te, mu_t GROUP BY mu"
)
HOTEL_EFFECT_SQL = _simple_sql(
    "\nSELECT hotel_name, avg(reviewer_score - mu) AS effect, count(*) AS n_train FROM tr, mu_t GROUP BY hotel_name"
)
REGULARIZED_HOTEL_EFFECT_SQL = _simple_sql(
    "\nSELECT hotel_name, sum(reviewer_score - mu) / (count(*) + 5) AS effect, count(*) AS n_train FROM tr, mu_t GROUP BY hotel_name"
)
HOTEL_EFFECT_RMSE_SQL = _simple_sql(
    """, he AS (SELECT hotel_name, avg(reviewer_score - mu) AS effect FROM tr, mu_t GROUP BY hotel_name)
SELECT 'm2' AS model, sqrt(avg((te.reviewer_score - mu_t.mu - coalesce(he.effect, 0)) ^ 2)) AS rmse, count(*) AS n_scored
FROM te CROSS JOIN mu_t LEFT JOIN he ON he.hotel_name IS NOT DISTINCT FROM te.hotel_name"""
)

CONTINENT_MODEL_EFFECTS_RMSE_SQL = f"""WITH tuned AS ({TUNED_MODELS_SQL}), held_out AS (WITH {SPLIT_CTE} SELECT split FROM splits)
SELECT model, string_split(keys, ',')[-1] AS fifth_key, best_lambda, test_rmse,
       (SELECT count(*) FROM held_out WHERE split = 'test') AS n_scored
FROM tuned WHERE model IN ('m7', 'm7_bis')"""
