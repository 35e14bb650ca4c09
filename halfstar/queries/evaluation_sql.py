"""DuckDB SQL reference implementations of the evaluation queries. Each penalty is fitted separately at row level."""

from halfstar.queries.common_sql import (
    DEVELOPMENT,
    RATINGS_WITH_FEATURES,
    FIVE_FACTORS,
    HOLDOUT,
    RATINGS,
    TWO_FACTORS,
    VALIDATION,
    best_score_sql,
    effect_table,
    features_sql,
    is_covered_sql,
    leaderboard_sql,
    model,
    predictions_sql,
    score_curve_sql,
)

_RMSE = "sqrt(avg((rating - prediction) ^ 2))"
_FOLD = (
    "CAST('0x' || left(md5(concat_ws('|', 1, user_id, movie_id, ts)), 8) AS BIGINT) % 5"
)
_FIVE_FACTOR_CURVE = score_curve_sql(
    RATINGS_WITH_FEATURES, features_sql(VALIDATION), FIVE_FACTORS
)

BASELINE_SCORES = " UNION ALL ".join(
    f"""SELECT '{name}' AS model_name, {prediction} AS guess, count(*) AS n_scored, sqrt(avg((rating - {prediction}) ^ 2)) AS rmse
        FROM {VALIDATION} WHERE {is_covered_sql(RATINGS)}"""
    for name, prediction in (
        ("mean", f"(SELECT avg(rating) FROM {RATINGS})"),
        ("constant", "CAST(2.5 AS DOUBLE)"),
    )
)

STRICT_RMSE = model(RATINGS_WITH_FEATURES, FIVE_FACTORS) + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS split_name, count(*) AS n_covered, count(*) - count(prediction) AS n_missing,
           if(count(*) = count(prediction), {_RMSE}, NULL) AS rmse, {_RMSE} AS rmse_known
    FROM {predictions_sql(features_sql(source), FIVE_FACTORS)} WHERE {is_covered_sql(RATINGS)}"""
    for name, source in (("validation", VALIDATION), ("holdout", HOLDOUT))
)

STAGEWISE_SCORES = model(
    RATINGS_WITH_FEATURES, FIVE_FACTORS, "SELECT 3 AS lam"
) + " UNION ALL ".join(
    f"""
    SELECT {n_factors} AS n_factors, (SELECT {_RMSE} FROM {predictions_sql(RATINGS_WITH_FEATURES, FIVE_FACTORS[:n_factors])}) AS train_rmse,
           count(*) AS n_scored,
           sqrt(avg((rating - mu{"".join(f" - {factor}_effect" for factor in FIVE_FACTORS[:n_factors])}) ^ 2)) AS validation_rmse
    FROM {predictions_sql(features_sql(VALIDATION), FIVE_FACTORS)} WHERE prediction IS NOT NULL"""
    for n_factors in range(len(FIVE_FACTORS) + 1)
)

ERROR_BY_SUPPORT = f"""
{model(RATINGS, TWO_FACTORS, "SELECT unnest([0, 3]) AS lam")},
support AS (
    SELECT movie_id, (SELECT max(1 << power) FROM range(40) AS powers(power) WHERE 1 << power <= n) AS support_from
    FROM movie_id_fit WHERE lam = 0)
SELECT support_from, count(*) FILTER (lam = 0) AS n_scored,
       sqrt(avg((rating - prediction) ^ 2) FILTER (lam = 0)) AS rmse_plain,
       sqrt(avg((rating - prediction) ^ 2) FILTER (lam = 3)) AS rmse_shrunk
FROM {predictions_sql(VALIDATION, TWO_FACTORS)} JOIN support USING (movie_id) WHERE prediction IS NOT NULL GROUP BY support_from"""

SWEEP_TWO_FACTOR = f"SELECT * FROM {score_curve_sql(RATINGS, VALIDATION, TWO_FACTORS)}"

SWEEP_FIVE_FACTOR = f"SELECT * FROM {_FIVE_FACTOR_CURVE}"

_FOLD_CURVES = " UNION ALL ".join(
    score_curve_sql(
        f"(FROM folded WHERE fold <> {fold})",
        f"(FROM folded WHERE fold = {fold})",
        TWO_FACTORS,
    )
    for fold in range(5)
)

CROSS_VALIDATE_PENALTY = f"""
WITH folded AS MATERIALIZED (SELECT *, {_FOLD} AS fold FROM {RATINGS}),
pooled AS MATERIALIZED (
    SELECT lam, CAST(sum(n_scored) AS BIGINT) AS n_scored, sqrt(sum(n_scored * rmse ^ 2) / sum(n_scored)) AS rmse
    FROM ({_FOLD_CURVES}) GROUP BY lam)
SELECT *, lam = (SELECT lam FROM {best_score_sql("pooled")}) AS is_best FROM pooled"""

TRAIN_FINAL_MODEL = f"""
{model(features_sql(DEVELOPMENT), FIVE_FACTORS, f"SELECT lam FROM {best_score_sql(_FIVE_FACTOR_CURVE)}", mean_of=RATINGS)}
SELECT * FROM {effect_table(FIVE_FACTORS)}"""

HOLDOUT_EVALUATION = f"""
WITH curve AS MATERIALIZED {score_curve_sql(features_sql(DEVELOPMENT), features_sql(HOLDOUT), FIVE_FACTORS, mean_of=RATINGS)},
choices AS (
    SELECT 'holdout_best' AS choice, * FROM {best_score_sql("curve")}
    UNION ALL SELECT 'validation_best', * FROM curve WHERE lam = (SELECT lam FROM {best_score_sql(_FIVE_FACTOR_CURVE)}))
SELECT *, coalesce(rmse < 0.8649, false) AS meets_target FROM choices"""

MODEL_LEADERBOARD = leaderboard_sql(
    RATINGS_WITH_FEATURES, features_sql(VALIDATION), features_sql(HOLDOUT)
)


def _stage_residuals_cte(factor: str, previous_cte: str) -> str:
    """Build a ``without_<factor>`` CTE: ``previous_cte`` residuals minus the factor's effect for each ``cutoff``."""
    return f"""without_{factor} AS (
        SELECT * REPLACE (error - coalesce(sum(error) FILTER (fitted) OVER same, 0)
                          / (count(*) FILTER (fitted) OVER same + 3) AS error),
               bool_or(fitted) OVER same AS {factor}_known
        FROM {previous_cte} WINDOW same AS (PARTITION BY cutoff, {factor}))"""


YEARLY_BACKTEST = f"""
WITH replayed AS (
    SELECT *, rating_year < cutoff AS fitted
    FROM {RATINGS_WITH_FEATURES}
    JOIN (SELECT DISTINCT rating_year AS cutoff FROM {RATINGS_WITH_FEATURES}) ON rating_year <= cutoff),
without_mean AS (
    SELECT *, deviation AS error
    FROM (SELECT *, rating - avg(rating) FILTER (fitted) OVER (PARTITION BY cutoff) AS deviation FROM replayed)),
{", ".join(_stage_residuals_cte(factor, f"without_{previous_stage}") for previous_stage, factor in zip(("mean", *FIVE_FACTORS), FIVE_FACTORS))}
SELECT cutoff AS rating_year, count(*) FILTER (fitted) AS n_fitted, count(*) FILTER (NOT fitted) AS n_rows,
       sqrt(avg(error ^ 2) FILTER (NOT fitted)) AS rmse, sqrt(avg(deviation ^ 2) FILTER (NOT fitted)) AS rmse_mean,
       count(*) FILTER (known) AS n_known, sqrt(avg(error ^ 2) FILTER (known)) AS rmse_known
FROM (SELECT *, NOT fitted AND user_id_known AND movie_id_known AS known FROM without_release_year)
GROUP BY cutoff HAVING bool_or(fitted)"""
