"""Per-key least-squares linear regression with prediction intervals.

Each model is derived from a few sums that Spark partially aggregates before the shuffle, so a key may have any number
of rows. Squares, sums and coefficients are each rounded to two decimal places before further use. A statistic that is
undefined for a degenerate key, such as the slope when x is constant, is null and does not affect other keys.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.logic import ColumnOrName, as_column, is_true, present
from cohortflow.functions.numeric import (
    decimal_literal,
    to_fixed_decimal,
    fixed_from_double,
    fixed_ratio,
    from_hundredths,
    to_hundredths,
    truncating_divide,
)
from cohortflow.operators.columns import evaluate_once
from cohortflow.operators.joins import broadcast_if_small

SUM_COLUMNS = ["sum_x", "sum_y", "sum_x2", "sum_y2", "sum_xy"]
LINE_COLUMNS = ["n", "mean_x", "mean_y", *SUM_COLUMNS, "alpha", "beta", "rho"]

# The widest decimal type for inputs that keeps their products exact, and the widest type for sums.
_POINT_TYPE = "decimal(18,2)"
_SUM_TYPE = "decimal(38,2)"

# A sum of squared deviations below this fraction of the sum of squares is rounding error and is treated as zero.
_ZERO_SPREAD = 1e-12


def _sum_terms(x: Column, y: Column) -> dict[str, Column]:
    """Return one point's contribution to each regression sum."""
    return {
        "sum_x": x,
        "sum_y": y,
        "sum_x2": F.round(x * x, 2),
        "sum_y2": F.round(y * y, 2),
        "sum_xy": x * y,
    }


def _solve_coefficients(
    sums_df: DataFrame, fallbacks: Mapping[str, Column] | None = None
) -> DataFrame:
    """Add the means, intercept `alpha`, slope `beta` and correlation `rho`, computed from `n` and the sums.

    An estimate from `fallbacks` is used only when one of the statistic's exact terms has overflowed and no other term
    shows that the statistic is undefined.
    """
    n, sx, sy, sxx, syy, sxy = (F.col(name) for name in ["n", *SUM_COLUMNS])
    multiply = F.try_multiply
    subtract = F.try_subtract
    terms_df = sums_df.withColumns(
        {name: F.col(name).cast(_SUM_TYPE) for name in SUM_COLUMNS}
    ).withColumns(
        {
            "_xx": subtract(multiply(n, sxx), F.round(multiply(sx, sx), 2)),
            "_yy": subtract(multiply(n, syy), F.round(multiply(sy, sy), 2)),
            "_xy": subtract(multiply(n, sxy), multiply(sx, sy)),
            "_offset": subtract(multiply(sy, sxx), multiply(sx, sxy)),
        }
    )
    variance_product = F.col("_xx").cast("double") * F.col("_yy").cast("double")
    statistics = {
        "mean_x": fixed_ratio(sx, n),
        "mean_y": fixed_ratio(sy, n),
        "alpha": fixed_ratio("_offset", "_xx"),
        "beta": fixed_ratio("_xy", "_xx"),
        "rho": F.when(
            variance_product > 0,
            fixed_from_double(F.col("_xy").cast("double") / F.sqrt(variance_product)),
        ),
    }
    if fallbacks:
        x_may_vary = ~is_true(F.col("_xx") == 0)
        scale_factor = F.lit(1000)
        overflowed = {
            "mean_x": sx.isNull(),
            "mean_y": sy.isNull(),
            "alpha": ~present("_xx", multiply("_offset", scale_factor)) & x_may_vary,
            "beta": ~present("_xx", multiply("_xy", scale_factor)) & x_may_vary,
            "rho": ~present("_xx", "_yy", "_xy") & ~is_true(F.least("_xx", "_yy") <= 0),
        }
        statistics = {
            name: F.coalesce(
                expr, F.when(overflowed[name], fixed_from_double(fallbacks[name]))
            )
            for name, expr in statistics.items()
        }
    rounded_sums = {name: to_fixed_decimal(name) for name in SUM_COLUMNS}
    return terms_df.withColumns({**statistics, **rounded_sums}).drop(
        "_xx", "_yy", "_xy", "_offset"
    )


def linear_model(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Fit one linear model per key to the rows with non-null `x` and `y`, returning the keys and `LINE_COLUMNS`.

    If exact arithmetic would need more than 38 digits, a statistic falls back to centred sums in double precision.
    A column is therefore null only if the statistic is undefined for the key or overflows the column's type.
    """
    decimal_x, decimal_y = (F.col(name).try_cast(_POINT_TYPE) for name in (x, y))
    raw_x, raw_y = (F.col(name).cast("double") for name in (x, y))
    n = F.count("*")
    sums = {
        name: F.when(F.count(term) == n, F.try_sum(term))
        for name, term in _sum_terms(decimal_x, decimal_y).items()
    }
    fallbacks = {
        "mean_x": F.avg(raw_x),
        "mean_y": F.avg(raw_y),
        **_centred_regression_aggregates(raw_x, raw_y),
    }
    aggregates = {
        "n": n,
        **sums,
        **{f"_{name}": expr for name, expr in fallbacks.items()},
    }

    grouped = df.where(present(x, y)).groupBy(*keys)
    sums_df = grouped.agg(*(expr.alias(name) for name, expr in aggregates.items()))
    return _solve_coefficients(
        sums_df, {name: F.col(f"_{name}") for name in fallbacks}
    ).select(*keys, *LINE_COLUMNS)


def _centred_regression_aggregates(
    x: ColumnOrName, y: ColumnOrName
) -> dict[str, Column]:
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    covariance = F.covar_pop(x, y)
    beta = F.when(x_varies, F.try_divide(covariance, F.var_pop(x)))
    rho = F.when(
        x_varies & y_varies,
        F.try_divide(covariance, F.sqrt(F.var_pop(x) * F.var_pop(y))),
    )
    return {"alpha": F.avg(y) - beta * F.avg(x), "beta": beta, "rho": rho}


def fit_unrounded_model(
    df: DataFrame, keys: Sequence[str], x: str, y: str
) -> DataFrame:
    """Fit one linear model per key at full precision, returning `n`, `alpha`, `beta` and `rho`."""
    statistics = (
        expr.alias(name) for name, expr in _centred_regression_aggregates(x, y).items()
    )
    return (
        df.dropna(subset=[x, y])
        .groupBy(*keys)
        .agg(F.count("*").alias("n"), *statistics)
    )


def margin_flag(
    y: ColumnOrName,
    low: ColumnOrName = "interval_low",
    high: ColumnOrName = "interval_high",
) -> Column:
    """Return 'LOW' or 'HIGH' for a value strictly outside its interval, otherwise null."""
    y = as_column(y)
    return F.when(y < as_column(low), "LOW").when(y > as_column(high), "HIGH")


def _prediction_error_factor(squared_deviation: Column) -> Column:
    """Return the ratio of the prediction standard error to the residual one, given x's squared deviation."""
    return F.sqrt(
        1
        + 1 / F.col("n")
        + F.try_divide(squared_deviation.cast("double"), F.col("ssx").cast("double"))
    )


def _standard_error() -> Column:
    return F.when(
        F.col("n") > 2, F.sqrt(F.col("ssr").cast("double") / (F.col("n") - 2))
    )


def _predict(x: Column) -> Column:
    return F.col("alpha") + F.col("beta") * x


def squared(value: Column) -> Column:
    """Square a value, rounding both the input and the result to two decimal places."""
    value = to_fixed_decimal(value)
    return to_fixed_decimal(value * value)


def _train_sum(term_fn: Callable[[Column, Column], Column]) -> Column:
    """Sum `term_fn(x, y)` over a series' training points; null if there are none. `y` and terms are in hundredths."""
    total = F.aggregate(
        "_train",
        F.lit(0).cast("bigint"),
        lambda acc, point: acc + term_fn(point["x"], point["y"]),
    )
    return from_hundredths(total)


def _squared_hundredths(value: Column) -> Column:
    return truncating_divide(value * value + 50, 100)


def fit_series(series_df: DataFrame) -> DataFrame:
    """Fit a model to each series' `train` array using the same rules as `linear_model`, without a shuffle.

    Adds `LINE_COLUMNS`, the sum of squared residuals `ssr`, the sum of squared x deviations `ssx` and the standard
    error `se_estimate`. All are null for a series with no training points.
    """

    def to_integer_point(point: Column) -> Column:
        return F.struct(
            point["x"].cast("bigint").alias("x"), to_hundredths(point["y"]).alias("y")
        )

    sums = {
        "n": F.array_size("_train").cast("bigint"),
        "sum_x": _train_sum(lambda x, y: x * 100),
        "sum_y": _train_sum(lambda x, y: y),
        "sum_x2": _train_sum(lambda x, y: x * x * 100),
        "sum_y2": _train_sum(lambda x, y: _squared_hundredths(y)),
        "sum_xy": _train_sum(lambda x, y: x * y),
    }
    sums_of_squares = {
        "ssr": _train_sum(
            lambda x, y: _squared_hundredths(y - F.col("_alpha") - F.col("_beta") * x)
        ),
        "ssx": _train_sum(lambda x, y: _squared_hundredths(x * 100 - F.col("_mean_x"))),
    }
    prepared_df = series_df.withColumn(
        "_train", F.when(F.size("train") > 0, F.transform("train", to_integer_point))
    )
    models_df = _solve_coefficients(prepared_df.withColumns(sums))
    coefficients = {
        f"_{name}": to_hundredths(name) for name in ("alpha", "beta", "mean_x")
    }
    return (
        evaluate_once(models_df, **coefficients)
        .withColumns(sums_of_squares)
        .withColumn("se_estimate", fixed_from_double(_standard_error()))
        .drop("_train", *coefficients)
    )


def interval_bounds(critical_value: Column) -> dict[str, Column]:
    """Return the interval bounds: `predicted` plus or minus `critical_value` standard errors."""
    margin = critical_value * F.col("se_prediction")
    return {
        "interval_low": to_fixed_decimal(F.col("predicted") - margin),
        "interval_high": to_fixed_decimal(F.col("predicted") + margin),
    }


def add_prediction_interval(
    fitted_df: DataFrame, x: ColumnOrName, critical_value: float
) -> DataFrame:
    """Add `predicted`, `se_prediction`, `interval_low` and `interval_high` at `x` to the result of `fit_series`."""
    x = as_column(x)
    se_prediction = F.col("se_estimate").cast("double") * _prediction_error_factor(
        squared(x - F.col("mean_x"))
    )
    predictions_df = fitted_df.withColumns(
        {
            "predicted": to_fixed_decimal(_predict(x)),
            "se_prediction": fixed_from_double(se_prediction),
        }
    )
    return predictions_df.withColumns(interval_bounds(decimal_literal(critical_value)))


def _moments(x: str, y: str) -> dict[str, Column]:
    """Return aggregates for fitting a model on rounded points and computing its errors on the unrounded points.

    All are integers or decimals, so they are independent of row order, and subtracting one subject's moments from the
    group's gives exactly the moments of the remaining subjects.
    """
    raw_x = F.col(x).cast("double")
    raw_y = F.col(y).cast("double")
    raw_terms = {
        "_x": raw_x,
        "_y": raw_y,
        "_x2": raw_x * raw_x,
        "_y2": raw_y * raw_y,
        "_x_y": raw_x * raw_y,
    }
    return {
        "n": F.count("*"),
        **{
            name: F.sum(term)
            for name, term in _sum_terms(
                fixed_from_double(raw_x), fixed_from_double(raw_y)
            ).items()
        },
        **{
            name: F.sum(term.cast("decimal(36,18)")).cast("decimal(36,18)")
            for name, term in raw_terms.items()
        },
    }


def _solve_moments(moments_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the coefficients, `ssx` and `ssr` from the moments, avoiding a second pass over the data."""
    n, x, y, xx, yy, xy, mean_x, alpha, beta = (
        F.col(name).cast("double")
        for name in ["n", "_x", "_y", "_x2", "_y2", "_x_y", "mean_x", "alpha", "beta"]
    )
    ssx = xx - 2 * mean_x * x + n * mean_x * mean_x
    ssr = (
        yy
        - 2 * (alpha * y + beta * xy)
        + n * alpha * alpha
        + 2 * alpha * beta * x
        + beta * beta * xx
    )
    return _solve_coefficients(moments_df).select(
        *keys,
        *LINE_COLUMNS,
        F.when(ssx > _ZERO_SPREAD * xx, ssx).alias("ssx"),
        F.when(ssr < 0, 0.0).otherwise(ssr).alias("ssr"),
    )


def _score_rows(df: DataFrame, x: str, y: str, critical_value: float) -> DataFrame:
    raw_x = F.col(x).cast("double")
    deviation = raw_x - F.col("mean_x")
    standard_errors = {
        "se_estimate": _standard_error(),
        "se_prediction": _standard_error()
        * _prediction_error_factor(deviation * deviation),
    }
    predicted = F.col("predicted")
    margin = critical_value * F.col("se_prediction")
    return (
        df.withColumns({"predicted": _predict(raw_x), **standard_errors})
        .withColumns(
            {"interval_low": predicted - margin, "interval_high": predicted + margin}
        )
        .withColumn("margin_flag", margin_flag(y))
    )


def score_against_group(
    df: DataFrame,
    keys: Sequence[str],
    x: str,
    y: str,
    critical_value: float,
    train: Column | None = None,
) -> DataFrame:
    """Fit one model per key, on the rows matching `train` if given, and flag rows outside their prediction interval.

    Fitting uses points rounded to two decimal places; predictions and intervals are unrounded. Null keys get no model.
    """
    training_df = (df if train is None else df.where(train)).dropna(subset=[x, y])
    moments_df = training_df.groupBy(*keys).agg(
        *(moment.alias(name) for name, moment in _moments(x, y).items())
    )
    models_df = broadcast_if_small(_solve_moments(moments_df, keys))
    return _score_rows(df.join(models_df, list(keys), "left"), x, y, critical_value)


def score_leave_one_out(
    df: DataFrame,
    keys: Sequence[str],
    subject_col: str,
    x: str,
    y: str,
    critical_value: float,
) -> DataFrame:
    """Like `score_against_group`, but score each subject against a model fitted to the other subjects of its key.

    No refitting is needed: each model is derived by subtracting the subject's moments from the key's totals.
    """
    subject_keys = [*keys, subject_col]
    moments = _moments(x, y)
    subject_moments_df = (
        df.dropna(subset=[x, y])
        .groupBy(*subject_keys)
        .agg(*(moment.alias(name) for name, moment in moments.items()))
    )
    totals_df = subject_moments_df.groupBy(*keys).agg(
        *(
            F.sum(name)
            .cast(subject_moments_df.schema[name].dataType)
            .alias(f"all{name}")
            for name in moments
        )
    )
    leave_one_out_df = subject_moments_df.join(
        broadcast_if_small(totals_df), list(keys)
    ).select(
        *subject_keys,
        *((F.col(f"all{name}") - F.col(name)).alias(name) for name in moments),
    )
    models_df = _solve_moments(leave_one_out_df.where(F.col("n") > 0), subject_keys)
    return _score_rows(df.join(models_df, subject_keys, "left"), x, y, critical_value)
