"""Mean, standard deviation and mean + k * stddev thresholds from exact, mergeable sums.

Every finite amount has the exact decimal form ``(high * 10^15 + units) * 10^scale``. Amounts with
the same ``scale`` and ``high`` form a *band*, summarised by the `MOMENT_COLUMNS` of its units. The
moments are integers, so they merge across partitions, days and micro-batches without rounding, and
an amount of any size can be removed by subtraction. Typical monetary amounts (below 100 billion,
at most four decimal places) share one band; the range of a double bounds the number of others.

Apply `with_moments`, `merge_moments` (as often as needed), `collect_bands`, then `with_statistics`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tallyguard.functions.money import EXACT_AMOUNT_LIMIT, UNIT_SCALE_FACTOR

DEFAULT_STDDEV_MULTIPLIER = 2

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"
BAND_COLUMNS = ("scale", "high")
MOMENT_COLUMNS = {
    "amount_count": "long",
    "unit_sum": _INTEGER_DECIMAL_TYPE,
    "unit_squares": _INTEGER_DECIMAL_TYPE,
}

_MONEY_SCALE = -4
_UNIT_SCALE_FACTOR_SQL = f"{UNIT_SCALE_FACTOR}D"
_BAND_WIDTH = 10**15
# Digits of precision used when comparing bands on a common scale.
_COMMON_SCALE_DIGITS = 34
# Conservative bound on the relative error of a few floating-point operations.
_ROUNDING_MARGIN = "1e-14"


def with_moments(df: DataFrame, amount_col: str = "amount") -> DataFrame:
    """Add `BAND_COLUMNS` and `MOMENT_COLUMNS` for each amount. Null amounts have zero moments."""
    money_units = f"rint({amount_col} * {_UNIT_SCALE_FACTOR_SQL})"
    is_inexact = f"abs({amount_col}) >= {EXACT_AMOUNT_LIMIT}D OR {money_units} / {_UNIT_SCALE_FACTOR_SQL} != {amount_col}"
    mantissa, exponent = (
        f"split_part(string(double({amount_col})), 'E', {i})" for i in (1, 2)
    )
    parsed_scale = f"zeroifnull(try_cast({exponent} AS int)) - length(split_part({mantissa}, '.', 2))"
    digits = f"if({is_inexact}, bigint(replace({mantissa}, '.')), zeroifnull(bigint({money_units})))"
    units = f"cast(_digits % {_BAND_WIDTH} AS decimal(18,0))"
    scale = f"if({is_inexact}, {parsed_scale}, {_MONEY_SCALE})"
    return df.selectExpr("*", f"{scale} AS scale", f"{digits} AS _digits").selectExpr(
        "* EXCEPT (_digits)",
        f"_digits DIV {_BAND_WIDTH} AS high",
        f"bigint({amount_col} IS NOT NULL) AS amount_count",
        f"{units} AS unit_sum",
        f"{units} * {units} AS unit_squares",
    )


def merge_moments(
    moments: DataFrame, key: Sequence[str], *count_cols: str
) -> DataFrame:
    """Sum the moments and any additional ``count_cols`` per ``key`` and band."""
    dtypes = {**MOMENT_COLUMNS, **dict.fromkeys(count_cols, "long")}
    totals = [
        F.expr(f"cast(sum({name}) AS {dtype}) AS {name}")
        for name, dtype in dtypes.items()
    ]
    return moments.groupBy(*key, *BAND_COLUMNS).agg(*totals)


def collect_bands(
    moments: DataFrame, key: Sequence[str], *count_cols: str
) -> DataFrame:
    """Aggregate merged moments per ``key`` into ``bands``, ``amount_count`` and ``count_cols``."""
    bands = F.expr(
        f"sort_array(collect_list(if(amount_count > 0, {_band_struct_sql()}, NULL))) AS bands"
    )
    totals = [
        F.expr(f"sum({name}) AS {name}") for name in ("amount_count", *count_cols)
    ]
    return moments.groupBy(*key).agg(bands, *totals)


def collect_single_band(moments: DataFrame) -> DataFrame:
    """Shuffle-free `collect_bands` for values that all fall in one band, such as counts."""
    return moments.selectExpr("*", f"array({_band_struct_sql()}) AS bands")


def band_set() -> Column:
    """Return an aggregate expression that collects the distinct bands in a group."""
    return F.collect_set(F.struct(*BAND_COLUMNS))


def fill_missing_bands(
    moments: DataFrame, key: Sequence[str], bands_col: str
) -> DataFrame:
    """Merge moments, zero-filling any band in ``bands_col`` that is missing for a key."""
    is_same_band = F.col("_band") == F.struct(*BAND_COLUMNS)
    filled = [
        F.when(is_same_band, F.col(name)).otherwise(0).alias(name)
        for name in MOMENT_COLUMNS
    ]
    return merge_moments(
        moments.withColumn("_band", F.explode(bands_col)).select(
            *key, "_band.*", *filled
        ),
        key,
    )


def moments_over(window: WindowSpec) -> dict[str, Column]:
    """Sum the moments over a window frame within one band. An empty frame yields zeros."""
    return {name: F.zeroifnull(F.sum(name).over(window)) for name in MOMENT_COLUMNS}


def exclude_own_amount(df: DataFrame) -> DataFrame:
    """Subtract each row's ``amount`` from its group-level ``bands`` column (leave-one-out)."""
    is_same_band = " AND ".join(f"b.{name} = {name}" for name in BAND_COLUMNS)
    remaining = ", ".join(
        f"b.{name} - if({is_same_band}, {name}, 0) AS {name}" for name in MOMENT_COLUMNS
    )
    bands = (
        f"transform(bands, b -> struct(b.scale AS scale, b.high AS high, {remaining}))"
    )
    return (
        with_moments(df)
        .withColumn("bands", F.expr(f"filter({bands}, b -> b.amount_count > 0)"))
        .withColumn(
            "amount_count", F.expr("aggregate(bands, 0L, (n, b) -> n + b.amount_count)")
        )
    )


def with_statistics(
    groups: DataFrame, multiplier: int | str = DEFAULT_STDDEV_MULTIPLIER
) -> DataFrame:
    """Add ``mean``, sample ``stddev`` and ``threshold`` = mean + ``multiplier`` * stddev.

    ``groups`` is the output of `collect_bands`, and ``multiplier`` may be a column name. The mean
    is null with no amounts; the other two are null with fewer than two. An amount at or below the
    true threshold never `exceeds` the computed one. The converse holds exactly for typical monetary
    amounts, and otherwise up to the last digits of a double.
    """
    intermediates = {**_money_intermediate_exprs(multiplier), **_common_scale_exprs()}
    result = f"if(_spread IS NULL, {_multi_band_statistics_sql(multiplier)}, {_money_statistics_sql(multiplier)})"
    # The inline() generator stops filter pushdown from duplicating these expressions.
    return groups.selectExpr(
        "*", *[f"{expr} AS {name}" for name, expr in intermediates.items()]
    ).selectExpr(f"* EXCEPT ({', '.join(intermediates)})", f"inline(array({result}))")


def exceeds(value_col: str, threshold_col: str = "threshold") -> Column:
    """Return whether the value is above the threshold, or false if either is null."""
    return F.coalesce(F.col(value_col) > F.col(threshold_col), F.lit(False))


def _band_struct_sql() -> str:
    moment_fields = [
        f"cast({name} AS {dtype}) AS {name}" for name, dtype in MOMENT_COLUMNS.items()
    ]
    return f"struct({', '.join([*BAND_COLUMNS, *moment_fields])})"


def _money_intermediate_exprs(multiplier: int | str) -> dict[str, str]:
    """Build the intermediate SQL expressions for groups of typical monetary amounts.

    ``_spread`` is n * sum(x^2) - sum(x)^2. It is null for other groups or if it overflows 38 digits.
    """
    band = "get(bands, 0)"
    is_money = f"size(bands) = 1 AND {band}.scale = {_MONEY_SCALE} AND {band}.high = 0"
    denominator = f"double(amount_count) * (amount_count - 1) * ({_UNIT_SCALE_FACTOR_SQL} * {_UNIT_SCALE_FACTOR_SQL})"
    return {
        "_sum": f"if({is_money}, {band}.unit_sum, NULL)",
        "_spread": f"""try_subtract(
            try_multiply(amount_count, {band}.unit_squares), try_multiply(_sum, _sum))""",
        "_mean": f"try_divide(double(_sum), amount_count * {_UNIT_SCALE_FACTOR_SQL})",
        "_stddev": f"sqrt(try_divide(double(_spread), {denominator}))",
        "_estimate": f"_mean + {multiplier} * _stddev",
    }


def _money_statistics_sql(multiplier: int | str) -> str:
    """Build the statistics struct, adjusting ``_estimate`` to classify the nearest amount correctly.

    Only that amount x can be misclassified. With gap = n * x - ``_sum``, it exceeds the true
    threshold iff gap > 0 and n * (gap^2 - k^2 * spread) > gap^2, evaluated in integer arithmetic.
    """
    units = f"rint(_estimate * {_UNIT_SCALE_FACTOR_SQL})"
    nearest = f"{units} / {_UNIT_SCALE_FACTOR_SQL}"
    tolerance = f"{_ROUNDING_MARGIN} * (abs(_estimate) + abs(_mean))"
    gap = f"(cast(amount_count AS {_INTEGER_DECIMAL_TYPE}) * bigint({units}) - _sum)"
    gap_squared = f"try_multiply({gap}, {gap})"
    excess = f"try_subtract({gap_squared}, try_multiply({multiplier} * {multiplier}, _spread))"
    return f"""named_struct('mean', _mean, 'stddev', _stddev, 'threshold', CASE
        WHEN _estimate IS NULL OR abs(_estimate - {nearest}) > {tolerance} THEN _estimate
        WHEN {gap} > 0 AND try_multiply(amount_count, {excess}) > {gap_squared}
            THEN {nearest} - least({tolerance}, 0.5D / {_UNIT_SCALE_FACTOR_SQL})
        ELSE {nearest} END)"""


def _common_scale_exprs() -> dict[str, str]:
    """Build SQL to merge bands by count, mean and centred sum of squares, in units of 10^``_base``.

    A band's mean is an integer ``level`` plus a ``fraction``. Levels are subtracted as decimals to
    preserve the exact difference between amounts that differ only in their last digit.
    """
    abs_bound = f"abs(b.high) * {_BAND_WIDTH} + ceil(sqrt(double(b.unit_squares) / b.amount_count))"
    magnitude = f"b.scale + ceil(log10({abs_bound}))"
    rounded_mean = "bigint(round(double(b.unit_sum) / b.amount_count))"
    residual = f"(b.unit_sum - {rounded_mean} * cast(b.amount_count AS {_INTEGER_DECIMAL_TYPE}))"
    digits = f"b.high * {_BAND_WIDTH} + {rounded_mean}"
    shift = f"least(b.scale - _base, {_COMMON_SCALE_DIGITS})"
    centred_squares = f"b.unit_squares - {rounded_mean} * (b.unit_sum + {residual}) - pow({residual}, 2) / b.amount_count"
    mean_offset = "(double(p.level - _parts[0].level) + p.fraction * p.unit)"
    sum_of_squares = _sum_parts_sql(
        f"p.squares * p.unit * p.unit + p.n * pow({mean_offset} - _centre, 2)"
    )
    return {
        "_bands": "if(_spread IS NULL AND amount_count > 0, bands, NULL)",
        "_base": f"array_max(transform(_bands, b -> {magnitude})) - {_COMMON_SCALE_DIGITS}",
        "_parts": f"""transform(_bands, b -> named_struct(
            'n', b.amount_count,
            'level', cast(concat({digits}, 'E', {shift}) AS {_INTEGER_DECIMAL_TYPE}),
            'fraction', double({residual}) / b.amount_count,
            'squares', {centred_squares},
            'unit', pow(10, {shift}),
            'value', double(concat({digits}, 'E', b.scale)),
            'step', pow(10, b.scale)))""",
        "_centre": _sum_parts_sql(f"p.n / amount_count * {mean_offset}"),
        "_deviation": f"sqrt(try_divide({sum_of_squares}, amount_count - 1))",
    }


def _multi_band_statistics_sql(multiplier: int | str) -> str:
    """Build the statistics struct from bands on a common scale.

    The threshold is padded upward by more than its error and converted to a double only once.
    """

    def to_amount_sql(unscaled: str) -> str:
        return f"double(concat({unscaled}, 'E', _base))"

    offset = f"_centre + {multiplier} * _deviation + {_ROUNDING_MARGIN} * (abs(_centre) + _deviation)"
    return f"""named_struct(
        'mean', {_sum_parts_sql("p.n / amount_count * (p.value + p.fraction * p.step)")},
        'stddev', {to_amount_sql(f"cast(_deviation AS {_INTEGER_DECIMAL_TYPE})")},
        'threshold', {to_amount_sql(f"_parts[0].level + cast({offset} AS {_INTEGER_DECIMAL_TYPE})")})"""


def _sum_parts_sql(term: str) -> str:
    return f"aggregate(_parts, 0D, (total, p) -> total + {term})"
