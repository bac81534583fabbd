"""Trend of each municipality's monthly job balance, adjusted for seasonality and reporting faults."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    bround,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    greatest,
    lit,
    size,
    sort_array,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from recorte.frames import column
from recorte.functions.codes import (
    is_municipality_code,
    net_jobs,
    is_admission_or_separation,
)
from recorte.functions.periods import is_calendar_month, month_number, year_and_month
from recorte.workspace import broadcast_if_small, materialize

# In a state-month with fewer rows than this, duplicates may be coincidental rather than caused by a repeated load.
MIN_ROWS_PER_LOAD = 20
# A month is an outlier if its volume differs from the rolling median by this factor and this many standard deviations.
FAULT_FACTOR, FAULT_DEVIATIONS = 2, 5
# Number of movements in a calendar month at which municipal and national seasonality are weighted equally.
SEASONAL_PRIOR_WEIGHT = 400
HALF_YEAR_MONTHS = 6


def seasonally_adjusted_balance(movements: DataFrame) -> DataFrame:
    """Return a classical additive decomposition with one row per municipality and source month.

    * `net` is admissions minus separations as reported.
    * `fault` is `repeated` if the state-month was loaded more than once, `silent` or `swollen` if the volume is far
      below or above the centred one-year median, and null otherwise.
    * `seasonal` is the seasonal component for that calendar month. The twelve components sum to 0. Estimates for small
      municipalities are shrunk towards the national pattern, scaled to their volume.
    * `adjusted` is the balance, corrected for duplicate loads, minus the seasonal component. In outlier (`silent` or
      `swollen`) months it falls back to the trend.
    * `trend` is the centred twelve-month moving average of the adjusted balance, excluding outlier months.
    """
    series = _flag_reporting_faults(_build_monthly_series(movements)).withColumn(
        "seasonal", lit(0.0)
    )
    # The first trend estimate has residual seasonality near gaps and the ends of the series; a second pass removes it.
    for _ in range(2):
        series = _with_seasonal(_with_trend(series))
    adjusted = coalesce(
        _null_if_faulty(col("balance") - col("seasonal")), col("trend")
    ).alias("adjusted")
    return _with_trend(series).select(
        "id_municipio", "ano", "mes", "net", "fault", "seasonal", adjusted, "trend"
    )


def _flag_reporting_faults(series: DataFrame) -> DataFrame:
    volume = col("volume")
    median_volume = get("around", (size("around") / 2).cast("int"))
    exceeds_threshold = F.abs(volume - median_volume) > FAULT_DEVIATIONS * sqrt(
        median_volume + 2
    )
    fault = (
        when(exceeds_threshold & (volume * FAULT_FACTOR <= median_volume), "silent")
        .when(exceeds_threshold & (volume >= median_volume * FAULT_FACTOR), "swollen")
        .when(col("loads") > 1, "repeated")
    )
    return (
        series.withColumn(
            "around",
            sort_array(
                collect_list(volume).over(_centred_month_window(HALF_YEAR_MONTHS))
            ),
        )
        .withColumn("fault", fault)
        .withColumn("sound", coalesce(col("fault") == "repeated", lit(True)))
        .drop("around")
    )


def _with_trend(series: DataFrame) -> DataFrame:
    return series.withColumn(
        "trend",
        coalesce(_centred_moving_average(col("balance") - col("seasonal")), lit(0.0)),
    )


def _with_seasonal(series: DataFrame) -> DataFrame:
    """Estimate `seasonal` from the deviations from the current trend, using a rate per movement."""
    series = materialize(series)
    detrended = _null_if_faulty(col("balance") - col("trend"))
    volume = _null_if_faulty(col("volume"))
    municipal_stats = (
        series.groupBy("id_municipio", "mes")
        .agg(
            F.sum(detrended).alias("swing"),
            F.sum(volume).alias("volume"),
            count(volume).alias("months"),
        )
        .fillna(0)
        .withColumn(
            "borrowed", SEASONAL_PRIOR_WEIGHT / (col("volume") + SEASONAL_PRIOR_WEIGHT)
        )
    )
    # Weight by each municipality's shrinkage factor so the municipal seasonal components sum to the national one.
    national_rate = try_divide(
        F.sum(col("borrowed") * col("swing")), F.sum(col("borrowed") * col("volume"))
    )
    national_stats = (
        municipal_stats.groupBy("mes").agg(national_rate.alias("shared_rate")).fillna(0)
    )
    rate = col("borrowed") * (col("swing") / SEASONAL_PRIOR_WEIGHT + col("shared_rate"))
    window = Window.partitionBy("id_municipio")
    mean_volume = coalesce(
        try_divide(F.sum("volume").over(window), F.sum("months").over(window)), lit(0.0)
    )
    seasonal_components = municipal_stats.join(
        broadcast_if_small(national_stats, 12), "mes"
    ).select(
        "id_municipio",
        "mes",
        ((rate - avg(rate).over(window)) * mean_volume).alias("seasonal"),
    )
    return series.drop("seasonal").join(seasonal_components, ["id_municipio", "mes"])


def _build_monthly_series(movements: DataFrame) -> DataFrame:
    """Return a row for every municipality and source month.

    `net` is as reported; `balance` and `volume` are corrected for duplicate loads.
    """
    valid_df = movements.filter(
        is_municipality_code("id_municipio")
        & is_calendar_month()
        & is_admission_or_separation()
    )
    # Reloaded records are identical except possibly for the load timestamp, so exclude it from the hash.
    row_hash = xxhash64(
        *(column(name) for name in movements.columns if name != "carregado_em")
    )
    state_month = [
        coalesce("sigla_uf", lit("")).alias("state"),
        month_number().alias("month"),
    ]
    times_loaded = greatest(
        bround(count("*") / approx_count_distinct(row_hash)), lit(1)
    )
    load_counts = valid_df.groupBy(*state_month).agg(
        when(count("*") >= MIN_ROWS_PER_LOAD, times_loaded).otherwise(1).alias("loads")
    )
    monthly_totals = materialize(
        valid_df.groupBy(*state_month, "id_municipio")
        .agg(net_jobs().alias("net"), count("*").alias("rows"))
        .join(load_counts, ["state", "month"])
        .groupBy("id_municipio", "month")
        .agg(
            F.sum("net").alias("net"),
            F.sum(col("net") / col("loads")).alias("balance"),
            F.sum(col("rows") / col("loads")).alias("volume"),
            F.max("loads").alias("loads"),
        )
    )
    months = monthly_totals.agg(collect_set("month")).scalar()
    grid = monthly_totals.select("id_municipio").distinct().withColumn("months", months)
    return (
        grid.select("id_municipio", explode("months").alias("month"))
        .join(monthly_totals, ["id_municipio", "month"], "left")
        .fillna(0)
        .select("*", *year_and_month(col("month")))
    )


def _centred_month_window(half_width: int) -> WindowSpec:
    return (
        Window.partitionBy("id_municipio")
        .orderBy("month")
        .rangeBetween(-half_width, half_width)
    )


def _null_if_faulty(value: Column) -> Column:
    return when(col("sound"), value)


def _centred_moving_average(value: Column) -> Column:
    """Return the centred moving average over thirteen months, excluding outlier months.

    The two endpoints are the same calendar month, so each gets half weight.
    """
    valid_value = _null_if_faulty(value)
    outer = _centred_month_window(HALF_YEAR_MONTHS)
    inner = _centred_month_window(HALF_YEAR_MONTHS - 1)
    total = F.sum(valid_value).over(outer) + coalesce(
        F.sum(valid_value).over(inner), lit(0.0)
    )
    return try_divide(
        total, count(valid_value).over(outer) + count(valid_value).over(inner)
    )
