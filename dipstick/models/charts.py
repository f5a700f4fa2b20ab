"""Tank charts: the gallons that a tank holds at each inch of height."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from dipstick.fleet import TANK_KEY
from dipstick.functions.gauges import contents, all_not_null, has_valid_volume, is_tank
from dipstick.sources.tables import Tables

# Exclusive upper bound on tank height in inches. Also bounds the number of rows per chart.
HEIGHT_LIMIT = 200

# A knot with at least this many readings is trusted. A knot with fewer must lie within a few inches
# of a neighbour, at a slope within these multiples of the tank's median slope.
TRUSTED_READINGS = 3
NEAR_INCHES = 3
PLAUSIBLE_SLOPE = (0.25, 1.5)


def _height_window() -> WindowSpec:
    return Window.partitionBy(*TANK_KEY).orderBy("height")


def _whole_tank_window() -> WindowSpec:
    return _height_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _knot_delta(column: str, direction: int) -> Column:
    """Return the change in ``column`` from this knot to the next (1) or previous (-1) one."""
    return F.lead(column, direction).over(_height_window()) - F.col(column)


def _slope(direction: int) -> Column:
    return _knot_delta("gallons", direction) / _knot_delta("height", direction)


def _compute_knots(readings: DataFrame) -> DataFrame:
    """Compute the median height and volume per tank and observed inch, with tank-level aggregates."""
    height = F.col("height")
    per_inch = (
        readings.where(
            is_tank()
            & all_not_null(*TANK_KEY, "gross_water_volume")
            & has_valid_volume()
        )
        .withColumnRenamed("product_level", "height")
        .where((height > 0) & (height < HEIGHT_LIMIT))
        .groupBy(*TANK_KEY, "height")
        .agg(F.count("*").alias("readings"), F.avg(contents()).alias("gallons"))
        .groupBy(*TANK_KEY, F.floor(height))
        .agg(
            F.percentile_approx(height, 0.5, 100).alias("height"),
            F.percentile_approx("gallons", 0.5, 100).alias("gallons"),
            F.regr_slope("gallons", height).alias("own_slope"),
            F.max(height).alias("top"),
            F.count("*").alias("own_levels"),
            F.sum("readings").alias("own_readings"),
        )
    )
    tank_aggs = {
        "levels": F.sum("own_levels"),
        "readings": F.sum("own_readings"),
        "height_sum": F.sum(height * F.col("own_readings")),
        "first_inch": F.min(F.floor(height)),
        "last_inch": F.max(F.ceil("top")),
    }
    return per_inch.withColumns(
        {name: agg.over(_whole_tank_window()) for name, agg in tank_aggs.items()}
    )


def _drop_outlier_knots(knots: DataFrame) -> DataFrame:
    """Drop knots with few readings and no consistent neighbour, unless that would drop all of a tank's knots."""

    def is_consistent_with_neighbour(direction: int) -> Column:
        relative_slope = F.try_divide(_slope(direction), "usual_slope")
        return (
            F.abs(_knot_delta("height", direction)) < NEAR_INCHES
        ) & relative_slope.between(*PLAUSIBLE_SLOPE)

    is_trusted = (
        (F.col("own_readings") >= TRUSTED_READINGS)
        | is_consistent_with_neighbour(1)
        | is_consistent_with_neighbour(-1)
    )
    return (
        knots.withColumn("slope", _slope(1))
        .withColumn(
            "usual_slope", F.median("slope").over(Window.partitionBy(*TANK_KEY))
        )
        .withColumn("trusted", is_trusted)
        .withColumn(
            "none_trusted", F.count_if("trusted").over(_whole_tank_window()) == 0
        )
        .where("trusted OR none_trusted")
    )


def tank_chart_fit(
    spark: SparkSession, data_dir: str, *, fewest_levels: int = 20
) -> DataFrame:
    """Fit a chart for each tank with readings at ``fewest_levels`` or more distinct heights.

    No tank shape is assumed. Each observed inch gives one knot; volumes are linearly interpolated between
    knots and extrapolated at both ends. Monotonicity is enforced outward from the tank's mean height,
    where the fit is most reliable, so an outlier at one end cannot flatten the rest of the chart.
    """
    knots = _drop_outlier_knots(
        _compute_knots(Tables(spark, data_dir)["log_inventory"]).where(
            F.col("levels") >= fewest_levels
        )
    )
    segments = knots.withColumns(
        {
            "slope": F.coalesce(_slope(1), _slope(-1), "own_slope", F.lit(0.0)),
            "from_inch": F.when(
                _knot_delta("height", -1).isNull(), F.col("first_inch")
            ).otherwise(F.ceil("height")),
            "to_inch": F.coalesce(
                F.ceil(F.lead("height").over(_height_window())) - 1, "last_inch"
            ),
        }
    )
    inch = F.col("inch")
    mean_height = F.rint(F.col("height_sum") / F.col("readings"))
    interpolated_volume = F.col("gallons") + F.col("slope") * (inch - F.col("height"))
    tank_window = Window.partitionBy(*TANK_KEY)
    upper_half = F.max(F.when(inch >= mean_height, interpolated_volume)).over(
        tank_window.orderBy(inch)
    )
    lower_half = F.min(F.when(inch <= mean_height, interpolated_volume)).over(
        tank_window.orderBy(inch.desc())
    )
    return (
        segments.where(F.col("from_inch") <= F.col("to_inch"))
        .withColumn(
            "inch", F.explode(F.sequence("from_inch", "to_inch").cast("array<int>"))
        )
        .select(
            *TANK_KEY,
            inch,
            "readings",
            F.coalesce(upper_half, lower_half).alias("volume")
        )
    )
