"""Date ranges, rolling means, resampling and trends. Timestamps are naive and independent of the session time zone."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tidymill.functions.columns import as_column, as_columns
from tidymill.operators.cleaning import fill_nulls
from tidymill.operators.grouping import aggregate
from tidymill.operators.ordering import with_row_index

_TILE_ROWS = 4096
_MICROSECOND = timedelta(microseconds=1)


@dataclass(frozen=True)
class Frequency:
    """A resampling frequency. `number` maps a timestamp to a consecutive bin index; `label` gives a bin's timestamp."""

    number: Callable[[Column], Column]
    label: Callable[[Column], Column]


DAILY = Frequency(
    number=lambda time: F.unix_date(time.cast("date")),
    label=lambda index: F.date_from_unix_date(index).cast("timestamp_ntz"),
)
MONTH_END = Frequency(
    number=lambda time: (F.year(time) - 1970) * 12 + F.month(time) - 1,
    label=lambda index: F.last_day(
        F.add_months(F.date_from_unix_date(F.lit(0)), index)
    ).cast("timestamp_ntz"),
)


def date_range(
    spark: SparkSession,
    start: datetime,
    periods: int,
    step: timedelta,
    name: str = "time",
) -> DataFrame:
    """Generate `periods` evenly spaced timestamps from `start`, each with its `step_no`."""
    origin = F.lit(start.isoformat()).cast("timestamp_ntz")
    return spark.range(periods).select(
        F.col("id").alias("step_no"), _add_steps(origin, F.col("id"), step).alias(name)
    )


def date_range_by(
    df: DataFrame, keys: Sequence[str], time: str, step: timedelta
) -> DataFrame:
    """Generate evenly spaced timestamps from each group's earliest `time` up to its latest, each with its `step_no`.

    Steps are generated in tiles (fixed-size chunks), so a small step over a long span never builds one huge array.
    """
    if step <= timedelta(0):
        raise ValueError("the step must be positive")
    timestamp = as_column(time)
    span = F.timestamp_diff("MICROSECOND", F.min(timestamp), F.max(timestamp))
    spans = aggregate(
        df.filter(timestamp.isNotNull()), keys, _start=F.min(timestamp), _span=span
    )
    last_step = F.expr(f"_span div {step // _MICROSECOND}")
    tile_start = F.col("_tile_start")
    steps = (
        spans.withColumn(
            "_tile_start", F.explode(F.sequence(F.lit(0), last_step, F.lit(_TILE_ROWS)))
        )
        .hint("rebalance")
        .withColumn(
            "step_no",
            F.explode(
                F.sequence(
                    tile_start, F.least(tile_start + (_TILE_ROWS - 1), last_step)
                )
            ),
        )
    )
    return steps.select(
        *as_columns(keys),
        "step_no",
        _add_steps(F.col("_start"), F.col("step_no"), step).alias(time),
    )


def trailing_mean(value: str, window_size: int, window_spec: WindowSpec) -> Column:
    """Return the mean of the `window_size` rows ending at the current row, or null unless all of them have a value.

    Use it directly only when window partitions are bounded in size, as after `resample`; otherwise use `rolling_mean`.
    """
    frame = window_spec.rowsBetween(1 - window_size, 0)
    return F.when(
        F.count(as_column(value)).over(frame) == window_size,
        F.avg(as_column(value)).over(frame),
    )


def rolling_mean(
    df: DataFrame,
    value: str,
    windows: Mapping[str, int],
    order_by: Sequence[str],
    keys: Sequence[str] = (),
    tile_rows: int = _TILE_ROWS,
) -> DataFrame:
    """Add a `trailing_mean` for each column name and window size in `windows`, within each series of `keys`.

    A series need not fit in one task. Sorted rows are partitioned into equal-sized tiles regardless of series, and
    the last rows of each tile are replicated to the next to provide the lookback for its first windows.
    """
    if min(windows.values()) < 1:
        raise ValueError("a window needs at least one row")
    lookback = max(windows.values()) - 1
    tile_rows = max(tile_rows, 2 * lookback)
    primary_tile = F.expr(f"_position div {tile_rows}")
    last_tile = F.expr(f"(_position + {lookback}) div {tile_rows}")
    tile_window = Window.partitionBy("_tile", *as_columns(keys)).orderBy("_position")
    return (
        with_row_index(df, [*keys, *order_by], "_position")
        .withColumn("_tile", F.explode(F.sequence(primary_tile, last_tile)))
        .withColumns(
            {
                name: trailing_mean(value, window_size, tile_window)
                for name, window_size in windows.items()
            }
        )
        .filter(F.col("_tile") == primary_tile)
        .drop("_tile", "_position")
    )


def resample(
    df: DataFrame,
    time: str,
    frequency: Frequency,
    aggregates: Mapping[str, Column],
    keys: Sequence[str] = (),
    zero_filled: Sequence[str] = (),
) -> DataFrame:
    """Resample each series to one row per calendar bin, from its first bin to its last, with the bin label as `time`.

    In empty bins, aggregates named in `zero_filled` are 0 and the others null. Rows with a null key or time are
    dropped. Gaps are filled after aggregation, when series size is bounded by the date range, not the input row count.
    """
    bins = aggregate(
        df.withColumn("_bin", frequency.number(as_column(time))),
        [*keys, "_bin"],
        **aggregates,
    )
    series = aggregate(
        bins,
        keys,
        _bins=F.sort_array(F.collect_list(F.struct("_bin", *as_columns(aggregates)))),
    )

    def with_bin_range(bin_stats: Column, position: Column) -> Column:
        gap_end = F.coalesce(
            F.get("_bins", position + 1)["_bin"] - 1, bin_stats["_bin"]
        )
        return F.struct(
            bin_stats.alias("_figures"),
            F.sequence(bin_stats["_bin"], gap_end).alias("_covered"),
        )

    bin_ranges = series.select(
        *as_columns(keys), F.inline(F.transform("_bins", with_bin_range))
    )
    bin_stats = F.when(F.col("_bin") == F.col("_figures._bin"), F.col("_figures"))
    filled = bin_ranges.withColumn("_bin", F.explode("_covered")).select(
        *as_columns(keys),
        frequency.label(F.col("_bin")).alias(time),
        *[bin_stats[name].alias(name) for name in aggregates],
    )
    return fill_nulls(filled, dict.fromkeys(zero_filled, 0))


def project_trend(
    resampled: DataFrame,
    time: str,
    value: str,
    frequency: Frequency,
    horizon: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Fit a least-squares line to each resampled series and extrapolate it `horizon` bins past the last bin.

    Returns `steps_ahead`, the bin label as `time`, `bins_fitted` and `forecast`. A single-bin series has zero slope.
    """
    if horizon < 1:
        raise ValueError("the horizon must be at least one bin")
    x = frequency.number(as_column(time))
    y = as_column(value)
    fits = aggregate(
        resampled,
        keys,
        bins_fitted=F.count("*"),
        _last=F.max(x),
        _mean_x=F.avg(x),
        _mean_y=F.avg(y),
        _slope=F.coalesce(F.regr_slope(y, x), F.lit(0.0)),
    )
    future = fits.filter(F.col("bins_fitted") > 0).withColumn(
        "_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    )
    target_bin = F.col("_last") + F.col("_ahead")
    return future.select(
        *as_columns(keys),
        F.col("_ahead").cast("bigint").alias("steps_ahead"),
        frequency.label(target_bin).alias(time),
        "bins_fitted",
        (F.col("_mean_y") + F.col("_slope") * (target_bin - F.col("_mean_x"))).alias(
            "forecast"
        ),
    )


def _add_steps(start: Column, step_no: Column, step: timedelta) -> Column:
    return start + F.lit(step) * step_no
