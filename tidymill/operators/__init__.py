"""General-purpose table operators. Each takes a DataFrame first, so they can be chained with `DataFrame.transform`."""

from tidymill.operators.cleaning import (
    cast_columns,
    drop_duplicates,
    drop_nulls,
    fill_nulls,
    nans_to_nulls,
)
from tidymill.operators.combine import attach_counts, concat, merge, without_known
from tidymill.operators.grouping import (
    aggregate,
    global_totals,
    group_count,
    group_count_distinct,
    group_mean_stddev,
    group_sum,
)
from tidymill.operators.ordering import (
    head,
    labeled_series,
    lookup_position,
    sort_rows,
    with_group_index,
    with_row_index,
    with_running_totals,
)
from tidymill.operators.outliers import OutlierRule, outlier_bounds
from tidymill.operators.profile import (
    describe_categorical,
    describe_categorical_approx,
    describe_groups,
    describe_numeric,
    describe_numeric_approx,
    describe_tables,
    null_counts,
    table_info,
)
from tidymill.operators.reshape import (
    RepeatedCellError,
    StrictPivot,
    melt,
    pivot_strict,
    pivot_table,
)
from tidymill.operators.selection import (
    derive_columns,
    filter_mask,
    lookup_label,
    map_columns,
    select_columns,
)
from tidymill.operators.timeseries import (
    DAILY,
    MONTH_END,
    date_range,
    date_range_by,
    project_trend,
    resample,
    rolling_mean,
)

__all__ = [
    "DAILY",
    "MONTH_END",
    "OutlierRule",
    "RepeatedCellError",
    "StrictPivot",
    "aggregate",
    "attach_counts",
    "cast_columns",
    "concat",
    "date_range",
    "date_range_by",
    "derive_columns",
    "describe_categorical",
    "describe_categorical_approx",
    "describe_groups",
    "describe_numeric",
    "describe_numeric_approx",
    "describe_tables",
    "drop_duplicates",
    "drop_nulls",
    "fill_nulls",
    "filter_mask",
    "global_totals",
    "group_count",
    "group_count_distinct",
    "group_mean_stddev",
    "group_sum",
    "head",
    "labeled_series",
    "lookup_label",
    "lookup_position",
    "map_columns",
    "melt",
    "merge",
    "nans_to_nulls",
    "null_counts",
    "outlier_bounds",
    "pivot_strict",
    "pivot_table",
    "project_trend",
    "resample",
    "rolling_mean",
    "select_columns",
    "sort_rows",
    "table_info",
    "with_group_index",
    "with_row_index",
    "with_running_totals",
    "without_known",
]
