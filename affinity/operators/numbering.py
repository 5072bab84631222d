"""Global row numbers and running totals, without shuffling all rows into a single partition.

Rows are range-partitioned and each partition is processed independently; only one total per
partition is collected. The sort order must have no ties, so that task retries are deterministic.
"""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.functions.expressions import alias_exprs
from affinity.lineage import checkpoint
from affinity.operators.skew import SortOrder

# monotonically_increasing_id() stores the row number within the partition in its lower 33 bits.
ROW_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}L"


def number_rows(df: DataFrame, order: SortOrder, output_column: str) -> DataFrame:
    """Add consecutive, zero-based row numbers in the given sort `order`."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned_df = checkpoint(
        sorted_df.selectExpr(
            "*", "spark_partition_id() AS _part", f"{ROW_IN_PARTITION} AS _row"
        )
    )
    row_number_expr = (
        f"{_partition_offset_expr(partitioned_df, '1')} + _row AS {output_column}"
    )
    return partitioned_df.selectExpr("*", row_number_expr).drop("_part", "_row")


def add_running_total(
    df: DataFrame, order: SortOrder, value_column: str, output_column: str
) -> DataFrame:
    """Add a running total of the integer `value_column` in the given sort `order`, excluding the current row."""
    partitioned_df = checkpoint(
        df.repartitionByRange(*order).selectExpr("*", "spark_partition_id() AS _part")
    )
    running_window = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.expr(
        f"{_partition_offset_expr(partitioned_df, value_column)} - {value_column}"
    )
    return partitioned_df.withColumn(
        output_column, F.sum(value_column).over(running_window) + offset
    ).drop("_part")


def _partition_offset_expr(partitioned_df: DataFrame, value_expr: str) -> str:
    totals = dict(
        partitioned_df.groupBy("_part")
        .agg(*alias_exprs(total=f"sum({value_expr})"))
        .collect()
    )
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    return f"array({', '.join(f'{offset}L' for offset in offsets)})[_part]"
