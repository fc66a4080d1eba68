"""Column expressions for report measures and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def avg2(column: str | Column) -> Column:
    """Mean of the non-null values rounded half away from zero to two places.

    Spark averages a decimal(p, s) as decimal(p+4, s+4), rounding the quotient
    half up; ``round`` then rounds half up to two places.  A mean of 1.005
    therefore becomes 1.01, and 0.00499975 becomes 0.01 through the six-place
    intermediate, which is the behaviour reports must keep.
    """
    return F.round(F.avg(column), 2)


def month_name(date: str | Column) -> Column:
    """Full English month name, e.g. 'January'."""
    return F.date_format(date, "MMMM")


def day_name(date: str | Column) -> Column:
    """Full English weekday name, e.g. 'Monday'."""
    return F.date_format(date, "EEEE")


def calendar_parts(date: str | Column) -> dict[str, Column]:
    """Day, month, year, quarter and names of a date column."""
    d = F.col(date) if isinstance(date, str) else date
    return {
        "year_num": F.year(d),
        "month_num": F.month(d),
        "month_name": month_name(d),
        "quarter_num": F.quarter(d),
        "day_num": F.dayofmonth(d),
        "day_name": day_name(d),
    }


def avg2_from_parts(total: str | Column, count: str | Column, sum_type: str = "decimal(22,2)",
                    mean_type: str = "decimal(16,6)") -> Column:
    """``avg2`` of a group rebuilt from the sum and count of its non-null values.

    Lets reports average after a pre-aggregation: the arithmetic is the one
    Spark's own decimal ``avg`` performs (sum widened by ten digits, divided
    by the count as decimal(20,0), cast to the mean type), so the result is
    identical to averaging the individual rows.  NULL when the count is 0.
    """
    t = F.col(total) if isinstance(total, str) else total
    n = F.col(count) if isinstance(count, str) else count
    mean = F.try_divide(t.cast(sum_type), n.cast("decimal(20,0)")).cast(mean_type)
    return F.round(mean, 2)
