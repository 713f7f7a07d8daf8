"""Generic relational operators, parameterized by column names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.parsing import quote_name, size_in_mb


def filter_at_least(df: DataFrame, column: str | Column, threshold: float) -> DataFrame:
    """Rows whose ``column`` is at or above ``threshold``.

    Null fails. For floating-point columns NaN passes, since Spark orders NaN above every
    number. The comparison is pushed into the Parquet scan.
    """
    c = F.col(column) if isinstance(column, str) else column
    return df.where(c >= F.lit(threshold))


def fill_numeric_zero(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace null and NaN with 0 in the named numeric columns, or in all numeric columns."""
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)}
    targets = [c for c in (columns if columns is not None else df.columns) if c in numeric]
    return df.fillna(0, subset=targets) if targets else df


def avg_by_group(df: DataFrame, keys: Sequence[str], value: str, alias: str) -> DataFrame:
    """Mean of ``value`` per group of ``keys``; a null or NaN mean becomes 0.

    Nulls are ignored by the mean, a single NaN makes the group's mean NaN. The mean is a
    partial aggregate, so each map task sends one (sum, count) pair per group.
    """
    out = df.groupBy(*keys).agg(F.avg(value).alias(alias))
    return out.withColumn(alias, F.when(F.isnan(alias) | F.col(alias).isNull(), F.lit(0.0))
                          .otherwise(F.col(alias)))


def collect_sets_by_group(df: DataFrame, keys: Sequence[str],
                          columns: Sequence[str]) -> DataFrame:
    """Per group, each column becomes the ascending array of its distinct non-null values.

    Sorting makes equal sets equal arrays, so the result can itself be a grouping key.
    """
    aggs = [F.sort_array(F.collect_set(c)).alias(c) for c in columns]
    return df.groupBy(*keys).agg(*aggs)


def keep_first_by(df: DataFrame, keys: Sequence[str], preference: Sequence[Column] | str,
                  payload: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row whose ``preference`` struct is smallest.

    ``preference`` is a list of columns or the same fields as Spark SQL text. This is an
    aggregate (min of a struct), not a window, so map tasks pre-reduce each group before the
    shuffle and a hot key never lands whole in one task.
    """
    rest = [c for c in payload if c not in keys]
    row = "struct(" + ", ".join(quote_name(c) for c in rest) + ")"
    if isinstance(preference, str):
        pick = F.expr(f"min(struct(struct({preference}) AS pref, {row} AS row))")
    else:
        pick = F.min(F.struct(F.struct(*preference).alias("pref"), F.expr(row).alias("row")))
    picked = df.groupBy(*keys).agg(pick.alias("_pick"))
    return picked.selectExpr(*[quote_name(k) for k in keys],
                             *[f"_pick.row.{quote_name(c)} AS {quote_name(c)}" for c in rest])


def ascending_nulls_last(c) -> list[Column]:
    """Preference fields that order ``c`` ascending with nulls last."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull(), c]


def descending_nulls_last(c, kind: str = "number") -> list[Column]:
    """Preference fields that order ``c`` descending with nulls last (numbers or dates)."""
    c = F.col(c) if isinstance(c, str) else c
    if kind == "date":
        key = -F.unix_date(c)
    elif kind == "timestamp":
        key = -F.unix_micros(c)
    else:
        key = -c
    return [c.isNull(), key]


def union_all_sizes(df: DataFrame, size: str = "size") -> DataFrame:
    """Rows sized in megabytes stacked with rows sized in kilobytes, sizes converted.

    Both branches come from one filter over one scan, so the union needs no second read;
    duplicates are kept.
    """
    s = F.col(size)
    return (df.where(s.endswith("M") | s.endswith("k"))
              .withColumn(size, size_in_mb(size)))


def top_rows(df: DataFrame, n: int, order: Sequence[Column], position: str = "position"
             ) -> DataFrame:
    """The first ``n`` rows in a total order, numbered from 1.

    ``orderBy().limit()`` plans as a TakeOrderedAndProject: each task keeps its own top ``n``
    and only those rows reach the final merge.
    """
    w = Window.orderBy(*order)
    return df.orderBy(*order).limit(n).withColumn(position, F.row_number().over(w))
