"""A repeat-rent index (Bailey, Muth and Nourse, 1963): monthly levels fitted to homes that were listed twice."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RESULT_SCHEMA = pa.schema(
    {"month_start": pa.date32(), "pair_count": pa.int64(), "rent_index": pa.float64()}
)


def fit_index(pairs: DataFrame) -> DataFrame:
    """Fit the index from `old_month`, `new_month` and `log_change`; return `month_start`, `pair_count` and `rent_index`.

    The earliest month is the base (100). Months not connected to it by a chain of pairs get a null index. Spark
    aggregates the input to one count and sum per month pair, which is sufficient for least squares, so the size of the
    data collected to the driver depends only on the number of months.
    """
    totals = (
        pairs.groupBy("old_month", "new_month")
        .agg(F.count("*"), F.sum("log_change"))
        .collect()
    )
    months = sorted({month for row in totals for month in row[:2]})
    month_to_index = {month: index for index, month in enumerate(months)}
    adjacency = np.zeros((len(months), len(months)))
    net_changes = np.zeros(len(months))
    for old_month, new_month, count, log_change in totals:
        old = month_to_index[old_month]
        new = month_to_index[new_month]
        adjacency[[old, new], [new, old]] += count
        net_changes[[old, new]] += -log_change, log_change

    pair_counts = adjacency.sum(axis=1)
    log_levels = np.full(len(months), np.nan)
    log_levels[:1] = 0
    unknowns = np.flatnonzero(_find_connected_to_first(adjacency))[1:]
    log_levels[unknowns] = np.linalg.solve(
        (np.diag(pair_counts) - adjacency)[np.ix_(unknowns, unknowns)],
        net_changes[unknowns],
    )
    columns = [
        months,
        pair_counts.astype("int64"),
        pa.array(100 * np.exp(log_levels), from_pandas=True),
    ]
    return pairs.sparkSession.createDataFrame(pa.table(columns, schema=_RESULT_SCHEMA))


def _find_connected_to_first(adjacency: np.ndarray) -> np.ndarray:
    visited = frontier = np.arange(len(adjacency)) == 0
    while frontier.any():
        frontier = adjacency[frontier].any(axis=0) & ~visited
        visited = visited | frontier
    return visited
