"""Brute-force reference implementations of jobs that SQL cannot express. Each takes input tables as lists of dicts."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable


def group_by(rows: Iterable, key: Callable[..., Hashable]) -> dict[Hashable, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def newest(
    rows: Iterable[dict], order_col: str, key: Callable[[dict], Hashable]
) -> dict[Hashable, dict]:
    return {key(row): row for row in sorted(rows, key=lambda row: row[order_col])}


def select_fields(row: dict, *names: str) -> dict:
    return {name: row.get(name) for name in names}
