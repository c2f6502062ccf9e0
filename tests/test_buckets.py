"""Test that merges read and rewrite only the partitions affected by a batch, and publish plain Parquet."""

from functools import partial

import pytest

from leasetrail.sources.buckets import (
    NUM_BUCKETS_KEY,
    bucket_layout,
    stage_merge,
    upserted,
)
from leasetrail.sources.outputs import OutputFolder
from leasetrail.sources.tables import SchemaMismatch
from tests.support import corrupt_data_files, make_df, read_parquet_rows


def merge(spark, out_dir, **values: int) -> OutputFolder:
    """Upsert the values by key and publish the result. A negative value deletes its key."""

    def upsert_with_deletes(existing_df, updates_df):
        return upserted(existing_df, updates_df, ["key"]).filter("value >= 0")

    out = OutputFolder(spark, out_dir)
    batch_df = make_df(spark, key=values, value=values.values())
    stage_merge(out, "latest", batch_df, bucket_layout(out, "key"), upsert_with_deletes)
    out.publish()
    return out


def published(out: OutputFolder) -> dict:
    rows = read_parquet_rows(*out.folders("latest"))
    assert len(rows) == len({row["key"] for row in rows})
    return {row["key"]: row["value"] for row in rows}


def test_published_files_reflect_upserts_deletes_and_replayed_batches(spark, tmp_path):
    merge(spark, tmp_path, a=1, b=1, c=1, d=1)
    for _ in range(2):
        assert published(merge(spark, tmp_path, a=2, b=-1, e=2)) == {
            "a": 2,
            "c": 1,
            "d": 1,
            "e": 2,
        }
    assert merge(spark, tmp_path, a=-1, c=-1, d=-1, e=-1).parts("latest") == {}
    assert published(merge(spark, tmp_path, b=3)) == {"b": 3}


def test_single_key_upsert_reads_and_rewrites_one_bucket(spark, tmp_path):
    before = merge(spark, tmp_path, **{f"k{i}": 0 for i in range(50)}).parts("latest")
    (target_bucket,) = (
        name
        for name, path in before.items()
        if {"key": "k7", "value": 0} in read_parquet_rows(path)
    )
    corrupt_data_files(
        *(path for name, path in before.items() if name != target_bucket)
    )
    after = merge(spark, tmp_path, k7=1).parts("latest")
    assert len(before) > 1 and [
        name for name in after if after[name] != before[name]
    ] == [target_bucket]


def test_bucket_count_persists_until_reconfigured(spark, tmp_path, configured):
    values = {f"k{i}": i for i in range(50)}
    with configured({NUM_BUCKETS_KEY: "2"}):
        merge(spark, tmp_path, **values)
    assert len(merge(spark, tmp_path, k1=0).parts("latest")) == 2
    with configured({NUM_BUCKETS_KEY: "5"}):
        out = merge(spark, tmp_path, k2=0)
    assert (len(out.parts("latest")), published(out)) == (
        5,
        values | {"k1": 0, "k2": 0},
    )


def test_merge_raises_on_schema_mismatch(spark, tmp_path):
    out = OutputFolder(spark, tmp_path)
    out.save("latest", make_df(spark, key=["a"], value=[1], hidden=[True]))
    with pytest.raises(SchemaMismatch):
        batch_df = make_df(spark, key=["a"], value=[2])
        stage_merge(
            out,
            "latest",
            batch_df,
            bucket_layout(out, "key"),
            partial(upserted, keys=["key"]),
        )
