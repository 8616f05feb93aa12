"""Tests that streamed archives are partitioned by month and batch, using synthetic archives."""

from unittest import mock

import pytest

from crosswind.errors import InputError
from crosswind.sources.archives import VOLUME_KEY
from crosswind.sources.storage import PartitionedTable
from crosswind.streaming.archives import get_flights_table, merge_archives
from tests.helpers import list_parquet_files, make_df, collect_sorted_rows, make_zip

HEADER = "FL_DATE,OP_UNIQUE_CARRIER,TAIL_NUM,ORIGIN,DEST,DEP_TIME,CRS_DEP_TIME,DEP_DELAY,ARR_DELAY"
VALID_ZIP = make_zip({"a.csv": f"{HEADER}\n2023-12-01,Q0,N1,AAA,BBB,0905,0900,5,31\n"})


def published(spark, dataset, volume_ids):
    return make_df(
        spark,
        "flight_archives",
        [(f"{dataset}{n}", dataset, 2023, 12, n, VALID_ZIP) for n in volume_ids],
    ).coalesce(1)


def test_retried_merge_replaces_single_volume_in_shared_file(spark, out):
    merge_archives(published(spark, "marketing", range(30)), 0, out)
    assert len(list_parquet_files(f"{out}/flights")) == 1

    preferred_df = published(spark, "reporting", [3])
    with mock.patch.object(
        PartitionedTable, "clear_unfilled", side_effect=OSError
    ), pytest.raises(OSError):
        merge_archives(preferred_df, 1, out)
    merge_archives(preferred_df, 1, out)
    expected = [(n, "reporting3" if n == 3 else f"marketing{n}") for n in range(30)]
    assert (
        collect_sorted_rows(
            get_flights_table(spark, out).read(), "volume_id", "archive_name"
        )
        == expected
    )


def test_merge_rejects_table_partitioned_by_volume(spark, out):
    batch_df = published(spark, "marketing", [1])
    PartitionedTable(spark, f"{out}/flights", VOLUME_KEY).replace(
        batch_df.drop("zip_bytes")
    )
    with pytest.raises(InputError):
        merge_archives(batch_df, 1, out)
