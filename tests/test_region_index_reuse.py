"""A built region index is shared by queries of one session until the boundary files change."""

from __future__ import annotations

import shutil
import time

from airshed.plans import common
from tests.helpers import regions_frame, square


def test_index_is_reused_until_boundaries_change(spark, workdir):
    # Made-up boundaries written as the folder's boundary table.
    regions_frame(spark, [("R1", square(0, 4))]).coalesce(1).write.parquet(f"{workdir}/first")
    shutil.copytree(f"{workdir}/first", f"{workdir}/data/nuts_regions.parquet")
    first = common.region_index(spark, f"{workdir}/data")
    assert common.region_index(spark, f"{workdir}/data") is first
    time.sleep(1.1)
    regions_frame(spark, [("R1", square(0, 4)), ("R2", square(5, 9))]).coalesce(1).write.parquet(f"{workdir}/second")
    shutil.rmtree(f"{workdir}/data/nuts_regions.parquet")
    shutil.copytree(f"{workdir}/second", f"{workdir}/data/nuts_regions.parquet")
    second = common.region_index(spark, f"{workdir}/data")
    assert second is not first
    assert sorted({r["NUTS_ID"] for r in second.cells.collect()}) == ["R1", "R2"]
