"""Each job against its DuckDB reference query over the sf0.01 tables."""

from __future__ import annotations

import pytest

from dimwright import jobs

# Reports whose row order is part of the result.
ORDERED = {
    jobs.brand_summary,
    jobs.top_rated_phones,
    jobs.price_by_brand_os,
    jobs.brand_speed_bins,
    jobs.ram_brand_summary,
    jobs.fastest_charging,
    jobs.rating_by_brand_5g,
    jobs.speed_price_correlation,
    jobs.performance_per_price,
    jobs.composite_ranking,
    jobs.brand_price_bands,
}


# Jobs that build the star refuse a feed holding null brands or operating systems.
BUILDS = {
    jobs.star_rows,
    jobs.build_warehouse,
    jobs.build_dimensions,
    jobs.unused_dimension_members,
}


def test_builds_refuse_a_feed_with_null_brands(spark, data_root):
    from dimwright.plans.star import StagingRejected

    with pytest.raises(StagingRejected):
        jobs.build_warehouse(spark, f"{data_root}/odd")
