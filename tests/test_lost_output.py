"""Tests that jobs which sample, number or write rows return the same results when Spark recomputes stages."""

import pytest

from supplytrace.jobs import discover_jobs, get_reference_sql
from supplytrace.session import run_in_parallel
from tests.comparing import assert_matches_sql
from tests.losing import losing_shuffle_output

JOBS = (
    "number_deliveries",
    "fifo_purchase_to_delivery",
    "delivery_last_purchase",
    "miscoded_item_groups",
    "incremental_ingest",
    "mart_insumo_evento",
    "gap_incremental_refresh",
    "stock_hash_and_append",
)


@pytest.mark.slow
def test_results_are_unchanged_after_shuffle_output_loss(large_spark, sample_dir):
    def assert_job_matches_reference(job_name):
        job = discover_jobs()[job_name]
        assert_matches_sql(
            job(large_spark, sample_dir), get_reference_sql(job), sample_dir
        )

    with losing_shuffle_output(large_spark):
        run_in_parallel(large_spark, assert_job_matches_reference, JOBS)
