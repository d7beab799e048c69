"""Each job checked against its SQL statement over the raw tables."""

import pytest

from compare import assert_same
from conftest import duck
from wellplex import sql
from wellplex.plans import manifest as manifest_jobs
from wellplex.plans import cells as cell_jobs
from wellplex.plans import metadata as metadata_jobs
from wellplex.plans import runs as run_jobs
from wellplex.streaming import ledger as stream_jobs

CASES = {
    name: getattr(manifest_jobs, name)
    for name in [
        "build_manifest", "write_manifest", "assign_batches", "index_in_batch", "manifest_slice",
        "distinct_units", "lookup_unique", "scan_load_data", "site_id", "channel_urls",
        "artifact_paths", "plate_urls", "parse_site_id",
    ]
}
CASES.update({name: getattr(stream_jobs, name) for name in ["job_status_stream", "progress_stream"]})
CASES.update({
    name: getattr(run_jobs, name)
    for name in [
        "plate_catalog", "ordered_plates", "layout_comparison", "tier_path", "target_key", "release_metadata",
        "release_and_job_list", "scan_jobs", "incomplete_jobs", "job_summary", "ledger_repair_run",
        "transfer_summary", "plate_transfer_run", "log_line", "transfer_durations", "resume_after_stop",
        "progress_report", "daily_throughput", "pending_batches",
    ]
})
CASES.update({
    name: getattr(cell_jobs, name)
    for name in [
        "scan_cells", "channel_name", "count_cells", "batch_source", "cells_to_plate_stores",
        "cells_to_compound_stores", "compound_site_index", "compound_cell_counts", "plate_store_compaction",
        "compact_per_site", "publish_by_plate",
    ]
})
CASES.update({
    name: getattr(metadata_jobs, name)
    for name in [
        "wells_per_plate", "design_quota_sample", "sampled_wells_per_source", "dropped_wells",
        "scan_dimensions", "load_data_audit",
    ]
})


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, root, name):
    con = duck(root)
    assert_same(CASES[name](spark, root), con, sql.all_statements()[name])


def test_rerun_sites_cover_only_unfinished_batches(spark, root):
    got = run_jobs.rerun_sites(spark, root)
    resume = {r.snakemake_batch: r.restart_stage for r in run_jobs.resume_after_stop(spark, root).collect()}
    manifest = manifest_jobs.build_manifest(spark, root)
    rows = got.select("id", "snakemake_batch", "restart_stage").collect()
    assert all(resume[r.snakemake_batch] == r.restart_stage for r in rows)
    want = manifest.where(manifest.snakemake_batch.isin(list(resume) or [""])).count()
    assert len(rows) == want
