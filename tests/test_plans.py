"""Plans read only what they need: jobs without pixels never scan crops or image bodies."""

import re

from wellplex.operators import manifest as M
from wellplex.plans import cells, manifest
from wellplex.sources.tables import Tables


def _plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def _read_schemas(plan):
    return re.findall(r"ReadSchema: (struct<.*>)", plan)


def test_counting_cells_reads_no_crops(spark, root, capsys):
    plan = _plan(cells.count_cells(spark, root), capsys)
    schemas = _read_schemas(plan)
    assert schemas and all("crop" not in s for s in schemas)


def test_compound_site_index_reads_no_crops(spark, root, capsys):
    plan = _plan(cells.compound_site_index(spark, root), capsys)
    assert all("crop" not in s for s in _read_schemas(plan))


def test_manifest_slice_pushes_source_to_the_scan(spark, root, capsys):
    plan = _plan(manifest.manifest_slice(spark, root), capsys)
    pushed = re.findall(r"PushedFilters: \[(.*)\]", plan)
    assert any("EqualTo(Metadata_Source,source_3)" in p for p in pushed)


def test_site_rows_are_not_broadcast(spark, root, capsys):
    tables = Tables(spark, root)
    wells = M.treated_wells(tables.plate, tables.well, tables.compound).localCheckpoint()
    sites = M.assign_batches(M.well_sites(wells, tables.load_data))
    assert "Broadcast" not in _plan(sites, capsys)
