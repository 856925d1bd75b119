"""Check that every job handles empty inputs and model outputs stay finite on edge-case data."""

import numpy as np
import pytest

from tenorlake.plans.registry import jobs
from tests.support import write_tables

# These jobs output table or column metadata, test results or calendar dates, so they return rows
# even when the inputs are empty.
NON_EMPTY_JOBS = {
    "lake_initialize",
    "lake_refresh_restart",
    "table_inventory",
    "column_inventory",
    "model_data_tests",
    "detect_column_roles",
    "approx_column_cardinality",
    "viewer_default_filter_counts",
    "date_dimension",
}


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    write_tables(data_dir, {})
    return str(data_dir)


@pytest.mark.parametrize("name", jobs())
def test_job_runs_on_empty_tables(job_result, empty, name):
    assert bool(job_result(name, empty).num_rows) == (name in NON_EMPTY_JOBS)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("swap_swaption_valuation", ["present_value", "dv01", "delta", "vega"]),
        ("yield_direction_classifier", ["prob_up"]),
        ("forward_return_ranking", ["predicted_return"]),
        ("economic_nowcast", ["nowcast"]),
    ],
)
def test_model_output_is_finite_on_edge_case_data(spark, awkward, name, columns):
    df = jobs()[name](spark, awkward.path)
    if "status" in df.columns:
        df = df.where("status IN ('FITTED', 'VALUED', 'SPLIT')")
    result = df.select(*columns).toPandas()
    assert len(result) and np.isfinite(result).all(axis=None)
