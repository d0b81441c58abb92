"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from helpers import assert_frames_match, duck
from tabflow.oracles import ORACLE_SQL
from tabflow.plans import appraisal, parcels, properties, shoppers

QUERIES = {
    "comparable_sales": appraisal.comparable_sales,
    "latest_sale_per_parcel": properties.latest_sale_per_parcel,
    "table_info": parcels.table_info,
    "nulls_by_col": parcels.nulls_by_col,
    "nulls_by_row": parcels.nulls_by_row,
    "null_count_distribution": parcels.null_count_distribution,
    "value_counts": parcels.value_counts,
    "whitespace_cells": parcels.whitespace_cells,
    "duplicate_rows_report": parcels.duplicate_rows_report,
    "quantiles": parcels.quantiles,
    "describe_numeric": parcels.describe_numeric,
    "sample_n": parcels.sample_n,
    "rmse_r2": parcels.rmse_r2,
    "regression_errors": parcels.regression_errors,
    "baseline_errors": parcels.baseline_errors,
    "better_than_baseline": parcels.better_than_baseline,
    "model_vs_baseline": parcels.model_vs_baseline,
    "residuals": parcels.residuals,
    "iqr_bounds": shoppers.iqr_bounds,
    "cap_upper": shoppers.cap_upper,
    "outlier_rows": shoppers.outlier_rows,
    "standard_scale": shoppers.standard_scale,
    "robust_scale": shoppers.robust_scale,
    "split_stratified": shoppers.split_stratified,
}


def test_every_oracle_has_a_query():
    assert set(ORACLE_SQL) == set(QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_query_matches_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    got = QUERIES[name](spark, root).toPandas()
    want = duck(root).execute(ORACLE_SQL[name]).df()
    assert_frames_match(got, want)
