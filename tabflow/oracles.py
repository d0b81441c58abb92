"""Reference SQL (DuckDB) of the queries whose result SQL can state, by query name.

The statements live beside each query's code; this module only gathers them.
"""

from tabflow.plans import appraisal, parcels, properties, shoppers

ORACLE_SQL = {
    "comparable_sales": appraisal.COMPARABLE_SALES_SQL,
    "latest_sale_per_parcel": properties.LATEST_SALE_PER_PARCEL_SQL,
    "table_info": parcels.TABLE_INFO_SQL,
    "nulls_by_col": parcels.NULLS_BY_COL_SQL,
    "nulls_by_row": parcels.NULLS_BY_ROW_SQL,
    "null_count_distribution": parcels.NULL_COUNT_DISTRIBUTION_SQL,
    "value_counts": parcels.VALUE_COUNTS_SQL,
    "whitespace_cells": parcels.WHITESPACE_CELLS_SQL,
    "duplicate_rows_report": parcels.DUPLICATE_ROWS_REPORT_SQL,
    "quantiles": parcels.QUANTILES_SQL,
    "describe_numeric": parcels.DESCRIBE_NUMERIC_SQL,
    "sample_n": parcels.SAMPLE_N_SQL,
    "rmse_r2": parcels.RMSE_R2_SQL,
    "regression_errors": parcels.REGRESSION_ERRORS_SQL,
    "baseline_errors": parcels.BASELINE_ERRORS_SQL,
    "better_than_baseline": parcels.BETTER_THAN_BASELINE_SQL,
    "model_vs_baseline": parcels.MODEL_VS_BASELINE_SQL,
    "residuals": parcels.RESIDUALS_SQL,
    "iqr_bounds": shoppers.IQR_BOUNDS_SQL,
    "cap_upper": shoppers.CAP_UPPER_SQL,
    "outlier_rows": shoppers.OUTLIER_ROWS_SQL,
    "standard_scale": shoppers.STANDARD_SCALE_SQL,
    "robust_scale": shoppers.ROBUST_SCALE_SQL,
    "split_stratified": shoppers.SPLIT_STRATIFIED_SQL,
}
