"""Every job that has reference SQL returns exactly what the SQL returns on
DuckDB, on the regular tables and on the small tables with nulls, repeated
rows and repeated keys."""

import pytest

from clvforge.plans import diagnostic_jobs, export_jobs, fit_jobs, model_jobs, name_jobs, rollup_jobs
from compare import compare_with_sql
from conftest import duck

CASES = [
    (model_jobs.event_log, model_jobs.COMPANY_EVENT_LOG_SQL),
    (model_jobs.order_fact_quarantine, model_jobs.ORDER_FACT_QUARANTINE_SQL),
    (model_jobs.company_cbs, model_jobs.COMPANY_CBS_SQL),
    (model_jobs.company_cbs_holdout, model_jobs.COMPANY_CBS_HOLDOUT_SQL),
    (model_jobs.company_average_spend, model_jobs.COMPANY_AVERAGE_SPEND_SQL),
    (model_jobs.bgcnbd_log_likelihood, model_jobs.BGCNBD_LOG_LIKELIHOOD_SQL),
    (model_jobs.bgnbd_log_likelihood, model_jobs.BGNBD_LOG_LIKELIHOOD_SQL),
    (model_jobs.bgcnbd_p_alive, model_jobs.BGCNBD_P_ALIVE_SQL),
    (model_jobs.mbgcnbd_p_alive, model_jobs.MBGCNBD_P_ALIVE_SQL),
    (model_jobs.spend_expected_value, model_jobs.SPEND_EXPECTED_VALUE_SQL),
    (rollup_jobs.customer_latest_company, rollup_jobs.CUSTOMER_LATEST_COMPANY_SQL),
    (rollup_jobs.company_rollup, rollup_jobs.COMPANY_ROLLUP_SQL),
    (rollup_jobs.company_customer_count, rollup_jobs.COMPANY_CUSTOMER_COUNT_SQL),
    (rollup_jobs.company_industry_clv, rollup_jobs.COMPANY_INDUSTRY_CLV_SQL),
    (rollup_jobs.trade_code_clv_summary, rollup_jobs.TRADE_CODE_CLV_SUMMARY_SQL),
    (rollup_jobs.cvr_rollup, rollup_jobs.CVR_ROLLUP_SQL),
    (rollup_jobs.shared_cvr_companies, rollup_jobs.SHARED_CVR_COMPANIES_SQL),
    (rollup_jobs.unpivot_cltv_measures, rollup_jobs.UNPIVOT_CLTV_MEASURES_SQL),
    (rollup_jobs.customer_clv_left, rollup_jobs.CUSTOMER_CLV_LEFT_SQL),
    (name_jobs.customer_name_keys, name_jobs.CUSTOMER_NAME_KEYS_SQL),
    (name_jobs.name_cvr_clv_sums, name_jobs.NAME_CVR_CLV_SUMS_SQL),
    (diagnostic_jobs.company_cohort_value, diagnostic_jobs.COMPANY_COHORT_VALUE_SQL),
    (model_jobs.customer_company_history, model_jobs.CUSTOMER_COMPANY_HISTORY_SQL),
    (fit_jobs.company_clv_published, model_jobs.COMPANY_CLV_SCORED_SQL),
    (diagnostic_jobs.incremental_transactions, diagnostic_jobs.INCREMENTAL_TRANSACTIONS_SQL),
    (diagnostic_jobs.purchase_regularity, diagnostic_jobs.PURCHASE_REGULARITY_SQL),
    (model_jobs.bgcnbd_expected_orders, model_jobs.BGCNBD_EXPECTED_ORDERS_SQL),
    (model_jobs.mbgcnbd_expected_orders, model_jobs.MBGCNBD_EXPECTED_ORDERS_SQL),
    (model_jobs.company_model_clv, model_jobs.COMPANY_MODEL_CLV_SQL),
    (model_jobs.company_clv_scored, model_jobs.COMPANY_CLV_SCORED_SQL),
    (model_jobs.clv_horizon_curve, model_jobs.CLV_HORIZON_CURVE_SQL),
    (fit_jobs.cvr_clv_comparison_scored, fit_jobs.CVR_CLV_COMPARISON_SCORED_SQL),
    (diagnostic_jobs.estimate_scatter_bins, diagnostic_jobs.ESTIMATE_SCATTER_BINS_SQL),
    (diagnostic_jobs.clv_estimate_correlation, diagnostic_jobs.CLV_ESTIMATE_CORRELATION_SQL),
    (name_jobs.consolidated, name_jobs.COMPANY_NAME_CONSOLIDATION_SQL),
    (name_jobs.distinct_names_before_after, name_jobs.DISTINCT_NAMES_BEFORE_AFTER_SQL),
    (name_jobs.name_relabel_previous, name_jobs.NAME_RELABEL_PREVIOUS_SQL),
    (name_jobs.company_name_similarity, name_jobs.COMPANY_NAME_SIMILARITY_SQL),
    (name_jobs.name_relabel_next, name_jobs.NAME_RELABEL_NEXT_SQL),
    (model_jobs.model_global_scalars, model_jobs.MODEL_GLOBAL_SCALARS_SQL),
    (model_jobs.top_companies_by_p_alive, model_jobs.TOP_COMPANIES_BY_P_ALIVE_SQL),
    (model_jobs.top_companies_by_clv, model_jobs.TOP_COMPANIES_BY_CLV_SQL),
    (model_jobs.company_clv_by_trade_code, model_jobs.COMPANY_CLV_BY_TRADE_CODE_SQL),
    (export_jobs.order_extract, export_jobs.ORDER_EXTRACT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    tables_dir = f"{data_root}/{folder}"
    rows = compare_with_sql(job(spark, tables_dir), duck(tables_dir), sql, rel=1e-9, abs_tol=1e-9)
    assert rows > 0
