"""Registry of all jobs, indexed by area and by name."""

from __future__ import annotations

from muster.plans.analytics import (
    careers,
    pay_history,
    people,
    risk,
    rollups,
    salaries,
    strategy,
    timelines,
    trends,
)
from muster.plans.event_star import dimensions, facts
from muster.plans.event_star.batch import event_star_refresh
from muster.plans.extracts import publishing
from muster.plans.governance import access, erasure, retention
from muster.plans.mart import (
    batch,
    calendar,
    catch_up,
    headcount,
    hierarchies,
    lineage,
    movement,
    reference_dimensions,
    source_tables,
    worker_dimensions,
)
from muster.plans.migration import layouts
from muster.plans.quality import (
    feed_checks,
    flat_rules,
    mart_audits,
    mart_checks,
    profiling,
    star_audits,
)
from muster.plans.staging import (
    feed_folders,
    flat_tables,
    inference,
    landed_feeds,
    mart_feeds,
)
from muster.streaming import corrections, feed_ingest, profile_history

JOBS_BY_AREA = {
    "staging": (
        flat_tables.flat_tables_refresh,
        inference.feed_schema_inference,
        landed_feeds.staging_folder_load,
        landed_feeds.staging_text_load,
        landed_feeds.staging_typed_load,
        landed_feeds.staging_load_errors,
        landed_feeds.staging_load_report,
        mart_feeds.mart_feeds_import,
        feed_folders.import_feed_folders,
    ),
    "mart": (
        batch.mart_daily_batch,
        catch_up.mart_catch_up,
        calendar.dim_day_load,
        lineage.movement_correction_lineage,
        headcount.fact_headcount_restatement,
        hierarchies.dim_supervisory_org_load,
        hierarchies.dim_supervisory_org_layers_load,
        hierarchies.dim_report_to_load,
        hierarchies.dim_report_to_layers_load,
        hierarchies.department_owner_backfill,
        hierarchies.supervisory_org_owner_repair,
        movement.fact_movement_load,
        movement.fact_movement_process_metrics,
        movement.fact_movement_dimension_keys,
        movement.unresolved_fact_rejects,
        reference_dimensions.dim_reference_load,
        reference_dimensions.dim_job_profile_load,
        reference_dimensions.dim_department_load,
        reference_dimensions.dim_position_load,
        source_tables.worker_job_source_load,
        source_tables.worker_org_source_load,
        source_tables.worker_comp_source_load,
        worker_dimensions.dim_worker_job_load,
        worker_dimensions.dim_worker_job_merge,
        worker_dimensions.dim_worker_status_load,
        worker_dimensions.dim_worker_profile_load,
    ),
    "event_star": (
        event_star_refresh,
        dimensions.event_star_worker_load,
        facts.event_star_movement_load,
        facts.event_star_compensation_load,
        facts.event_star_status_append,
    ),
    "extracts": (
        publishing.extract_kpi_summary,
        publishing.extract_headcount,
        publishing.extract_compensation,
        publishing.extract_org_health,
        publishing.extract_span_of_control,
        publishing.extract_movements,
        publishing.extract_movement_trend,
        publishing.extract_turnover_promotion_rates,
    ),
    "quality": (
        feed_checks.feed_validation_suite,
        feed_checks.feed_size_checks,
        feed_checks.duplicate_key_report,
        feed_checks.load_volume_variance,
        feed_checks.delivery_change_audit,
        flat_rules.employee_quality_routing,
        flat_rules.transaction_quality_rules,
        flat_rules.required_field_null_rates,
        flat_rules.table_freshness,
        mart_audits.fk_resolution_report,
        mart_audits.headcount_key_population,
        mart_audits.rescind_propagation_check,
        mart_audits.hierarchy_defect_audit,
        mart_checks.mart_qa_suite,
        mart_checks.fact_sanity_checks,
        mart_checks.history_integrity_checks,
        star_audits.mart_key_audit,
        star_audits.fact_worker_links,
        profiling.flat_tables_profile,
    ),
    "governance": (
        access.analyst_masked_view,
        access.partner_unit_slice,
        erasure.erase_requested,
        erasure.erase_requested_in_place,
        retention.retention_archive,
    ),
    "migration": (
        layouts.worker_profile_layout_migration,
        layouts.department_layout_migration,
        layouts.job_classification_normalize,
    ),
    "analytics": (
        careers.top_managers_by_direct_reports,
        careers.manager_span_bands,
        careers.org_chart,
        careers.promotions_this_year,
        careers.employee_job_pay_history,
        pay_history.pay_change_compa_ratio,
        pay_history.pay_statistics_by_grade,
        pay_history.base_pay_histogram,
        pay_history.approx_median_pay,
        people.active_headcount_breakdown,
        people.gender_share,
        people.recent_new_hires,
        people.monthly_workforce_flows,
        people.top_hiring_departments,
        people.department_scorecard,
        people.tenure_bands,
        risk.workforce_risk_hot_spots,
        rollups.org_headcount_rollup,
        rollups.headcount_by_top_organization,
        rollups.cost_center_path_rollup,
        salaries.salary_by_job_level,
        salaries.merit_increase_bands,
        salaries.derived_pay_and_tenure,
        salaries.pay_equity_review,
        salaries.pay_equity_adjusted_gap,
        strategy.strategy_alignment_check,
        timelines.worker_entry_dates,
        timelines.job_pay_interval_overlap,
        timelines.employment_window_audit,
        timelines.employment_gap_fill,
        timelines.worker_status_as_of,
        trends.year_end_headcount_attrition,
        trends.fiscal_quarter_movements,
        trends.headcount_restatement_impact,
        trends.workforce_value_shares,
        trends.approx_monthly_movers,
    ),
    "streaming": (
        corrections.stream_correction_upsert,
        feed_ingest.stream_feed_ingest,
        profile_history.stream_worker_profile_history,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs}
