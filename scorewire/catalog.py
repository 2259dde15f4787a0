"""Registry of all jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scorewire.models import anomalies, dropout, effects, forecast, segments, templates
from scorewire.plans.audits import coverage, join_state, producers, profiles
from scorewire.plans.audits import topics as topic_audits
from scorewire.plans.customers import (
    activity,
    enrichment,
    identity,
    repair,
    retention,
    tables,
)
from scorewire.plans.logs import duplicates, risk_lines, search, text_files, traces
from scorewire.plans.scores import cohorts, estimates, history
from scorewire.plans.topics import (
    cleaning,
    daily,
    decoding,
    recovery,
    republishing,
    store,
)
from scorewire.storage.outputs import read_table
from scorewire.streaming import (
    alert_feed,
    archiving,
    grace,
    handover,
    joins,
    logs,
    sessions,
    topics,
    totals,
    transitions,
    windows,
)

# Jobs that take a SparkSession and an archive directory. Those named `stream_...` replay the
# archive through a streaming job.
ARCHIVE_JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        text_files.text_scan_lines,
        text_files.line_contains,
        text_files.keyword_count,
        risk_lines.log_risk_count,
        risk_lines.log_risk,
        risk_lines.log_risk_recovered,
        risk_lines.log_json_tail,
        risk_lines.log_publish_delay,
        search.log_grep_context,
        search.log_term_counts,
        traces.log_error_traces,
        duplicates.log_duplicate_files,
        decoding.topic_value_decode,
        decoding.parse_risk,
        decoding.risk_events,
        decoding.parse_envelope,
        decoding.cdc_first_entry,
        decoding.parse_customer,
        decoding.cdc_republish,
        decoding.cdc_all_entries,
        cleaning.risk_validate_quarantine,
        cleaning.risk_dedup,
        daily.risk_daily_incremental,
        recovery.risk_sources_merge,
        recovery.log_topic_reconcile,
        republishing.lost_scores_republish,
        store.sorted_set_state,
        store.store_live_values,
        tables.cdc_birthyear,
        tables.customer_upsert,
        tables.customer_history,
        identity.customer_identity_groups,
        repair.birth_year_repair,
        enrichment.risk_join,
        enrichment.risk_kafka_payload,
        enrichment.risk_join_latest,
        enrichment.risk_join_asof,
        enrichment.activity_score_delay,
        activity.activity_step_stats,
        activity.customer_return_cohorts,
        retention.inactive_customer_purge,
        coverage.join_fanout_audit,
        coverage.risk_unmatched_customers,
        coverage.customers_overdue,
        join_state.join_state_sizing,
        profiles.cdc_drop_reasons,
        profiles.birthday_format_audit,
        topic_audits.topic_partition_audit,
        topic_audits.risk_delivery_lag,
        topic_audits.payload_field_census,
        producers.message_key_audit,
        producers.topic_outages,
        producers.risk_score_conflicts,
        cohorts.risk_by_birth_year,
        cohorts.risk_cohort_rollup,
        cohorts.risk_cohort_percentiles,
        cohorts.risk_top_customers,
        cohorts.risk_cohort_outliers,
        cohorts.risk_stratified_sample,
        cohorts.risk_age_regression,
        history.customer_risk_summary,
        history.risk_moving_average,
        history.risk_smoothed_score,
        history.risk_score_jumps,
        history.risk_negative_streaks,
        history.risk_trend_per_customer,
        estimates.approx_active_customers,
        estimates.approx_score_quantiles,
        estimates.approx_heavy_customers,
        estimates.approx_join_coverage,
        anomalies.risk_anomaly_model,
        dropout.customer_dropout_model,
        effects.risk_customer_day_effects,
        forecast.risk_score_forecast,
        segments.customer_risk_segments,
        templates.log_template_discovery,
        logs.stream_text_folder,
        logs.stream_log_risk,
        logs.stream_log_level_counts,
        archiving.stream_topic_archive,
        topics.stream_risk_events,
        topics.stream_cdc_birthyear,
        topics.stream_cdc_republish,
        topics.stream_cdc_router,
        topics.stream_risk_dedup,
        joins.stream_risk_join,
        joins.stream_risk_join_restart,
        handover.risk_join_handover,
        joins.stream_risk_join_bounded,
        joins.stream_risk_static_join,
        grace.stream_risk_join_grace,
        totals.stream_birth_year_totals,
        totals.stream_customer_risk_upsert,
        transitions.stream_risk_alerts,
        transitions.stream_cdc_dedup,
        windows.stream_risk_hourly,
        windows.stream_birth_decade_sliding,
        sessions.stream_risk_sessions,
        sessions.stream_silence_alerts,
        alert_feed.stream_alert_publish,
    )
}

# Streaming jobs that read live input. The replay job for NAME, if any, is `stream_NAME`.
LIVE_JOBS: dict[str, Callable[..., StreamingQuery]] = {
    "text_folder": logs.start_line_archive,
    "log_risk": logs.start_log_risk,
    "log_level_counts": logs.start_level_counts,
    "topic_archive": archiving.start_topic_archive,
    "risk_events": topics.start_risk_events,
    "cdc_birthyear": topics.start_birth_years,
    "cdc_republish": topics.start_republishing,
    "cdc_router": topics.start_routing,
    "risk_dedup": topics.start_deduplicating,
    "risk_join": joins.start_risk_join,
    "risk_join_handover": handover.start_handover,
    "risk_join_respread": handover.start_respread_join,
    "risk_join_bounded": joins.start_bounded_join,
    "risk_static_join": joins.start_static_join,
    "risk_join_grace": grace.start_grace_join,
    "birth_year_totals": totals.start_year_totals,
    "customer_risk_upsert": totals.start_customer_risk,
    "risk_alerts": transitions.start_alerts,
    "cdc_dedup": transitions.start_year_changes,
    "risk_hourly": windows.start_hourly,
    "birth_decade_sliding": windows.start_decade_windows,
    "risk_sessions": sessions.start_visits,
    "silence_alerts": sessions.start_silence_alerts,
    "alert_publish": alert_feed.start_alert_feed,
}

# Readers for results that cannot be read as a plain Parquet folder.
STORED_RESULTS: dict[str, Callable[..., DataFrame]] = {
    "table": read_table,
    "archive_manifest": archiving.archive_manifest,
    "customer_upsert": tables.read_customers,
    "risk_daily_incremental": daily.read_daily_risk,
    "risk_sources_merge": recovery.read_scorings,
    "log_level_counts": logs.read_level_counts,
    "birth_year_totals": totals.read_year_totals,
    "customer_risk_upsert": totals.read_customer_risk,
    "risk_hourly": windows.read_hourly,
    "birth_decade_sliding": windows.read_decade_windows,
    "risk_sessions": sessions.read_visits,
}
