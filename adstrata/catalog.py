"""Registry of named queries. Each takes a SparkSession and an input directory, which it does not modify."""

from adstrata.audits import content, drift, routing, topic
from adstrata.models import (
    balancing,
    demographics,
    forecast,
    markov,
    networks,
    placement,
    recommendations,
    response,
    segments,
)
from adstrata.operators import parsing
from adstrata.plans import (
    bronze_upkeep,
    corrections,
    counters,
    end_to_end,
    load,
    profiles,
    refresh,
    repairs,
    route,
    transfer,
)
from adstrata.reports import (
    attribution,
    audiences,
    breakdowns,
    confidence,
    effects,
    estimates,
    journeys,
    previews,
    privacy,
    trends,
)
from adstrata.streaming import (
    clicks,
    frequency_cap,
    heavy_pages,
    ingest,
    layers,
    new_audience,
    repeats,
    service,
    sessions,
    windows,
)

QUERIES = {
    query.__name__: query
    for query in (
        parsing.parse_messages,
        bronze_upkeep.repair_processed_flags,
        bronze_upkeep.remove_replayed_rows,
        bronze_upkeep.archive_processed_bronze,
        corrections.recover_rejected_rows,
        corrections.reroute_after_rule_change,
        corrections.purge_click_spammers,
        counters.gold_counters,
        counters.engagement_counts,
        counters.merge_advertiser_counters,
        end_to_end.first_start_to_gold,
        end_to_end.resume_stored_layers,
        load.backfill_with_serial_ids,
        profiles.user_profile_history,
        refresh.refresh_gold,
        refresh.refresh_gold_incrementally,
        refresh.gold_as_stored,
        refresh.refresh_gold_strict,
        repairs.repair_silver_from_bronze,
        repairs.release_quarantine,
        route.route_bronze_to_silver,
        route.bronze_after_routing,
        transfer.publish_gold_to_database,
        clicks.stream_click_matching,
        frequency_cap.stream_frequency_cap,
        heavy_pages.approx_heavy_pages,
        ingest.ingest_topic_to_bronze,
        ingest.ingest_topic_to_database,
        layers.stream_route_bronze,
        layers.stream_live_gold,
        layers.stream_topic_to_gold,
        new_audience.stream_new_audience,
        repeats.stream_drop_repeats,
        service.run_on_schedule,
        sessions.stream_user_sessions,
        windows.stream_window_rates,
        windows.stream_reject_monitor,
        content.bronze_column_profile,
        content.unrecognised_values,
        content.advertiser_spelling_variants,
        content.reject_reasons,
        content.rejection_bias,
        drift.feed_drift,
        routing.layer_status,
        routing.pending_backlog,
        routing.primary_key_conflicts,
        routing.reconcile_layers,
        routing.routing_latency,
        topic.overlong_fields,
        topic.malformed_messages,
        topic.topic_delivery_audit,
        topic.sender_health,
        attribution.last_touch_attribution,
        attribution.linear_attribution,
        audiences.reach_and_frequency,
        audiences.audience_overlap,
        audiences.cohort_retention,
        breakdowns.income_shares_all_bands,
        breakdowns.top_locations,
        breakdowns.campaign_ranking,
        breakdowns.all_listed_campaigns,
        breakdowns.geography_rollup,
        breakdowns.page_performance,
        breakdowns.demographic_cube,
        confidence.gold_rate_intervals,
        effects.ctr_change_drivers,
        estimates.approx_rolling_reach,
        estimates.approx_segment_reach,
        estimates.approx_similar_audiences,
        journeys.repeat_click_filter,
        journeys.frequency_response,
        journeys.ordered_funnel,
        journeys.approx_conversion_delay,
        previews.gold_by_main_spelling,
        previews.backlog_gold_impact,
        privacy.private_audience_report,
        trends.daily_rate_trend,
        trends.ctr_anomalies,
        trends.gold_hourly_history,
        balancing.audience_balancing_weights,
        demographics.infer_unknown_demographics,
        forecast.impression_forecast,
        markov.markov_attribution,
        networks.click_rings,
        networks.page_importance,
        placement.page_reach_plan,
        recommendations.advertiser_recommendations,
        response.click_model,
        response.conversion_model,
        segments.audience_segments,
    )
}
