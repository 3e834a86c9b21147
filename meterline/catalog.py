"""The jobs that run on a data folder, by name. Each takes a session and the folder's path."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from meterline.analytics import (
    boroughs,
    dashboard,
    occupancy,
    prices,
    routes,
    sharing,
    spikes,
    waits,
    zones,
)
from meterline.estimates import distinct_routes, heavy_routes, quantiles, sampling
from meterline.models import anomalies, forecast, quotes, rhythms, tariff, tips
from meterline.network import communities, fleet, flow_rank, paths, runs
from meterline.plans import (
    archive,
    backfill,
    changed_days,
    daily_table,
    etl,
    fleets,
    input_checks,
    run_history,
    scheduled,
    statistics,
    stats_refresh,
    trip_store,
    version_history,
    zone_lookup,
)
from meterline.quality import (
    bounds,
    charges,
    corrections,
    drift,
    duplicates,
    fare_outliers,
    funnel,
    gaps,
    lineage,
    net_revenue,
    profile,
    refunds,
    rejects,
    repair,
    timing,
    zone_coverage,
)
from meterline.streaming import compacted, intake, monitors, spells, updates, windows

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        etl.trip_etl_run,
        statistics.borough_stats,
        statistics.hourly_stats,
        statistics.weekend_stats,
        scheduled.scheduled_run_report,
        run_history.run_summary_history,
        input_checks.input_check,
        zone_lookup.zone_lookup_load,
        daily_table.daily_partitioned_write,
        backfill.monthly_backfill,
        archive.archive_csv_ingest,
        fleets.two_fleet_borough_stats,
        trip_store.trip_updates_merge,
        version_history.trip_version_history,
        changed_days.changed_days_rewrite,
        stats_refresh.borough_stats_refresh,
        zone_lookup.zone_lookup_upsert,
        funnel.quality_funnel,
        funnel.valid_trip_metrics,
        rejects.reject_quarantine,
        rejects.rule_failure_counts,
        profile.column_profile,
        duplicates.duplicate_rides,
        refunds.refund_matching,
        charges.charge_reconciliation,
        zone_coverage.zone_coverage_audit,
        lineage.borough_stats_lineage,
        drift.monthly_drift,
        fare_outliers.route_fare_outliers,
        net_revenue.revenue_bridge,
        bounds.rule_bound_sweep,
        corrections.corrected_fields,
        timing.clock_faults,
        timing.update_delays,
        gaps.feed_gaps,
        repair.rejected_trip_repair,
        boroughs.top_boroughs,
        prices.payment_type_stats,
        dashboard.dashboard_cube,
        zones.zone_ranking,
        boroughs.borough_flow_matrix,
        routes.top_routes,
        dashboard.weekday_hour_heatmap,
        boroughs.daily_borough_trend,
        zones.airport_traffic,
        prices.distance_band_prices,
        zones.zone_hourly_balance,
        routes.route_travel_times,
        spikes.demand_spikes,
        occupancy.peak_concurrent_trips,
        waits.wait_for_next_pickup,
        sharing.shareable_trips,
        quantiles.approx_fare_quantiles,
        distinct_routes.approx_distinct_routes,
        heavy_routes.approx_heavy_routes,
        sampling.sampled_hourly_stats,
        intake.stream_processed_trips,
        monitors.stream_running_stats,
        windows.stream_ten_minute_demand,
        windows.stream_trailing_hour,
        intake.stream_resend_filter,
        updates.stream_updates_upsert,
        spells.stream_busy_spells,
        updates.stream_late_split,
        monitors.stream_quality_alerts,
        compacted.stream_table_compaction,
        flow_rank.zone_flow_rank,
        paths.fastest_zone_paths,
        runs.trip_chains,
        communities.zone_communities,
        fleet.minimum_fleet_plan,
        tariff.fare_tariff_fit,
        quotes.upfront_fare_prediction,
        quotes.duration_prediction,
        forecast.demand_forecast,
        tips.tip_prediction,
        rhythms.zone_profile_clusters,
        anomalies.trip_anomaly_scores,
    )
}
