"""Registry of all jobs, exports and reports, keyed by CLI name."""

from tagloom.plans.audiences import selection, sizing
from tagloom.plans.catalog import drift, extracts
from tagloom.plans.dimensions import bulk, enrich, history, sync
from tagloom.plans.identity import guests, households
from tagloom.plans.ingest import (
    analytic_load,
    archives,
    change_feed,
    event_dedup,
    handover,
    landing,
    log_split,
    relay,
    routing,
)
from tagloom.plans.labels import (
    application,
    arrival_order,
    behaviour,
    demographics,
    expiring,
    purchases,
)
from tagloom.plans.models import learned_tags, lookalike, segments
from tagloom.plans.profiles import (
    accounts,
    age_bands,
    backfill,
    bounded,
    discounts,
    erasure,
    interests,
    loyalty,
    merge,
    preferences,
    tags,
    tallies,
)
from tagloom.plans.quality import gaps, inputs, lateness, log_fields, reconciliation
from tagloom.plans.trade import attribution, baskets, comments, events, orders, sales
from tagloom.plans.traffic import (
    app_health,
    keywords,
    search_terms,
    sessions,
    visitors,
    visits,
    windowed,
)

# Called with (tables, job, **options).
STREAMING_JOBS = {
    "topic-landing": landing.start_topic_landing,
    "change-ingest": change_feed.start_change_ingest,
    "table-feed": change_feed.start_table_feed,
    "log-split": log_split.start_log_split,
    "fact-routing": routing.start_fact_routing,
    "analytic-load": analytic_load.start_analytic_load,
    "audit-trail": archives.start_audit_trail,
    "exact-dedup": event_dedup.start_exact_dedup,
    "bounded-dedup": event_dedup.start_bounded_dedup,
    "relay": relay.start_relay,
    "dimension-sync": sync.start_dimension_sync,
    "detail-enrichment": enrich.start_detail_enrichment,
    "newer-accounts": history.start_newer_accounts,
    "behaviour-labels": behaviour.start_behaviour_labels,
    "purchase-labels": purchases.start_purchase_labels,
    "demographic-labels": demographics.start_demographic_labels,
    "all-labels": application.start_all_labels,
    "running-activity": arrival_order.start_running_activity,
    "arrival-snapshots": arrival_order.start_arrival_snapshots,
    "expiring-labels": expiring.start_expiring_labels,
    "profile-merge": merge.start_profile_merge,
    "profiles": merge.start_profiles,
    "day-profiles": merge.start_day_profiles,
    "bounded-profiles": bounded.start_bounded_profiles,
    "user-tags": tags.start_user_tags,
    "browsing-interests": interests.start_browsing_interests,
    "traffic-report": windowed.start_traffic_report,
    "page-visitors": windowed.start_page_visitors,
    "logins": windowed.start_logins,
    "cart-users": windowed.start_cart_users,
    "sessions": sessions.start_sessions,
    "term-tracking": search_terms.start_term_tracking,
    "order-table": orders.start_order_table,
    "trade-events": events.start_trade_events,
    "sku-sales": sales.start_sku_sales,
    "province-sales": sales.start_province_sales,
    "comment-ratings": comments.start_comment_ratings,
    "comment-orders": comments.start_comment_orders,
}

# Called with (tables, output, **options).
BATCH_JOBS = {
    "event-archive": archives.write_event_archive,
    "feed-from-position": handover.write_feed_from_position,
    "sku-catalog": extracts.write_sku_catalog,
    "category-hierarchy": extracts.write_category_hierarchy,
    "overwriting-load": bulk.write_overwriting_load,
    "purge": bulk.write_purged_table,
    "user-history": history.write_user_history,
    "profile-history": backfill.write_profile_history,
    "erased-copy": erasure.write_erased_copy,
    "age-bands": age_bands.write_age_bands,
    "visitor-summaries": visitors.write_visitor_summaries,
    "cart-audience": selection.write_cart_audience,
    "control-group": selection.write_control_group,
    "reach-summaries": sizing.write_reach_summaries,
    "learned-age-bands": learned_tags.write_learned_age_bands,
    "learned-genders": learned_tags.write_learned_genders,
    "lookalikes": lookalike.write_lookalikes,
    "shopper-segments": segments.write_shopper_segments,
    "quarantine": inputs.write_quarantine,
}

# Readers for job outputs with corrections applied, and reports built on those outputs.
# Called with (spark, output).
EXPORTS = {
    "dimension-sync": sync.read_cells,
    "behaviour-labels": behaviour.read_behaviour_labels,
    "arrival-snapshots": arrival_order.read_arrival_snapshots,
    "profiles": merge.read_profiles,
    "user-tags": tags.read_user_tags,
    "browsing-interests": interests.read_browsing_interests,
    "traffic-report": windowed.read_traffic,
    "daily-traffic": windowed.read_daily_traffic,
    "page-visitors": windowed.PAGE_VISITORS.read,
    "logins": windowed.LOGINS.read,
    "cart-users": windowed.CART_USERS.read,
    "sessions": sessions.SESSIONS.read,
    "term-tracking": search_terms.read_frequent_terms,
    "order-table": orders.read_order_table,
    "sku-sales": sales.read_sku_sales,
    "province-sales": sales.read_province_sales,
    "discount-labels": discounts.read_discount_labels,
    "erasure-audit": erasure.read_erasure_audit,
    "log-fields": log_fields.read_field_inventory,
}

# Called with (spark, data_dir); the result is published under the report's name.
REPORTS = {
    report.__name__: report
    for report in (
        sync.dim_row_counts,
        sync.dim_scan_first_rows,
        history.line_sku_as_of,
        accounts.body_measures_by_group,
        tallies.age_band_votes,
        tallies.profile_coverage,
        loyalty.buyer_value_tiers,
        loyalty.signup_retention,
        age_bands.age_band_accuracy,
        age_bands.score_factor_ablation,
        age_bands.score_weight_refit,
        preferences.purchase_preferences,
        preferences.search_interest_scores,
        app_health.app_health_by_version,
        search_terms.top_search_terms,
        keywords.search_keyword_counts,
        visitors.channel_uv,
        visitors.rolling_visitors_approx,
        visits.purchase_funnel,
        visits.display_click_through,
        attribution.order_activity_join,
        attribution.order_channel_attribution,
        sales.province_amount,
        sales.category_sales_rollup,
        baskets.skus_bought_together,
        sizing.audience_cube,
        sizing.audience_insight,
        sizing.audience_overlap,
        sizing.audience_reach_approx,
        guests.guest_event_stitch,
        households.identity_groups,
        households.age_band_spread,
        inputs.time_text_normalize,
        lateness.late_change_audit,
        lateness.late_allowance_losses,
        lateness.arrival_delay_quantiles,
        reconciliation.unmatched_order_details,
        reconciliation.order_amount_check,
        drift.catalog_drift_report,
        gaps.change_gap_audit,
    )
}
