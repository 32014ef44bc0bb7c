"""Batch job entry points.

Each job takes a SparkSession and the ``source`` of the raw feeds, and returns a DataFrame. All
other parameters are keyword-only. Jobs that write output accept an ``output_dir``, which defaults
to a new directory under ``spark.checkpoint.dir``.
"""

from packlens.plans.estimates.samples import (
    sampled_pack_patterns,
    stratified_kpi_sample,
)
from packlens.plans.estimates.sketches import (
    approx_daily_usage_quantiles,
    approx_heavy_keys,
    approx_kpi_percentiles,
    approx_pack_reach,
    approx_rolling_active_subscribers,
)
from packlens.plans.feeds.audits import (
    feed_control_totals,
    feed_quality_report,
    key_match_audit,
    master_duplicate_keys,
    recharge_line_flags,
    zero_recharge_subscribers,
)
from packlens.plans.feeds.deliveries import (
    delivery_completeness,
    repeated_record_impact,
)
from packlens.plans.feeds.ingest import (
    data_ingest,
    decrement_ingest,
    monthly_arpu_extract,
    recharge_ingest,
    voice_ingest,
)
from packlens.plans.feeds.profiles import delimited_file_profile, feed_field_profile
from packlens.plans.feeds.reconciliation import load_reconciliation
from packlens.plans.feeds.scans import delimited_file_fields
from packlens.plans.models.lapse import pack_lapse_scores
from packlens.plans.models.recommendations import pack_recommendations
from packlens.plans.models.revenue import loss_risk_scores, net_arpu_drivers
from packlens.plans.models.uplift import pack_usage_uplift
from packlens.plans.packs.baskets import (
    basket_export,
    keyed_recharge_lists,
    numbered_repeat_purchases,
)
from packlens.plans.packs.cross_sell import (
    pack_association_rules,
    pack_pair_affinity,
    rule_based_offers,
)
from packlens.plans.packs.journeys import (
    combo_migration,
    combo_share_projection,
    pack_buyer_retention,
    pack_repurchase_gaps,
    pack_sequence_patterns,
)
from packlens.plans.packs.lifecycles import pack_buyer_survival, pack_sales_shifts
from packlens.plans.packs.patterns import (
    basket_file_patterns,
    closed_pack_patterns,
    pack_patterns,
    pattern_circle_contrast,
    pattern_monthly_trend,
    pattern_usage_profile,
    repeat_pack_patterns,
)
from packlens.plans.packs.price_lists import denomination_audit, price_list_sensitivity
from packlens.plans.packs.ranges import pack_range_selection
from packlens.plans.reports.bridge import net_revenue_bridge
from packlens.plans.reports.combos import (
    combo_circle_comparison,
    combo_kpi_summary,
    combo_report,
    pack_buyer_contrast,
    top_combo_subscribers,
)
from packlens.plans.reports.margins import pack_margin_statement
from packlens.plans.reports.revenue import (
    arpu_decile_profile,
    combo_arpu_trend,
    kpi_correlations,
    loss_making_combos,
    tenure_basket_cube,
)
from packlens.plans.reports.usage import (
    profile_change_by_combo,
    usage_around_first_pack,
    voice_by_latest_pack,
    weekly_usage_by_combo,
)
from packlens.plans.segments.clustering import (
    segment_assignments,
    segment_count_choice,
    segment_elbow,
    segment_profiles,
)
from packlens.plans.segments.features import (
    clipped_kpis,
    kpi_percentiles,
    scaled_kpis,
    usage_lookalikes,
    usage_principal_components,
)
from packlens.plans.segments.repeatable import (
    repeatable_segments,
    segment_combo_levels,
    segment_migration,
    segment_pack_affinity,
    segment_silhouette,
)
from packlens.plans.study import monthly_study_run, study_pack_sets
from packlens.plans.subscribers.cohort import (
    cohort_funnel,
    cohort_members,
    profile_snapshot_extract,
)
from packlens.plans.subscribers.kpis import (
    monthly_kpi_backfill,
    subscriber_kpis,
    usage_decrement_kpis,
)
from packlens.plans.subscribers.series import (
    daily_balance_movement,
    daily_subscriber_facts,
    weekly_kpi_export,
)
from packlens.plans.subscribers.upkeep import (
    late_data_restatement,
    master_arpu_upsert,
    monthly_usage_upsert,
)

__all__ = [
    "approx_daily_usage_quantiles",
    "approx_heavy_keys",
    "approx_kpi_percentiles",
    "approx_pack_reach",
    "approx_rolling_active_subscribers",
    "arpu_decile_profile",
    "basket_export",
    "basket_file_patterns",
    "clipped_kpis",
    "closed_pack_patterns",
    "cohort_funnel",
    "cohort_members",
    "combo_arpu_trend",
    "combo_circle_comparison",
    "combo_kpi_summary",
    "combo_migration",
    "combo_report",
    "combo_share_projection",
    "daily_balance_movement",
    "daily_subscriber_facts",
    "data_ingest",
    "decrement_ingest",
    "delimited_file_fields",
    "delimited_file_profile",
    "delivery_completeness",
    "denomination_audit",
    "feed_control_totals",
    "feed_field_profile",
    "feed_quality_report",
    "key_match_audit",
    "keyed_recharge_lists",
    "kpi_correlations",
    "kpi_percentiles",
    "late_data_restatement",
    "load_reconciliation",
    "loss_making_combos",
    "loss_risk_scores",
    "master_arpu_upsert",
    "master_duplicate_keys",
    "monthly_arpu_extract",
    "monthly_kpi_backfill",
    "monthly_study_run",
    "monthly_usage_upsert",
    "net_arpu_drivers",
    "net_revenue_bridge",
    "numbered_repeat_purchases",
    "pack_association_rules",
    "pack_buyer_contrast",
    "pack_buyer_retention",
    "pack_buyer_survival",
    "pack_lapse_scores",
    "pack_margin_statement",
    "pack_pair_affinity",
    "pack_patterns",
    "pack_range_selection",
    "pack_recommendations",
    "pack_repurchase_gaps",
    "pack_sales_shifts",
    "pack_sequence_patterns",
    "pack_usage_uplift",
    "pattern_circle_contrast",
    "pattern_monthly_trend",
    "pattern_usage_profile",
    "price_list_sensitivity",
    "profile_change_by_combo",
    "profile_snapshot_extract",
    "recharge_ingest",
    "recharge_line_flags",
    "repeat_pack_patterns",
    "repeatable_segments",
    "repeated_record_impact",
    "rule_based_offers",
    "sampled_pack_patterns",
    "scaled_kpis",
    "segment_assignments",
    "segment_combo_levels",
    "segment_count_choice",
    "segment_elbow",
    "segment_migration",
    "segment_pack_affinity",
    "segment_profiles",
    "segment_silhouette",
    "stratified_kpi_sample",
    "study_pack_sets",
    "subscriber_kpis",
    "tenure_basket_cube",
    "top_combo_subscribers",
    "usage_around_first_pack",
    "usage_decrement_kpis",
    "usage_lookalikes",
    "usage_principal_components",
    "voice_by_latest_pack",
    "voice_ingest",
    "weekly_kpi_export",
    "weekly_usage_by_combo",
    "zero_recharge_subscribers",
]
