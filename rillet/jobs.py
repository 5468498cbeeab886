"""Named batch jobs over a folder of raw tables, for the command line and schedulers.

Each job takes ``(spark, tables)`` where ``tables`` holds ``<name>.parquet``
for every raw input, and returns its result DataFrame.

Each stream job takes the session, its folders of line files in order, an
output folder, a checkpoint folder and its own options, and starts the query.
"""

from __future__ import annotations

from rillet.plans import activity, feeds, hooks, ingest, inputs, pauses, product_file, products, quality, recovery, visits, words
from rillet.streaming.activity import exact_activity_stream, progress_activity_stream
from rillet.streaming.feeds import exact_interval_stream, unanswered_stream, watermark_interval_stream
from rillet.streaming.products import enrich_changing_stream, enrich_expiring_stream, publish_renames_stream, upsert_products_stream
from rillet.streaming.text_folder import text_folder_stream
from rillet.streaming.words import wordcount_stream

JOBS = {
    # Typed inputs and quality.
    "typed_logs": ingest.typed_log_lines,
    "typed_orders": ingest.typed_order_lines,
    "typed_products": ingest.typed_product_lines,
    "typed_feeds": feeds.parse_feed_lines,
    "product_file_dimension": products.load_product_file,
    "visits": visits.decode_visit_records,
    "topic_lines": visits.decode_topic_lines,
    "rejected_rows": quality.malformed_line_report,
    "recovered_logs": recovery.recover_log_lines,
    "deduplicated_logs": quality.dedupe_log_lines,
    "key_skew": quality.key_skew_report,
    "key_variants": quality.key_variant_report,
    # Activity windows.
    "sliding_activity": activity.sliding_activity,
    "multi_input_activity": inputs.multi_input_activity,
    "sliding_activity_counts": activity.sliding_activity_counts,
    "window_assignment": activity.sliding_window_assign,
    "lateness_audit": activity.late_record_audit,
    "emissions": activity.sliding_activity_emissions,
    "dropped_records": activity.dropped_log_records,
    "late_rates": activity.late_rate_by_name_hour,
    "activity_lines": activity.render_activity_lines,
    "activity_per_minute": activity.activity_per_minute,
    "delay_quantiles": activity.event_delay_quantiles,
    "busiest_windows": activity.busiest_windows_topk,
    # Words.
    "wordcount_space": words.wordcount_space,
    "wordcount_words": words.wordcount_words,
    "tokens_space": words.tokens_space,
    "tokens_words": words.tokens_words,
    "word_totals_space": words.word_totals_space,
    "word_totals_words": words.word_totals_words,
    "top_words_per_hour": words.top_words_per_hour,
    "frequent_words": words.approx_top_words,
    "distinct_words_per_hour": words.approx_distinct_words_per_hour,
    # Feeds.
    "interval_pairs": feeds.interval_pairs,
    "interval_match": feeds.interval_match,
    "unmatched_left": feeds.interval_unmatched_left,
    "match_rate_by_key": feeds.interval_match_rate_by_key,
    "gap_profile": feeds.interval_gap_profile,
    "feed_late_counts": feeds.feed_late_counts,
    # Products.
    "enrich_changing": products.enrich_changing_orders,
    "enrich_expiring": products.enrich_expiring_orders,
    "enrich_file": products.enrich_file_orders,
    "lookup_inner": products.lookup_inner_probes,
    "current_products": products.current_products,
    "product_history": products.product_history,
    "products_as_of": products.products_as_of,
    "connected_stream": products.connect_order_product,
    "lookup_miss_rates": products.lookup_miss_rate_by_hour,
    "enrichment_disagreement": products.enrichment_disagreement,
    "order_volume": products.order_volume_by_product_window,
    "top_products_per_hour": products.top_products_per_hour,
    "repair_unnamed_orders": products.repair_unnamed_orders,
    "refresh_product_file": product_file.refresh_product_file,
    "product_update_stats": products.product_update_stats,
    "dimension_reconcile": products.dimension_reconcile,
    # Visits.
    "click_copy": visits.click_etl,
    "visits_per_user_minute": visits.visits_per_user_minute,
    "top_urls_per_day": visits.top_urls_per_day,
    "distinct_users_per_hour": visits.approx_distinct_users_per_hour,
    "page_flows": pauses.visit_page_flows,
    "visit_view_query": visits.sql_view_query,
    # User functions.
    "user_flat_map": hooks.user_flat_map_job,
    "user_map_function": hooks.user_map_function,
    "user_window_function": hooks.user_window_function,
}

STREAMS = {
    "wordcount": wordcount_stream,
    "sliding_activity": exact_activity_stream,
    "multi_input_activity": progress_activity_stream,
    "text_folder": text_folder_stream,
    "interval_match": exact_interval_stream,
    "interval_match_watermark": watermark_interval_stream,
    "unanswered_events": unanswered_stream,
    "product_renames": publish_renames_stream,
    "enrich_changing": enrich_changing_stream,
    "enrich_expiring": enrich_expiring_stream,
    "current_products": upsert_products_stream,
}
