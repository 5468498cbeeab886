"""Each query against a DuckDB statement of the same result, on two table sets."""

from __future__ import annotations

import pytest

from rillet.plans import (
    activity, activity_sql, feeds, feeds_sql, ingest, ingest_sql, pauses, products, products_sql, quality, quality_sql,
    visits, visits_sql, words, words_sql,
)
from tests.compare import assert_same, duck
from tests.conftest import data_dir

PAIRS = {
    "parse_order_lines": (ingest.typed_order_lines, ingest_sql.PARSE_ORDER_LINES_SQL),
    "parse_product_lines": (ingest.typed_product_lines, ingest_sql.PARSE_PRODUCT_LINES_SQL),
    "parse_feed_lines": (feeds.parse_feed_lines, ingest_sql.PARSE_FEED_LINES_SQL),
    "load_product_file": (products.load_product_file, products_sql.LOAD_PRODUCT_FILE_SQL),
    "current_products": (products.current_products, products_sql.CURRENT_PRODUCTS_SQL),
    "products_as_of": (products.products_as_of, products_sql.PRODUCTS_AS_OF_SQL),
    "product_history": (products.product_history, products_sql.PRODUCT_HISTORY_SQL),
    "connect_order_product": (products.connect_order_product, products_sql.CONNECT_ORDER_PRODUCT_SQL),
    "enrich_changing": (products.enrich_changing_orders, products_sql.ENRICH_CHANGING_SQL),
    "enrich_file": (products.enrich_file_orders, products_sql.ENRICH_FILE_SQL),
    "lookup_inner": (products.lookup_inner_probes, products_sql.LOOKUP_INNER_SQL),
    "product_update_stats": (products.product_update_stats, products_sql.PRODUCT_UPDATE_STATS_SQL),
    "dimension_reconcile": (products.dimension_reconcile, products_sql.DIMENSION_RECONCILE_SQL),
    "lookup_miss_rate_by_hour": (products.lookup_miss_rate_by_hour, products_sql.LOOKUP_MISS_RATE_BY_HOUR_SQL),
    "enrichment_disagreement": (products.enrichment_disagreement, products_sql.ENRICHMENT_DISAGREEMENT_SQL),
    "order_volume": (products.order_volume_by_product_window, products_sql.ORDER_VOLUME_BY_PRODUCT_WINDOW_SQL),
    "top_products_per_hour": (products.top_products_per_hour, products_sql.TOP_PRODUCTS_PER_HOUR_SQL),
    "interval_pairs": (feeds.interval_pairs, feeds_sql.INTERVAL_PAIRS_SQL),
    "interval_unmatched_left": (feeds.interval_unmatched_left, feeds_sql.INTERVAL_UNMATCHED_LEFT_SQL),
    "interval_match_rate_by_key": (feeds.interval_match_rate_by_key, feeds_sql.INTERVAL_MATCH_RATE_BY_KEY_SQL),
    "interval_match": (feeds.interval_match, feeds_sql.INTERVAL_MATCH_SQL),
    "feed_late_counts": (feeds.feed_late_counts, feeds_sql.FEED_LATE_COUNTS_SQL),
    "tokens_space": (words.tokens_space, words_sql.TOKENS_SPACE_SQL),
    "tokens_words": (words.tokens_words, words_sql.TOKENS_WORDS_SQL),
    "word_totals_space": (words.word_totals_space, words_sql.WORD_TOTALS_SPACE_SQL),
    "word_totals_words": (words.word_totals_words, words_sql.WORD_TOTALS_WORDS_SQL),
    "wordcount_space": (words.wordcount_space, words_sql.WORDCOUNT_SPACE_SQL),
    "wordcount_words": (words.wordcount_words, words_sql.WORDCOUNT_WORDS_SQL),
    "top_words_per_hour": (words.top_words_per_hour, words_sql.TOP_WORDS_PER_HOUR_SQL),
    "decode_visit_records": (visits.decode_visit_records, visits_sql.DECODE_VISIT_RECORDS_SQL),
    "decode_topic_lines": (visits.decode_topic_lines, visits_sql.DECODE_TOPIC_LINES_SQL),
    "visit_page_flows": (pauses.visit_page_flows, visits_sql.VISIT_PAGE_FLOWS_SQL),
    "visits_per_user_minute": (visits.visits_per_user_minute, visits_sql.VISITS_PER_USER_MINUTE_SQL),
    "top_urls_per_day": (visits.top_urls_per_day, visits_sql.TOP_URLS_PER_DAY_SQL),
    "dedupe_log_lines": (quality.dedupe_log_lines, quality_sql.DEDUPE_LOG_LINES_SQL),
    "key_variant_report": (quality.key_variant_report, quality_sql.KEY_VARIANT_REPORT_SQL),
    "key_skew_report": (quality.key_skew_report, quality_sql.KEY_SKEW_REPORT_SQL),
    "render_activity_lines": (activity.render_activity_lines, activity_sql.RENDER_ACTIVITY_LINES_SQL),
    "busiest_windows_topk": (activity.busiest_windows_topk, activity_sql.BUSIEST_WINDOWS_TOPK_SQL),
    "backfill_sliding_activity": (activity.backfill_sliding_activity, activity_sql.BACKFILL_SLIDING_ACTIVITY_SQL),
    "click_etl": (visits.click_etl, visits_sql.CLICK_ETL_SQL),
    "sql_view_query": (visits.sql_view_query, visits_sql.VIEW_QUERY_SQL),
    "sliding_activity": (activity.sliding_activity, activity_sql.SLIDING_ACTIVITY_SQL),
    "sliding_activity_counts": (activity.sliding_activity_counts, activity_sql.SLIDING_ACTIVITY_COUNTS_SQL),
    "late_record_audit": (activity.late_record_audit, activity_sql.LATE_RECORD_AUDIT_SQL),
    "sliding_window_assign": (activity.sliding_window_assign, activity_sql.SLIDING_WINDOW_ASSIGN_SQL),
    "activity_per_minute": (activity.activity_per_minute, activity_sql.ACTIVITY_PER_MINUTE_SQL),
    "dropped_log_records": (activity.dropped_log_records, activity_sql.DROPPED_LOG_RECORDS_SQL),
    "late_rate_by_name_hour": (activity.late_rate_by_name_hour, activity_sql.LATE_RATE_BY_NAME_HOUR_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_sql(spark, name, tables):
    root = data_dir() / tables
    query, sql = PAIRS[name]
    n = assert_same(query(spark, str(root)), duck(root), sql)
    assert n > 0
