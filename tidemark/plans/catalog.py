"""Every named job, by name, for the command line and for tests."""

from __future__ import annotations

from tidemark.plans import bids, lookups, records, store, streams, views

JOBS = {
    "bid_messages_strict_decode": bids.bid_messages_strict_decode,
    "bid_time_local": bids.bid_time_local,
    "bid_time_epoch_millis": bids.bid_time_epoch_millis,
    "supplier_window_sums": bids.supplier_window_sums,
    "supplier_window_top3_batch": bids.supplier_window_top3_batch,
    "supplier_top_totals": bids.supplier_top_totals,
    "supplier_spend_totals": bids.supplier_spend_totals,
    "late_bid_report": bids.late_bid_report,
    "view_messages_unreadable": views.view_messages_unreadable,
    "product_name_words": views.product_name_words,
    "product_name_upper": views.product_name_upper,
    "keyword_counts_all_rows": views.keyword_counts_all_rows,
    "province_top_keywords": views.province_top_keywords,
    "female_top_keywords": views.female_top_keywords,
    "late_view_report": views.late_view_report,
    "changelog_live_writes": store.changelog_live_writes,
    "store_string_from_changes": store.store_string_from_changes,
    "store_hash_from_changes": store.store_hash_from_changes,
    "store_list_from_changes": store.store_list_from_changes,
    "store_set_from_changes": store.store_set_from_changes,
    "store_ttl_from_changes": store.store_ttl_from_changes,
    "store_from_retract_stream": store.store_from_retract_stream,
    "store_snapshot_merge": store.store_snapshot_merge,
    "lookup_string_values": lookups.lookup_string_values,
    "lookup_hash_values": lookups.lookup_hash_values,
    "lookup_list_values": lookups.lookup_list_values,
    "lookup_set_values": lookups.lookup_set_values,
    "lookup_zset_members": lookups.lookup_zset_members,
    "unpack_lookup_keys": lookups.unpack_lookup_keys,
    "probe_time_local_text": lookups.probe_time_local_text,
    "lookup_put_if_absent": lookups.lookup_put_if_absent,
    "lookup_put_always": lookups.lookup_put_always,
    "lookup_hash_put_if_absent": lookups.lookup_hash_put_if_absent,
    "lookup_hash_put_always": lookups.lookup_hash_put_always,
    "store_hit_report": lookups.store_hit_report,
    "text_records_typed": records.text_records_typed,
    "text_int_arrays": records.text_int_arrays,
    "text_multisets": records.text_multisets,
    "text_pair_maps": records.text_pair_maps,
    "text_struct_rows": records.text_struct_rows,
    "strip_time_fraction": records.strip_time_fraction,
    "bid_topics_read": streams.bid_topics_read,
    "bid_topics_replay": streams.bid_topics_replay,
    "view_messages_ingest": streams.view_messages_ingest,
    "keyword_window_counts": streams.keyword_window_counts,
    "supplier_window_top3": streams.supplier_window_top3,
    "page_view_publish": streams.page_view_publish,
    "page_view_keyword_counts": streams.page_view_keyword_counts,
    "lookup_cached_stream": streams.lookup_cached_stream,
    "lookup_as_of_stream": streams.lookup_as_of_stream,
    "lookup_write_through_stream": streams.lookup_write_through_stream,
    "lookup_hash_write_through_stream": streams.lookup_hash_write_through_stream,
    "store_changelog_sink": streams.store_changelog_sink,
    "store_list_changelog_sink": streams.store_list_changelog_sink,
    "page_view_keyword_counts_sql": streams.page_view_keyword_counts_sql,
    "supplier_top3_revisions": bids.supplier_top3_revisions,
    "hot_word_reports": views.hot_word_reports,
    "store_export_changes": store.store_export_changes,
    "supplier_window_aggregate_stream": streams.supplier_window_aggregate_stream,
    "province_hot_words_store": streams.province_hot_words_store,
    "page_view_publish_stream": streams.page_view_publish_stream,
    "lookup_put_if_absent_stream": streams.lookup_put_if_absent_stream,
    "store_expiring_changelog_sink": streams.store_expiring_changelog_sink,
    "page_views_once_ingest": streams.page_views_once_ingest,
    "keyword_counts_backfill": views.keyword_counts_backfill,
    "hot_word_trends": views.hot_word_trends,
    "watermark_delay_report": bids.watermark_delay_report,
    "store_value_history": store.store_value_history,
    "supplier_scoreboard_store": streams.supplier_scoreboard_store,
    "supplier_lead_counts_stream": streams.supplier_lead_counts_stream,
}
