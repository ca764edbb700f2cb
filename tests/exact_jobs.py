"""Maps every job with an exact result to its equivalent reference SQL query."""

from sluiceway.jobs import (
    alerts,
    board,
    custom,
    delivery,
    drills,
    generated,
    joins,
    lateness,
    layout,
    monitor,
    rolling,
    routing,
    running,
    sql,
    stream_windows,
    tables,
    timers,
    topics,
    upgrades,
    windows,
    words,
)

EXACT_JOBS = {
    alerts.level_jump_alerts: alerts.LEVEL_JUMPS_SQL,
    alerts.top_jumping_sensors: alerts.TOP_SENSORS_BY_JUMPS_SQL,
    alerts.last_high_level_ttl_read: alerts.HIGH_LEVEL_TTL_ON_READ_SQL,
    alerts.last_high_level_ttl_write: alerts.HIGH_LEVEL_TTL_ON_WRITE_SQL,
    alerts.dynamic_threshold_alerts: alerts.THRESHOLD_ALERTS_SQL,
    alerts.threshold_breach_episodes: alerts.BREACH_EPISODES_SQL,
    delivery.bulk_file_archive: delivery.ARCHIVED_READINGS_SQL,
    delivery.database_insert_readings: delivery.FIRST_READING_PER_KEY_SQL,
    generated.numbered_line_source: generated.NUMBERED_LINES_SQL,
    joins.site_stream_join: joins.SITE_PAIRS_SQL,
    joins.gate_window_join: joins.WINDOW_PAIRS_SQL,
    joins.gate_interval_join: joins.INTERVAL_PAIRS_SQL,
    joins.gate_interval_join_low_latency: joins.INTERVAL_PAIRS_SQL,
    joins.gate_interval_join_late: joins.PAIRS_AND_LATE_ROWS_SQL,
    lateness.per_row_watermark_windows: lateness.ON_TIME_WINDOWS_SQL,
    lateness.window_top_levels_stream: lateness.ON_TIME_TOP_LEVELS_SQL,
    lateness.idle_shard_windows: lateness.PARITY_WINDOWS_SQL,
    lateness.late_window_revisions: lateness.WINDOW_REVISIONS_SQL,
    lateness.late_readings_output: lateness.TOO_LATE_READINGS_SQL,
    lateness.lateness_audit: lateness.LATENESS_SQL,
    lateness.periodic_watermark_audit: lateness.PERIODIC_LATENESS_SQL,
    lateness.watermark_delay_tradeoff: lateness.LATENESS_POLICY_OUTCOMES_SQL,
    lateness.gateway_progress: lateness.GATEWAY_PROGRESS_SQL,
    layout.shard_by_number: layout.NUMBER_SHARDS_SQL,
    monitor.sensor_monitor_app: monitor.MONITOR_SUMMARY_SQL,
    rolling.rolling_sum: rolling.ROLLING_SUM_SQL,
    rolling.rolling_min_max: rolling.ROLLING_EXTREMES_SQL,
    rolling.rolling_reduce: rolling.LATEST_TIME_AND_SUM_SQL,
    rolling.rolling_max_by: rolling.HIGHEST_READING_SQL,
    rolling.rolling_min_by: rolling.LOWEST_READING_SQL,
    rolling.rolling_custom_fold: rolling.LATEST_HIGHEST_READING_SQL,
    routing.sensor_line_ingest: routing.CLASSIFIED_LINES_SQL,
    routing.sensor_route_outputs: routing.ROUTED_READINGS_SQL,
    routing.high_level_warnings: routing.READINGS_AND_WARNINGS_SQL,
    routing.number_parity_split: routing.PARITY_BRANCHES_SQL,
    routing.sensor_filter: routing.ONE_SENSOR_SQL,
    routing.sensor_id_projection: routing.SENSOR_IDS_SQL,
    routing.sensor_field_expansion: routing.EXPANDED_FIELDS_SQL,
    routing.number_union: routing.ALL_NUMBERS_SQL,
    routing.number_text_merge: routing.NUMBERS_AND_TEXT_SQL,
    running.running_level_total: running.RUNNING_TOTAL_SQL,
    running.running_level_average: running.RUNNING_AVERAGE_SQL,
    running.running_top_levels: running.RUNNING_TOP_LEVELS_SQL,
    running.running_top_numbers: running.RUNNING_TOP_NUMBERS_SQL,
    running.running_level_extremes: running.RUNNING_EXTREMES_SQL,
    running.running_level_histogram: running.HISTOGRAM_CHANGES_SQL,
    running.sensor_level_histograms: running.HISTOGRAMS_SQL,
    running.gateway_running_count: running.GATEWAY_COUNTS_SQL,
    running.sum_changelog: running.SUM_CHANGES_SQL,
    sql.sql_sum_insert: sql.GATEWAY_SUMS_SQL,
    sql.sql_view_chain: sql.UPPER_GATEWAY_SUMS_SQL,
    sql.sql_filter_append: sql.READINGS_AFTER_START_SQL,
    sql.sensor_id_hash: sql.ID_HASHES_SQL,
    sql.weighted_score_average: sql.WEIGHTED_AVERAGES_SQL,
    sql.weighted_score_average_stream: sql.WEIGHTED_AVERAGES_SQL,
    sql.top_two_numbers: sql.TWO_LARGEST_NUMBERS_SQL,
    stream_windows.arrival_window_contents: stream_windows.ARRIVAL_CONTENTS_SQL,
    stream_windows.arrival_window_reduce: stream_windows.ARRIVAL_REDUCE_SQL,
    stream_windows.arrival_window_sum: stream_windows.ARRIVAL_SUMS_SQL,
    stream_windows.ordered_stream_windows: stream_windows.CLOSED_WINDOWS_SQL,
    stream_windows.session_windows: stream_windows.SESSIONS_SQL,
    stream_windows.count_window_sliding: stream_windows.LAST_FIVE_READINGS_SQL,
    tables.latest_reading_upsert: tables.LATEST_READINGS_SQL,
    tables.late_backfill_merge: tables.BACKFILLED_TOTALS_SQL,
    tables.merged_feed_dedup: tables.MERGED_HISTORY_SQL,
    timers.event_time_timers: timers.FIRED_EVENT_TIMERS_SQL,
    timers.arrival_time_timers: timers.FIRED_ARRIVAL_TIMERS_SQL,
    timers.silent_sensor_alerts: timers.INACTIVITY_ALERTS_SQL,
    topics.topic_consume: topics.TOPIC_LINES_SQL,
    topics.topic_consume_committed: topics.COMMITTED_LINES_SQL,
    topics.topic_to_sensor_totals: topics.COMMITTED_TOTALS_SQL,
    topics.topic_relay_exactly_once: topics.RELAYED_LINES_SQL,
    topics.topic_publish_values: topics.UNKEYED_MESSAGES_SQL,
    topics.topic_publish_keyed: topics.KEYED_MESSAGES_SQL,
    windows.window_top_levels: windows.TOP_LEVELS_SQL,
    windows.event_window_tumbling: windows.TUMBLING_TOTALS_SQL,
    windows.event_window_sliding: windows.SLIDING_TOTALS_SQL,
    windows.all_sensor_windows: windows.NETWORK_TOTALS_SQL,
    windows.arrival_window_sliding: windows.SLIDING_ARRIVAL_TOTALS_SQL,
    windows.session_windows_dynamic: windows.DYNAMIC_GAP_SESSIONS_SQL,
    windows.count_window_tumbling: windows.TUMBLING_COUNT_WINDOWS_SQL,
    words.word_count_files: words.WORD_COUNT_SQL,
    words.word_count_resume: words.WORD_COUNT_SQL,
    words.word_count_running: words.RUNNING_WORD_COUNT_SQL,
    words.split_words_lateral: words.WORD_LENGTHS_SQL,
    words.split_words_left_lateral: words.WORD_LENGTHS_OF_ALL_LINES_SQL,
    board.live_alarm_board: board.BOARD_PER_DELIVERY_SQL,
    drills.window_relay_drill: topics.CLOSED_WINDOW_TOTALS_SQL,
    upgrades.saved_state_upgrade: upgrades.ALERTS_ABOVE_MEAN_SQL,
    sql.sql_stream_score_bands: sql.SCORE_BANDS_SQL,
    timers.cancellable_event_timers: timers.FIRED_UNCANCELLED_TIMERS_SQL,
    custom.window_custom_accumulator: custom.LARGEST_RISES_SQL,
    custom.window_custom_process: custom.MEDIAN_OUTLIERS_SQL,
    custom.named_table_aggregate: custom.LEVEL_RANGES_SQL,
    topics.topic_window_relay: topics.CLOSED_WINDOW_TOTALS_SQL,
    drills.topic_relay_drill: topics.RELAYED_LINES_SQL,
}
