"""Reference SQL defining the expected output of each job that produces exact results."""

from tallyfit.plans import (
    access_log,
    access_log_sql,
    archive,
    archive_sql,
    estimators,
    estimators_sql,
    lists,
    lists_sql,
    models,
    models_sql,
    songs,
    songs_sql,
    streams,
    streams_sql,
    tracks,
    tracks_sql,
)

EXPECTED_SQL_BY_JOB = {
    access_log.access_log_report: access_log_sql.LOG_OVERVIEW,
    access_log.scan_text_lines: access_log_sql.NUMBERED_LINES,
    access_log.ingest_access_log: access_log_sql.PARSED_LOG,
    access_log.ingest_access_log_strict: access_log_sql.LOG_FILE_VALIDATION,
    access_log.drop_unparsed_requests: access_log_sql.RECOGNISED_REQUESTS,
    access_log.publish_request_table: access_log_sql.DATED_REQUESTS,
    access_log.merge_host_totals: access_log_sql.HOST_TOTALS,
    access_log.export_failed_requests: access_log_sql.FAILED_REQUESTS,
    access_log.log_parse_quality: access_log_sql.PARSE_QUALITY,
    access_log.dedupe_log_lines: access_log_sql.DISTINCT_LINES,
    access_log.response_sizes: access_log_sql.RESPONSE_SIZES,
    access_log.filter_non_ok: access_log_sql.NON_OK_RECORDS,
    access_log.filter_not_found: access_log_sql.NOT_FOUND_RECORDS,
    access_log.content_size_stats: access_log_sql.CONTENT_SIZES,
    access_log.status_counts: access_log_sql.STATUS_COUNTS,
    access_log.top_statuses: access_log_sql.TOP_STATUSES,
    access_log.statuses_ascending: access_log_sql.STATUSES_ASCENDING,
    access_log.host_counts: access_log_sql.HOST_COUNTS,
    access_log.unique_hosts: access_log_sql.UNIQUE_HOSTS,
    access_log.top_hosts: access_log_sql.TOP_HOSTS,
    access_log.frequent_hosts: access_log_sql.FREQUENT_HOSTS,
    access_log.error_path_counts: access_log_sql.FAILING_PATHS,
    access_log.top_error_paths: access_log_sql.TOP_ERROR_PATHS,
    access_log.not_found_count: access_log_sql.NOT_FOUND_COUNT,
    access_log.not_found_path_counts: access_log_sql.NOT_FOUND_PATH_COUNTS,
    access_log.distinct_not_found_paths: access_log_sql.FIRST_NOT_FOUND_PATHS,
    access_log.top_not_found_paths: access_log_sql.TOP_NOT_FOUND_PATHS,
    access_log.not_found_kgrams: access_log_sql.NOT_FOUND_FRAGMENTS,
    access_log.newly_broken_paths: access_log_sql.NEWLY_BROKEN_PATHS,
    archive.daily_traffic: archive_sql.DAILY_TRAFFIC,
    archive.hourly_error_rates: archive_sql.HOURLY_ERROR_RATES,
    archive.daily_top_not_found_paths: archive_sql.DAILY_MISSING_PATHS,
    archive.content_size_by_status: archive_sql.SIZES_BY_STATUS,
    archive.host_profiles: archive_sql.HOST_PROFILES,
    archive.host_peak_rates: archive_sql.HOST_PEAK_RATES,
    archive.directory_rollup: archive_sql.DIRECTORY_ROLLUP,
    archive.new_and_returning_hosts: archive_sql.NEW_AND_RETURNING_HOSTS,
    archive.late_request_audit: archive_sql.LATE_REQUESTS,
    archive.host_sessions: archive_sql.HOST_SESSIONS,
    archive.concurrent_visits: archive_sql.CONCURRENT_VISITS,
    archive.broken_link_sources: archive_sql.BROKEN_LINK_SOURCES,
    archive.page_transitions: archive_sql.PAGE_TRANSITIONS,
    archive.path_before_exit: archive_sql.EXIT_PATHS,
    archive.host_first_visits: archive_sql.FIRST_VISITS,
    archive.path_demand_forecast: archive_sql.DEMAND_FORECAST,
    lists.second_to_last: lists_sql.SECOND_TO_LAST,
    lists.second_to_last_strict: lists_sql.SECOND_TO_LAST_ENTRIES,
    lists.dedupe_keep_first: lists_sql.FIRST_OCCURRENCES,
    lists.list_summaries: lists_sql.LIST_SUMMARIES,
    lists.most_frequent_kgram: lists_sql.MOST_FREQUENT_PAIR,
    songs.ingest_song_points: songs_sql.VALIDATED_LINES,
    songs.ingest_song_points_strict: songs_sql.SONG_FILE_VALIDATION,
    songs.ingest_labeled_points: songs_sql.LABELLED_POINTS,
    songs.prepare_song_splits: songs_sql.SPLIT_POINTS,
    songs.persist_dataset: songs_sql.POINTS_PER_SPLIT,
    songs.shift_labels: songs_sql.SHIFTED_POINTS,
    songs.split_train_val_test: songs_sql.SPLIT_MEMBERSHIP,
    songs.song_data_summary: songs_sql.DATA_SUMMARY,
    songs.row_count: songs_sql.LINE_COUNT,
    songs.label_range: songs_sql.LABEL_RANGE,
    songs.split_audit: songs_sql.SPLIT_SIZES,
    songs.mean_label: songs_sql.MEAN_TRAINING_LABEL,
    songs.preview_lines: songs_sql.FIRST_LINES,
    songs.preview_song_lines: songs_sql.FIRST_LINES_WITH_POINTS,
    songs.first_point: songs_sql.FIRST_POINT,
    songs.sample_points: songs_sql.TINY_TRAINING_SAMPLE,
    songs.preview_test_labels: songs_sql.FIRST_TEST_LABELS,
    songs.quadratic_features: songs_sql.PAIRWISE_PRODUCTS,
    songs.feature_profile: songs_sql.FEATURE_PROFILE,
    songs.feature_correlations: songs_sql.FEATURE_CORRELATIONS,
    models.song_year_regression: models_sql.MODEL_COMPARISON,
    models.select_best_model: models_sql.MODEL_SELECTION,
    models.baseline_predict: models_sql.BASELINE_PREDICTIONS,
    models.baseline_rmse: models_sql.BASELINE_ERRORS,
    models.gd_fit: models_sql.DESCENT_WEIGHTS,
    models.gd_error_curve: models_sql.DESCENT_ERRORS,
    models.gd_validation_rmse: models_sql.DESCENT_VALIDATION_ERROR,
    models.gd_step_size_sweep: models_sql.STEP_SIZE_TRIALS,
    models.gd_fit_to_convergence: models_sql.CONVERGED_DESCENT_WEIGHTS,
    models.minibatch_gd_fit: models_sql.MINIBATCH_WEIGHTS,
    models.ridge_fit: models_sql.RIDGE_WEIGHTS,
    models.ridge_validation_rmse: models_sql.RIDGE_VALIDATION_ERROR,
    models.ridge_validation_predictions: models_sql.RIDGE_VALIDATION_PREDICTIONS,
    models.preview_predictions: models_sql.FIRST_VALIDATION_PREDICTIONS,
    models.rmse_by_file: models_sql.RIDGE_ERRORS_BY_FILE,
    models.error_by_decade: models_sql.RIDGE_ERRORS_BY_DECADE,
    models.ridge_learning_curve: models_sql.LEARNING_CURVE,
    models.feature_importance: models_sql.FEATURE_IMPORTANCE,
    models.cv_grid_search: models_sql.FOLD_ERRORS,
    models.cv_best_model: models_sql.BEST_PENALTY_WEIGHTS,
    models.interaction_fit: models_sql.INTERACTION_WEIGHTS,
    models.interaction_rmse: models_sql.INTERACTION_ERRORS,
    models.interaction_test_predictions: models_sql.INTERACTION_TEST_PREDICTIONS,
    models.polynomial_elastic_net_rmse: models_sql.POLYNOMIAL_ERRORS,
    estimators.to_ml_frame: estimators_sql.ESTIMATOR_INPUT,
    estimators.model_predict: estimators_sql.RIDGE_PREDICTIONS,
    estimators.expanded_ridge_rmse: estimators_sql.RIDGE_TEST_ERROR,
    estimators.cross_validator_scores: estimators_sql.PENALTY_SCORES,
    tracks.linear_predict: tracks_sql.PREDICTIONS,
    tracks.weight_set_rmse: tracks_sql.MODEL_ERRORS,
    tracks.squared_loss_gradient: tracks_sql.GRADIENTS,
    tracks.polynomial_features: tracks_sql.POLYNOMIAL_TERMS,
    tracks.feature_drift: tracks_sql.FEATURE_DRIFT,
    tracks.date_undated_tracks: tracks_sql.ESTIMATED_YEARS,
    tracks.upsert_track_predictions: tracks_sql.CURRENT_PREDICTIONS,
    streams.stream_ingest_access_log: access_log_sql.PARSED_LOG,
    streams.stream_access_log_report: access_log_sql.LOG_OVERVIEW,
    streams.stream_frequent_hosts: streams_sql.HOSTS_OVER_TEN_REQUESTS,
    streams.stream_error_windows: streams_sql.ERROR_WINDOWS,
    streams.stream_host_sessions: streams_sql.SESSION_TOTALS,
    streams.stream_sequence_state: streams_sql.LIST_STATS,
    streams.stream_ingest_song_points: streams_sql.LINES_VALIDATED_AT_WIDTH_TWELVE,
    streams.stream_ridge_refit: streams_sql.RIDGE_ON_ALL_SONGS,
    streams.stream_score_tracks: streams_sql.DAILY_MODEL_ERRORS,
}
