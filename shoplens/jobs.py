"""Every job of the package by name: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding the raw tables as ``<name>.parquet``.  Jobs
that write tables put them in a fresh folder under the session's checkpoint
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from shoplens.plans import (corpus, exports, external, models, pages, quality, recommend, regional, sampling,
                            warehouse, words)

JOBS = {
    "recommend_categories": recommend.recommend_categories_job,
    "dedupe_variants": recommend.dedupe_variants_job,
    "in_catalog": recommend.in_catalog_job,
    "category_rating_stats": recommend.category_rating_stats_job,
    "weighted_category_score": recommend.weighted_category_score_job,
    "customer_review_history": recommend.customer_review_history_job,
    "customer_history_one_user": recommend.customer_history_one_user_job,
    "rank_products": recommend.rank_products_job,
    "recommend_products": recommend.recommend_products_job,
    "product_dim": warehouse.product_dim_job,
    "product_stats": warehouse.product_stats_job,
    "warehouse_load": warehouse.warehouse_load_job,
    "rating_mart": warehouse.rating_mart_job,
    "member_mart": warehouse.member_mart_job,
    "guest_mart": warehouse.guest_mart_job,
    "review_text_mart": warehouse.review_text_mart_job,
    "product_overview_mart": warehouse.product_overview_mart_job,
    "mart_refresh": warehouse.mart_refresh_job,
    "normalize_products": warehouse.normalize_products_job,
    "normalize_reviews": warehouse.normalize_reviews_job,
    "check_keys": warehouse.check_keys_job,
    "daily_case_load": regional.daily_case_load_job,
    "flatten_feed": regional.flatten_feed_job,
    "feed_ingest_failures": regional.feed_ingest_failures_job,
    "add_surrogate_key": regional.add_surrogate_key_job,
    "density_mart": regional.density_mart_job,
    "pivot_doses": regional.pivot_doses_job,
    "vaccination_mart": regional.vaccination_mart_job,
    "facility_mart": regional.facility_mart_job,
    "case_factor_correlation": regional.case_factor_correlation_job,
    "unreported_cases": regional.unreported_cases_job,
    "weekday_totals": regional.weekday_totals_job,
    "weekday_running_totals": regional.weekday_running_totals_job,
    "latest_snapshot": regional.latest_snapshot_job,
    "daily_regional_refresh": regional.daily_regional_refresh_job,
    "well_reviewed_products": sampling.well_reviewed_products_job,
    "first_n_per_category": sampling.first_n_per_category_job,
    "rating_class_counts": sampling.rating_class_counts_job,
    "minority_class": sampling.minority_class_job,
    "balanced_review_sample": sampling.balanced_review_sample_job,
    "flatten_reviews": sampling.flatten_reviews_job,
    "drop_blank_reviews": sampling.drop_blank_reviews_job,
    "pending_products": sampling.pending_products_job,
    "clean_review_fields": sampling.clean_review_fields_job,
    "label_ratings": sampling.label_ratings_job,
    "split_dataset": corpus.split_dataset_job,
    "keep_alphabet": corpus.keep_alphabet_job,
    "tokenize_corpus": corpus.tokenize_corpus_job,
    "stopword_table": corpus.stopword_table_job,
    "remove_stopwords": corpus.remove_stopwords_job,
    "build_vocabulary": corpus.build_vocabulary_job,
    "rare_word_stats": corpus.rare_word_stats_job,
    "encode_tokens": corpus.encode_tokens_job,
    "pad_sequences": corpus.pad_sequences_job,
    "length_stats": corpus.length_stats_job,
    "length_histogram": corpus.length_histogram_job,
    "encoder_inputs": corpus.encoder_inputs_job,
    "rating_corpus_prep": corpus.rating_corpus_prep_job,
    "class_distribution": corpus.class_distribution_job,
    "top_words": words.top_words_job,
    "telling_words": words.telling_words_job,
    "approx_top_words": words.approx_top_words_job,
    "word_trends": words.word_trends_job,
    "row_counts": quality.row_counts_job,
    "count_by_user_prefix": quality.count_by_user_prefix_job,
    "distinct_counts": quality.distinct_counts_job,
    "approx_distinct_counts": quality.approx_distinct_counts_job,
    "null_profile": quality.null_profile_job,
    "validate_reviews": quality.validate_reviews_job,
    "listing_vs_reviews": quality.listing_vs_reviews_job,
    "extract_categories": pages.extract_categories_job,
    "plan_listing_pages": pages.plan_listing_pages_job,
    "extract_products": pages.extract_products_job,
    "extract_star_counts": pages.extract_star_counts_job,
    "extract_reviews": pages.extract_reviews_job,
    "flat_reviews_from_pages": pages.flat_reviews_from_pages_job,
    "plan_review_pages": pages.plan_review_pages_job,
    "missing_shop_pages": pages.missing_shop_pages_job,
    "page_extraction_load": pages.page_extraction_load_job,
    "export_sample_by_category": exports.export_sample_by_category_job,
    "database_mart_export": exports.database_mart_export_job,
    "train_rating_model": models.train_rating_model_job,
    "select_model": models.select_model_job,
    "evaluate_predictions": models.evaluate_predictions_job,
    "training_curve": models.training_curve_job,
    "compare_model_kinds": models.compare_model_kinds_job,
    "product_text_ratings": models.product_text_ratings_job,
    "embed_reviews": models.embed_reviews_job,
    "predict_ratings": models.predict_ratings_job,
    "predict_from_saved": models.predict_from_saved_job,
    "class_percentages": models.class_percentages_job,
    "decode_predictions": models.decode_predictions_job,
    "tokenize_with": external.tokenize_with_job,
    "score_with": external.score_with_job,
}
