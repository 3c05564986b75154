"""Run one job over a folder of tables and store its result as Parquet.

    python -m kestrel JOB TABLES_DIR OUTPUT_DIR [--master local[*]]

Under ``spark-submit`` the session comes from the submit settings; ``--master``
starts a session of its own.  The output folder must not exist yet.  Jobs
that need a model supplied by the caller (image classification, fill-mask
inference) are run from Python instead.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from kestrel.plans import clinical, dashboard, housing, images, pricing, suggestion
from kestrel.streaming import orders, text

JOBS = {
    # Sales dashboard
    "clean_store_orders": dashboard.clean_store_orders,
    "filter_store_orders": dashboard.filter_store_orders,
    "filter_choices": dashboard.filter_choices,
    "sales_kpis": dashboard.sales_kpis,
    "monthly_sales": dashboard.monthly_sales,
    "sales_pivot": dashboard.sales_pivot,
    "segment_profit_share": dashboard.segment_profit_share,
    "category_summary": dashboard.category_summary,
    "subcategory_profit_ranked": dashboard.subcategory_profit_ranked,
    "export_filtered_orders_csv": dashboard.export_filtered_orders_csv,
    "sales_dashboard_refresh": dashboard.sales_dashboard_refresh,
    "stream_clean_store_orders": orders.stream_clean_store_orders,
    "stream_monthly_sales": orders.stream_monthly_sales,
    # Vehicle prices
    "vehicle_feature_encoding": pricing.vehicle_feature_encoding,
    "vehicle_feature_schema": pricing.vehicle_feature_schema,
    "vehicle_train_test_split": pricing.vehicle_train_test_split,
    "train_vehicle_price_model": pricing.train_vehicle_price_model,
    "vehicle_actual_vs_predicted": pricing.vehicle_actual_vs_predicted,
    "score_used_cars_with_saved_model": pricing.score_used_cars_with_saved_model,
    "score_price_requests": pricing.score_price_requests,
    "validate_price_requests": pricing.validate_price_requests,
    "quarantined_price_requests": pricing.quarantined_price_requests,
    "price_request_history": pricing.price_request_history,
    "stream_price_scoring": pricing.stream_price_scoring,
    # Home prices
    "home_complete_numeric_rows": housing.home_complete_numeric_rows,
    "home_train_test_split": housing.home_train_test_split,
    "train_home_price_model": housing.train_home_price_model,
    "fit_home_price_coded_category": housing.fit_home_price_coded_category,
    "home_actual_vs_predicted": housing.home_actual_vs_predicted,
    # Typing assistant
    "corpus_tokens": suggestion.corpus_tokens,
    "vocabulary_index": suggestion.vocabulary_index,
    "ngram_vocabulary": suggestion.ngram_vocabulary,
    "ngram_counts": suggestion.ngram_counts,
    "ngram_suggest": suggestion.ngram_suggest,
    "autocorrect_last_word": suggestion.autocorrect_last_word,
    "correct_and_suggest": suggestion.correct_and_suggest,
    "accept_suggestion": suggestion.accept_suggestion,
    "training_sequences": suggestion.training_sequences,
    "neural_next_word_fit": suggestion.neural_next_word_fit,
    "neural_next_word_predict": suggestion.neural_next_word_predict,
    "stream_ngram_counts": text.stream_ngram_counts,
    "stream_suggestions": text.stream_suggestions,
    # Clinical text and fill-mask evaluation
    "extract_entities": clinical.extract_entities,
    "entity_report": clinical.entity_report,
    "term_frequency": clinical.term_frequency,
    "top_terms": clinical.top_terms,
    "build_cloze_prompts": clinical.build_cloze_prompts,
    "softmax_scores": clinical.softmax_scores,
    "fill_mask_top_k": clinical.fill_mask_top_k,
    "fill_mask_first": clinical.fill_mask_first,
    "fill_mask_all": clinical.fill_mask_all,
    "probe_report": clinical.probe_report,
    "keyword_hit_rate": clinical.keyword_hit_rate,
    "bias_flag": clinical.bias_flag,
    "label_match": clinical.label_match,
    "match_accuracy": clinical.match_accuracy,
    "evaluate_fill_mask_model": clinical.evaluate_fill_mask_model,
    "stream_entity_extraction": text.stream_entity_extraction,
    # Images
    "decode_images": images.decode_images,
    "image_preprocess": images.image_preprocess,
    "class_label_list": images.class_label_list,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kestrel", description="Run one kestrel job and store its result.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding the input tables, one <name>.parquet each")
    parser.add_argument("output_dir", help="new folder for the result (Parquet)")
    parser.add_argument("--master", help="start a session with this master instead of the submit settings")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"kestrel-{args.job}")
    if args.master:
        builder = (
            builder.master(args.master)
            .config("spark.ui.enabled", "false")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.sql.adaptive.enabled", "true")
        )
    spark = builder.getOrCreate()
    JOBS[args.job](spark, args.tables_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
