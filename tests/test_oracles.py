"""Each job with a reference SQL must return the same rows as DuckDB over the same tables."""

import pytest
from conftest import check_against_sql

from emporia.plans import delivery, documents, feeds, labels, market, reports, sales, series, sheets

CASES = [
    (reports.monthly_sales_report, reports.MONTHLY_SALES_SQL),
    (reports.weighted_sales_report, reports.WEIGHTED_SALES_SQL),
    (reports.seller_sales_report, reports.SELLER_SALES_SQL),
    (reports.table_row_audit, reports.TABLE_TOTALS_SQL),
    (labels.latest_brand_dictionary, labels.LATEST_BRAND_DICTIONARY_SQL),
    (labels.latest_rule_dictionary, labels.LATEST_RULE_DICTIONARY_SQL),
    (labels.mixed_label_items, labels.MIXED_LABEL_ITEMS_SQL),
    (labels.unmapped_brands, labels.UNMAPPED_BRANDS_SQL),
    (labels.image_enrichment, labels.IMAGE_ENRICHMENT_SQL),
    (labels.brand_shop_match, labels.BRAND_SHOP_MATCH_SQL),
    (labels.brand_cascade, labels.BRAND_CASCADE_SQL),
    (labels.category_cascade, labels.CATEGORY_CASCADE_SQL),
    (labels.jd_category_update, labels.JD_CATEGORY_UPDATE_SQL),
    (delivery.delivery_keyword_tagging, delivery.DELIVERY_KEYWORD_TAGGING_SQL),
    (series.indicator_series_build, series.INDICATOR_SERIES_BUILD_SQL),
    (series.indicator_forward_fill, series.INDICATOR_FORWARD_FILL_SQL),
    (series.period_change_factor, series.PERIOD_CHANGE_FACTOR_SQL),
    (series.year_on_year_factor, series.YEAR_ON_YEAR_FACTOR_SQL),
    (series.arithmetic_factor, series.ARITHMETIC_FACTOR_SQL),
    (documents.dated_collection_scan, documents.DATED_COLLECTION_SCAN_SQL),
    (documents.harvest_item_ids, documents.HARVEST_ITEM_IDS_SQL),
    (documents.document_field_census, documents.DOCUMENT_FIELD_CENSUS_SQL),
    (feeds.feed_merge_monthly, feeds.FEED_MERGE_MONTHLY_SQL),
    (feeds.clean_text_fields, feeds.CLEAN_TEXT_FIELDS_SQL),
    (feeds.lenient_dates, feeds.LENIENT_DATES_SQL),
    (feeds.url_item_ids, feeds.URL_ITEM_IDS_SQL),
    (feeds.sequential_row_ids, feeds.SEQUENTIAL_ROW_IDS_SQL),
    (market.month_channel_slice, market.MONTH_CHANNEL_SLICE_SQL),
    (market.distinct_source_months, market.DISTINCT_SOURCE_MONTHS_SQL),
    (market.normalised_brand_keys, market.NORMALISED_BRAND_KEYS_SQL),
    (market.channel_time_coverage, market.CHANNEL_TIME_COVERAGE_SQL),
    (market.search_facets, market.SEARCH_FACETS_SQL),
    (market.category_index_export, market.CATEGORY_INDEX_EXPORT_SQL),
    (market.warehouse_export, market.WAREHOUSE_EXPORT_SQL),
    (sales.sale_record_quarantine, sales.QUARANTINE_SQL),
    (sales.detail_table_sync, sales.DETAIL_TABLE_SYNC_SQL),
    (sales.ordered_page, sales.ORDERED_PAGE_SQL),
    (sales.filtered_detail_copy, sales.FILTERED_DETAIL_COPY_SQL),
    (sales.period_keys_job, sales.PERIOD_KEYS_SQL),
    (sales.empty_source_check, sales.EMPTY_SOURCE_CHECK_SQL),
    (sales.paged_copy_ledger, sales.PAGED_COPY_LEDGER_SQL),
    (delivery.delivery_backfill, delivery.DELIVERY_BACKFILL_SQL),
    (delivery.delivery_category_report, delivery.DELIVERY_CATEGORY_REPORT_SQL),
    (delivery.delivery_promotion_report, delivery.DELIVERY_PROMOTION_REPORT_SQL),
    (sheets.shop_item_sales, sheets.SHOP_ITEM_SALES_SQL),
    (sheets.sheet_records, sheets.SHEET_RECORDS_SQL),
]

IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_job_matches_sql(spark, sf_dir, job, sql):
    check_against_sql(job(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    check_against_sql(job(spark, odd_dir), sql, odd_dir)


def test_item_override_matches_sql(spark, sf_dir):
    """Not on the odd rows: their item rules have different months, which the job refuses."""
    check_against_sql(labels.item_override(spark, sf_dir), labels.ITEM_OVERRIDE_SQL, sf_dir)
