"""Every job that has reference SQL gives the same rows as DuckDB running
that SQL, on the 0.01 scale tables and on the small odd tables (nulls,
repeated rows and repeated keys)."""

import pytest

from quarry.plans import articles, intercepts, locations, logs, people
from tests.compare import duck, rows_of_duck, rows_of_spark, same_rows

CASES = [
    (people.match_all, people.PEOPLE_ROWS_SQL),
    (people.get_by_id, people.REQUESTED_PEOPLE_SQL),
    (people.doc_exists, people.KEY_EXISTS_SQL),
    (people.multi_table_scan, people.ALL_COLLECTIONS_SQL),
    (people.name_prefix, people.NAME_PREFIX_SQL),
    (people.name_wildcard, people.NAME_WILDCARD_SQL),
    (people.money_sorted, people.MONEY_RANK_SQL),
    (people.avg_age_by_name, people.AVG_AGE_BY_NAME_SQL),
    (people.sum_age_by_name, people.SUM_AGE_BY_NAME_SQL),
    (people.age_stats, people.AGE_STATS_SQL),
    (people.age_terms, people.AGE_TERMS_SQL),
    (people.name_terms, people.NAME_TERMS_SQL),
    (people.delete_smallest_id, people.DELETE_SMALLEST_SQL),
    (people.delete_logged_deletes, people.DELETE_LOGGED_SQL),
    (people.zero_money_for_age_zero, people.ZERO_MONEY_SQL),
    (people.birthday_search, people.BIRTHDAY_SEARCH_SQL),
    (people.birthday_timestamps, people.BIRTHDAY_UTC_SQL),
    (logs.event_days, logs.EVENT_DAYS_SQL),
    (logs.typed_log_table, logs.TYPED_LOGS_SQL),
    (logs.status_four, logs.STATUS_FOUR_SQL),
    (logs.chosen_fields, logs.CHOSEN_FIELDS_SQL),
    (logs.without_error, logs.WITHOUT_ERROR_SQL),
    (logs.any_of_three, logs.ANY_OF_THREE_SQL),
    (logs.daily_status_counts, logs.DAILY_STATUS_SQL),
    (logs.status_four_buckets_and_gateway_hits, logs.POST_FILTER_SQL),
    (logs.status_four_page, logs.STATUS_FOUR_PAGE_SQL),
    (logs.entity_half_match, logs.ENTITY_HALF_SQL),
    (logs.top_apps_approximate, logs.TOP_APPS_SQL),
    (logs.day_store, logs.DAY_STORE_SQL),
    (intercepts.top_nids, intercepts.TOP_NIDS_SQL),
    (intercepts.listed_nids, intercepts.LISTED_NIDS_SQL),
    (intercepts.week_top_nids, intercepts.WEEK_TOP_NIDS_SQL),
    (intercepts.page_export, intercepts.PAGE_EXPORT_SQL),
    (intercepts.range_scan, intercepts.RANGE_SCAN_SQL),
    (intercepts.export_december_nids, intercepts.DECEMBER_NIDS_SQL),
    (locations.distance_to_center, locations.DISTANCE_TO_CENTER_SQL),
    (locations.within_5km, locations.WITHIN_5KM_SQL),
    (locations.within_1500km_plane, locations.WITHIN_1500KM_PLANE_SQL),
    (locations.ring_1_to_100m, locations.RING_SQL),
    (locations.by_distance, locations.BY_DISTANCE_SQL),
    (locations.nearby_people, locations.NEARBY_SQL),
    (locations.nearby_people_per_request, locations.NEARBY_PER_REQUEST_SQL),
    (locations.people_per_area, locations.PEOPLE_PER_AREA_SQL),
    (logs.incident_search, logs.INCIDENTS_SQL),
    (locations.nearest_areas, locations.NEAREST_AREAS_SQL),
    (articles.content_tokens, articles.CONTENT_TOKENS_SQL),
    (articles.content_term_stats, articles.CONTENT_TERM_STATS_SQL),
    (articles.match_any_terms, articles.MATCH_ANY_SQL),
    (articles.match_every_term, articles.MATCH_EVERY_SQL),
    (articles.bm25, articles.BM25_SQL),
    (articles.top_ten, articles.TOP_TEN_SQL),
    (articles.third_page, articles.THIRD_PAGE_SQL),
    (articles.proximity, articles.PROXIMITY_SQL),
    (articles.proximity_summary, articles.PROXIMITY_SUMMARY_SQL),
    (articles.must_spark_and_title_java, articles.MUST_BOTH_SQL),
    (articles.visible_search, articles.VISIBLE_SEARCH_SQL),
    (articles.title_or_content_java, articles.TITLE_OR_CONTENT_SQL),
    (articles.composed_search, articles.COMPOSED_SEARCH_SQL),
    (articles.term_index, articles.TERM_INDEX_SQL),
    (articles.indexed_proximity, articles.PROXIMITY_SQL),
    (articles.best_field, articles.BEST_FIELD_SQL),
    (articles.related_articles, articles.RELATED_SQL),
    (logs.error_words, logs.ERROR_WORDS_SQL),
    (articles.view_range, articles.VIEW_RANGE_SQL),
    (articles.top_tags, articles.TOP_TAGS_SQL),
    (articles.tag_values, articles.TAG_VALUES_SQL),
    (articles.author_stats, articles.AUTHOR_STATS_SQL),
    (articles.by_min_follower, articles.MIN_FOLLOWER_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j, _ in CASES])
def test_job_matches_reference_sql(spark, data_root, scale, job, sql):
    base = f"{data_root}/{scale}"
    got = rows_of_spark(job(spark, base))
    want = rows_of_duck(duck(base), sql)
    assert same_rows(got, want), (len(got), len(want))
