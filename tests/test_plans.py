"""Physical plans: filters reach the Parquet reader, reads are pruned, top-k
uses the ordered-limit operator, and no job runs Python per row."""

import contextlib
import io

import pytest

from quarry.plans import articles, intercepts, locations, logs, people, products


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_term_filter_is_pushed(spark, sf001):
    p = plan_of(logs.status_four(spark, sf001))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,4)]" in p
    assert "ReadSchema: struct<id:bigint,status:int,appli_name:string>" in p


def test_prefix_and_membership_are_pushed(spark, sf001):
    assert "StringStartsWith(name,王)" in plan_of(people.name_prefix(spark, sf001))
    assert "In(nid," in plan_of(intercepts.listed_nids(spark, sf001))


def test_range_scan_bounds_are_pushed(spark, sf001):
    p = plan_of(intercepts.range_scan(spark, sf001))
    assert "GreaterThanOrEqual(intercept_time" in p and "LessThanOrEqual(intercept_time" in p


def test_nested_fields_are_pruned(spark, sf001):
    p = plan_of(logs.chosen_fields(spark, sf001))
    assert "ReadSchema: struct<id:bigint,fields:struct<port:int,entity_id:string,message:string>>" in p


def test_geo_radius_has_bounding_box(spark, sf001):
    p = plan_of(locations.within_5km(spark, sf001))
    assert "GreaterThanOrEqual(lat," in p and "LessThanOrEqual(lon," in p


def test_top_k_uses_ordered_limit(spark, sf001):
    assert "TakeOrderedAndProject" in plan_of(locations.nearby_people(spark, sf001))
    assert "TakeOrderedAndProject" in plan_of(logs.status_four_page(spark, sf001))


@pytest.mark.parametrize("job", [articles.proximity, articles.fuzzy_titles, articles.search_batch,
                                 products.fuzzy_name_term, people.search_highlight, people.change_outcomes,
                                 locations.nearby_people_per_request, locations.nearest_areas, logs.compound_search])
def test_no_python_in_plans(spark, sf001, job):
    p = plan_of(job(spark, sf001))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p
