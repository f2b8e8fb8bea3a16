"""A collection created in the catalog and loaded keeps every row."""

from quarry.plans import people
from quarry.session import read_table
from tests.compare import rows_of_spark, same_rows


def test_create_collection_round_trip(spark, odd):
    made = people.create_collection(spark, odd)
    assert same_rows(rows_of_spark(made), rows_of_spark(read_table(spark, odd, "people")))

