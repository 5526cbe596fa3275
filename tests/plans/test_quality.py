"""Tests for the data quality checks."""

from tallyhall.plans.quality import queries, sql


def test_duplicate_keys_match_sql(compare_with_sql):
    compare_with_sql(queries.check_unique_keys, sql.DUPLICATE_KEYS)


def test_orphan_keys_match_sql(compare_with_sql):
    compare_with_sql(queries.check_foreign_keys, sql.ORPHAN_KEYS)
