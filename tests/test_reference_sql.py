"""Each job equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tabflow.plans import catalog, models, profile, serving, texts
from tests.conftest import duck_for, rows_of

CASES = [
    (catalog, n) for n in (
        "to_boolean", "to_number", "parse_money", "date_parts", "year_prefix", "parse_int_list",
        "normalize_category", "profit_roi", "clamp_positive", "catalog_filter", "threshold_label",
        "distinct_rows", "duplicate_count", "catalog_preview", "genre_frequency", "genre_trends", "build_requests",
        "csv_round_trip", "normalize_names", "select_existing", "drop_column_groups", "drop_missing",
        "list_length", "default_category", "csv_scan_text", "parquet_sink", "log_features", "range_filter")
] + [
    (profile, n) for n in (
        "table_overview", "missing_rates", "infer_numeric", "column_report", "variance_ranking", "histogram",
        "correlation_matrix", "pick_target", "quantile_label", "class_balance", "long_text_columns",
        "feature_roles")
] + [
    (models, n) for n in (
        "feature_etl", "impute_mean", "impute_median", "impute_mode", "index_category", "one_hot",
        "one_hot_pooled", "assemble_features")
] + [
    (serving, n) for n in (
        "json_decode", "model_vote_shares", "match_replies", "reply_deadline_summary", "request_rejects",
        "stream_features", "message_round_trip", "latest_replies")
] + [(texts, "suggest_genres")]

_DUCK = {}


def _duck(folder):
    if folder not in _DUCK:
        _DUCK[folder] = duck_for(folder)
    return _DUCK[folder]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_equals_reference_sql(spark, request, tables, module, name):
    folder = request.getfixturevalue(tables)
    got = getattr(module, name)(spark, folder)
    rel = _duck(folder).sql(getattr(module, f"{name.upper()}_SQL"))
    assert got.columns == rel.columns
    assert rows_of(got.collect()) == rows_of(rel.fetchall())
