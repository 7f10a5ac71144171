"""Every job returns its documented columns, in order, with their types."""

from __future__ import annotations

import pytest

from keytally.plans import checks, combined, estimates, parsed, quality, raw
from tests.conftest import data_dir

SCHEMAS = [
    (parsed.park_counts_by_release, "release_id bigint, park string, n bigint"),
    (parsed.top_parks_by_release, "release_id bigint, rank int, park string, n bigint"),
    (parsed.tree_counts_by_release, "release_id bigint, n_trees bigint, n_in_park bigint"),
    (parsed.distinct_parks_by_release, "release_id bigint, n_parks bigint"),
    (parsed.common_parks_consecutive_releases, "release_id bigint, prev_release_id bigint, park string"),
    (parsed.parks_in_every_release, "park string"),
    (parsed.park_release_span, "park string, first_year int, last_year int, n_releases bigint, n_trees bigint"),
    (
        parsed.park_count_change,
        "release_id bigint, prev_release_id bigint, park string, n bigint, prev_n bigint, change bigint",
    ),
    (parsed.all_time_park_counts, "park string, n bigint"),
    (parsed.all_time_top_parks, "rank int, park string, n bigint"),
    (
        parsed.park_rows,
        "release_id bigint, line_no bigint, borough_code string, borough string, site_type string,"
        " civic_no string, street string, side string, park_name string, species string,"
        " dbh_cm string, treated_on string, product string, x string, y string,"
        " loaded_at timestamp",
    ),
    (parsed.first_parks_alphabetical, "position int, park string"),
    (parsed.record_lines_export, "value string"),
    (parsed.tree_count, "n bigint"),
    (parsed.park_tree_count, "n bigint"),
    (parsed.park_list, "park string"),
    (parsed.park_tree_counts, "park string, n bigint"),
    (parsed.top_parks, "rank int, park string, n bigint"),
    (parsed.common_parks, "park string"),
    (
        parsed.drop_incomplete_rows,
        "release_id bigint, line_no bigint, borough_code string, borough string, site_type string,"
        " civic_no string, street string, side string, park_name string, species string,"
        " dbh_cm string, treated_on string, product string, x string, y string,"
        " loaded_at timestamp",
    ),
    (parsed.unquoted_park_names, "release_id bigint, line_no bigint, park_name string"),
    (parsed.park_join_counts, "park string, n_a bigint, n_b bigint"),
    (parsed.borough_tree_counts, "release_id bigint, borough_code string, n bigint"),
    (parsed.street_top_values, "rank int, street string, n bigint"),
    (
        checks.column_profile,
        "release_id bigint, column string, n_rows bigint, n_null bigint, n_empty bigint,"
        " n_distinct bigint, max_chars int",
    ),
    (
        checks.typed_injections,
        "release_id bigint, line_no bigint, park_name string, dbh_cm double, x double, y double,"
        " treated_on date",
    ),
    (raw.file_tree_counts, "release_id bigint, n bigint"),
    (raw.file_present_counts, "release_id bigint, n bigint"),
    (raw.file_park_lists, "release_id bigint, park string"),
    (raw.file_park_counts, "release_id bigint, park string, n bigint"),
    (raw.file_top_parks, "release_id bigint, rank int, park string, n bigint"),
    (raw.file_common_parks, "release_id bigint, prev_release_id bigint, park string"),
    (raw.file_line_counts, "release_id bigint, n bigint"),
    (raw.header_free_lines, "release_id bigint, line_no bigint, value string"),
    (
        raw.release_ingest,
        "release_id bigint, line_no bigint, borough_code string, borough string, site_type string,"
        " civic_no string, street string, side string, park_name string, species string,"
        " dbh_cm string, treated_on string, product string, x string, y string",
    ),
    (
        raw.release_ingest_inferred,
        "release_id bigint, line_no bigint, borough_code string, borough string, site_type string,"
        " civic_no string, street string, side string, park_name string, species string,"
        " dbh_cm string, treated_on string, product string, x double, y double",
    ),
    (
        raw.header_check,
        "release_id bigint, has_bom boolean, has_cr boolean, same_names boolean,"
        " same_order boolean, park_position int",
    ),
    (raw.short_row_quarantine, "release_id bigint, line_no bigint, n_fields int, expected int, value string"),
    (combined.common_parks_all_years, "release_id bigint, prev_release_id bigint, park string"),
    (combined.park_counts_all_releases, "release_id bigint, park string, n bigint"),
    (
        combined.release_merge,
        "release_id bigint, line_no bigint, borough_code string, borough string, site_type string,"
        " civic_no string, street string, side string, park_name string, species string,"
        " dbh_cm string, treated_on string, product string, x string, y string, source string",
    ),
    (estimates.approx_distinct_parks_by_release, "release_id bigint, est_parks double"),
    (estimates.approx_distinct_parks, "est_parks double"),
    (estimates.approx_top_parks, "release_id bigint, park string, est_n double"),
    (
        quality.release_lateness,
        "release_id bigint, n_records bigint, n_late bigint, late_share double,"
        " median_delay_days double, max_delay_days double",
    ),
    (quality.park_name_variants, "name_group string, park string, n bigint, n_variants bigint"),
    (quality.treatment_date_outliers, "release_id bigint, years_off int, n bigint"),
    (quality.species_counts_by_park, "release_id bigint, park string, species string, n bigint"),
    (
        quality.park_species_diversity,
        "release_id bigint, park string, n_species bigint, n_trees bigint, top_species string,"
        " top_share double",
    ),
]


def parse(text: str) -> list[tuple[str, str]]:
    return [tuple(part.strip().split(" ")) for part in text.split(",")]


@pytest.mark.parametrize("job,columns", SCHEMAS, ids=[j.__name__ for j, _ in SCHEMAS])
def test_job_schema(spark, job, columns):
    assert job(spark, data_dir("odd")).dtypes == parse(columns)
