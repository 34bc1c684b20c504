"""Every job that has expected-result SQL beside it must return the same rows as
that SQL run by DuckDB over the same input tables."""

from __future__ import annotations

import pytest

from cadenza.plans import analytics, catalog, feedback, metadata, provider, recommender, similarity
from tests.conftest import assert_same, duck

CASES = [
    ("clean_catalog", catalog.clean_catalog, catalog.CLEAN_CATALOG_SQL),
    ("drop_incomplete_tracks", catalog.drop_incomplete_tracks, catalog.DROP_INCOMPLETE_TRACKS_SQL),
    ("label_tracks", catalog.label_tracks, catalog.LABEL_TRACKS_SQL),
    ("feature_columns", catalog.feature_columns, catalog.FEATURE_COLUMNS_SQL),
    ("count_distinct_years", catalog.count_distinct_years, catalog.COUNT_DISTINCT_YEARS_SQL),
    ("validate_catalog", catalog.validate_catalog, catalog.VALIDATE_CATALOG_SQL),
    ("profile_columns", catalog.profile_columns, catalog.PROFILE_COLUMNS_SQL),
    ("year_counts", analytics.year_counts, analytics.YEAR_COUNTS_SQL),
    ("decade_counts", analytics.decade_counts, analytics.DECADE_COUNTS_SQL),
    ("catalog_cube", analytics.catalog_cube, analytics.CATALOG_CUBE_SQL),
    ("decade_profile", analytics.decade_profile, analytics.DECADE_PROFILE_SQL),
    ("decade_profile_weighted", analytics.decade_profile_weighted, analytics.DECADE_PROFILE_WEIGHTED_SQL),
    ("year_profile_from_tracks", analytics.year_profile_from_tracks, analytics.YEAR_PROFILE_FROM_TRACKS_SQL),
    ("explicit_share_by_decade", analytics.explicit_share_by_decade, analytics.EXPLICIT_SHARE_BY_DECADE_SQL),
    ("feature_trends_by_year", analytics.feature_trends_by_year, analytics.FEATURE_TRENDS_BY_YEAR_SQL),
    ("feature_trends_by_decade", analytics.feature_trends_by_decade, analytics.FEATURE_TRENDS_BY_DECADE_SQL),
    ("top_tracks_per_year", analytics.top_tracks_per_year, analytics.TOP_TRACKS_PER_YEAR_SQL),
    ("feature_correlations", analytics.feature_correlations, analytics.FEATURE_CORRELATIONS_SQL),
    ("artist_track_counts", analytics.artist_track_counts, analytics.ARTIST_TRACK_COUNTS_SQL),
    ("artist_collaborations", analytics.artist_collaborations, analytics.ARTIST_COLLABORATIONS_SQL),
    ("artist_feature_profile", analytics.artist_feature_profile, analytics.ARTIST_FEATURE_PROFILE_SQL),
    ("top_artists", analytics.top_artists, analytics.TOP_ARTISTS_SQL),
    ("genres_of_top_artists", analytics.genres_of_top_artists, analytics.GENRES_OF_TOP_ARTISTS_SQL),
    ("reconcile_artist_counts", analytics.reconcile_artist_counts, analytics.RECONCILE_ARTIST_COUNTS_SQL),
    ("reconcile_year_stats", analytics.reconcile_year_stats, analytics.RECONCILE_YEAR_STATS_SQL),
    ("top_genres", analytics.top_genres, analytics.TOP_GENRES_SQL),
    ("top_genres_after_leader", analytics.top_genres_after_leader, analytics.TOP_GENRES_AFTER_LEADER_SQL),
    ("artists_in_top_genres", analytics.artists_in_top_genres, analytics.ARTISTS_IN_TOP_GENRES_SQL),
    ("artists_per_genre", analytics.artists_per_genre, analytics.ARTISTS_PER_GENRE_SQL),
    ("genre_feature_profile", analytics.genre_feature_profile, analytics.GENRE_FEATURE_PROFILE_SQL),
    ("genre_decade_counts", analytics.genre_decade_counts, analytics.GENRE_DECADE_COUNTS_SQL),
    ("land_provider_aggregates", provider.land_provider_aggregates, provider.LAND_PROVIDER_AGGREGATES_SQL),
    ("merge_track_meta", metadata.merge_track_meta, metadata.MERGE_TRACK_META_SQL),
    ("enrich_tracks", metadata.enrich_tracks, metadata.ENRICH_TRACKS_SQL),
    ("meta_coverage", metadata.meta_coverage, metadata.META_COVERAGE_SQL),
    ("resolve_seeds", recommender.resolve_seeds, recommender.RESOLVE_SEEDS_SQL),
    ("request_resolution_stats", recommender.request_resolution_stats, recommender.REQUEST_RESOLUTION_STATS_SQL),
    ("request_latency_hourly", recommender.request_latency_hourly, recommender.REQUEST_LATENCY_HOURLY_SQL),
    ("tracks_played_together", feedback.tracks_played_together, feedback.TRACKS_PLAYED_TOGETHER_SQL),
    ("similar_genres", similarity.similar_genres, similarity.SIMILAR_GENRES_SQL),
    ("similar_artists", similarity.similar_artists, similarity.SIMILAR_ARTISTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_matches_expected_sql(spark, request, folder, name, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), duck(base), sql)
