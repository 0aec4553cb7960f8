import pytest

from tidings.plans import headlines, profiles
from tests.oracle import assert_matches

CASES = [
    (headlines.title_length_stats, headlines.TITLE_LENGTH_STATS_SQL, True),
    (headlines.topic_daily_counts, headlines.TOPIC_DAILY_COUNTS_SQL, True),
    (headlines.daily_counts, headlines.DAILY_COUNTS_SQL, True),
    (headlines.topic_hour_matrix, headlines.TOPIC_HOUR_MATRIX_SQL, False),
    (headlines.most_active_topic, headlines.MOST_ACTIVE_TOPIC_SQL, True),
    (headlines.top_sources, headlines.TOP_SOURCES_SQL, True),
    (headlines.preview, headlines.PREVIEW_SQL, True),
    (headlines.latest_per_topic, headlines.LATEST_PER_TOPIC_SQL, None),
    (headlines.search_articles, headlines.SEARCH_ARTICLES_SQL, False),
    (headlines.topic_share_daily, headlines.TOPIC_SHARE_DAILY_SQL, False),
    (headlines.source_topic_matrix, headlines.SOURCE_TOPIC_MATRIX_SQL, False),
    (headlines.author_activity, headlines.AUTHOR_ACTIVITY_SQL, False),
    (headlines.cross_topic_articles, headlines.CROSS_TOPIC_ARTICLES_SQL, False),
    (profiles.table_shape, profiles.TABLE_SHAPE_SQL, False),
    (profiles.null_counts, profiles.NULL_COUNTS_SQL, False),
    (profiles.duplicate_row_count, profiles.DUPLICATE_ROW_COUNT_SQL, False),
    (profiles.cleaning_audit, profiles.CLEANING_AUDIT_SQL, True),
    (profiles.snapshot_volume, profiles.SNAPSHOT_VOLUME_SQL, False),
    (profiles.snapshot_diff, profiles.SNAPSHOT_DIFF_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which, job, sql, ordered):
    folder = request.getfixturevalue(which)
    df = job(spark, folder)
    if ordered is None:
        # Rows tied on the ordering keys may fill a rank in either order:
        # compare the ordering keys at each rank, not the tied rows' other columns.
        keys = ["topic", "rank", "publishedAt", "url"]
        assert_matches(df.select(*keys), folder, f"SELECT {', '.join(keys)} FROM ({sql})")
    else:
        assert_matches(df, folder, sql, ordered=ordered)
