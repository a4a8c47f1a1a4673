"""DuckDB queries for the final results of ``streams``."""

from threadtone.plans import shared_sql as sql
from threadtone.plans.drift_sql import (
    FEATURE_VALUES,
    FIRST_DAY,
    ks_tests,
    paired_counts,
)
from threadtone.plans.features_sql import ONLINE_TABLE
from threadtone.plans.messages_sql import ACCEPTED_MESSAGES, SCORED_MESSAGES
from threadtone.plans.shared_sql import (
    MEASURED_REQUESTS,
    POST_LOOKUP_REQUESTS,
    POST_COLUMNS,
    SCORING_TEXT,
    floor_timestamp,
)

_HOURLY_PAIRED_COUNTS = paired_counts(
    f"select * from ({FEATURE_VALUES}) where day = {FIRST_DAY}",
    f"select *, {floor_timestamp('written_at')} as hour_start from ({FEATURE_VALUES}) where day > {FIRST_DAY}",
    "hour_start",
)

FIRST_SIGHTINGS = f"""
select {POST_COLUMNS}, partition_id, msg_offset, sent_at from ({ACCEPTED_MESSAGES})
qualify row_number() over (partition by id order by sent_at, partition_id, msg_offset) = 1"""

# Excludes msg_value because its whitespace and escaping may vary.
PROCESSED_MESSAGES = f"""
select partition_id, msg_offset, id::varchar as msg_key, id, fetched_at, sentiment_label, sentiment_score
from ({sql.score_with_subwords(f"select *, {SCORING_TEXT} as input from ({ACCEPTED_MESSAGES})")})"""

SENTIMENT_WINDOWS = f"""
select {floor_timestamp("fetched_at")} as hour_start, sentiment_label, count(*) as messages,
       count(*) / sum(count(*)) over (partition by hour_start) as share, avg(sentiment_score) as avg_confidence,
       min(sentiment_score) as min_confidence
from ({SCORED_MESSAGES}) group by hour_start, sentiment_label"""

REQUEST_RATES = f"""
select {floor_timestamp("logged_at", 60)} - to_minutes(back) as window_start, route, count(*) as requests,
       count(*) filter (status_code >= 500) as errors, count(*) / 300 as request_rate
from (select *, unnest(range(5)) as back from ({MEASURED_REQUESTS})) group by all"""

CACHE_STAYS = """
select id, min(written_at) as cached_from, max(written_at) + interval 24 hour as expires_at, count(*) as writes,
       last(score order by written_at, row_id) as score, last(num_comments order by written_at, row_id) as num_comments
from (select *, count(*) filter (follows_gap) over (partition by id order by written_at, row_id) as stay_no
      from (select *, written_at >= lag(written_at) over (partition by id order by written_at, row_id)
                                    + interval 24 hour as follows_gap
            from post_archive))
group by id, stay_no"""

HOURLY_DRIFT = f"""
select hour_start, current_rows as row_count, max(p_value) filter (feature_name = 'score') as score_p,
       max(p_value) filter (feature_name = 'num_comments') as num_comments_p,
       max(p_value) filter (feature_name = 'sentiment_score') as sentiment_score_p,
       drift_share, drift_share > 0.5 as drift_alert
from ({ks_tests(_HOURLY_PAIRED_COUNTS, "hour_start")}) group by hour_start, current_rows, drift_share"""

SYNCED_FEATURES = f"select * exclude (sync_no) from ({ONLINE_TABLE})"

FEATURE_ANSWERS = f"""
select call_id, post_id, sync_no is not null as found, score, num_comments, post_type, author, sentiment_label,
       sentiment_score
from ({POST_LOOKUP_REQUESTS})
left join ({sql.score_with_lexicon(f"select *, title as input from ({ONLINE_TABLE})")}) using (post_id)
where post_id is not null"""

DELIVERIES = """
select fetch_id, item_id, count(sent_at) as messages, count(sent_at) > 0 as delivered, min(sent_at) as first_sent_at
from item_fetches
left join (select distinct * from post_messages)
    on msg_key = encode(item_id::varchar) and sent_at between fetched_at and fetched_at + interval 10 minute
where http_status = 200 group by fetch_id, item_id"""
