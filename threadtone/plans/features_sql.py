"""DuckDB SQL equivalents of the queries in ``features``."""

from threadtone.plans.shared_sql import POST_TYPE, day

_SOURCE = f"select *, {POST_TYPE} as post_type from post_archive"
_NEWEST_FIRST = "created_at desc, fetched_at desc, row_id desc"


def _point_in_time_join_sql(time_col: str) -> str:
    return f"""
    select * from feature_requests
    left join ({_SOURCE}) on id = post_id and {time_col} between event_timestamp - interval 168 hour and event_timestamp
    qualify row_number() over (partition by entity_row_id order by {time_col} desc, fetched_at desc, row_id desc) = 1"""


ONLINE_TABLE = f"""
select id as post_id, title, score, num_comments, post_type, author, created_at, fetched_at,
       case when written_at <= max(written_at) over () - interval 168 hour then 1
            when written_at <= max(written_at) over () - interval 24 hour then 2 else 3 end as sync_no
from ({_SOURCE}) qualify row_number() over (partition by id order by {_NEWEST_FIRST}) = 1"""

TRAINING_SET = f"""
select entity_row_id, post_id, event_timestamp, front_page, score, num_comments, post_type, author
from ({_point_in_time_join_sql("created_at")})"""

ONLINE_ANSWERS = f"""
select entity_row_id, post_id, sync_no is not null as found, score, num_comments, post_type, author
from feature_requests left join ({ONLINE_TABLE}) using (post_id)"""

FEATURES_AT_LAST_WRITE = f"""
select post_id, id is not null as found, score, num_comments, post_type, author
from (select distinct post_id, (select max(written_at) from post_archive) as moment
      from feature_requests where post_id is not null)
left join ({_SOURCE}) on id = post_id and created_at between moment - interval 168 hour and moment
qualify row_number() over (partition by post_id order by {_NEWEST_FIRST}) = 1"""

LEAK_FREE_FEATURES = f"""
select entity_row_id, post_id, event_timestamp, fetched_at as feature_time, score, num_comments, post_type, author
from ({_point_in_time_join_sql("fetched_at")})"""

LEAK_AUDIT = f"""
select {day("a.event_timestamp")} as day, count(*) as requests, count(a.id) as matched,
       count(b.id) as matched_leak_free, count(*) filter (a.fetched_at > a.event_timestamp) as leaked,
       count(*) filter (a.score <> b.score) as score_changed, avg(a.score - b.score) as avg_score_gain
from ({_point_in_time_join_sql("created_at")}) a join ({_point_in_time_join_sql("fetched_at")}) b using (entity_row_id)
group by 1"""

MISSED_BY_SYNCS = f"""
select id as post_id, case when bool_or(loaded) then 'stale' else 'absent' end as status,
       count(*) filter (not loaded) as missed_rows, first(score order by {_NEWEST_FIRST}) as latest_score,
       first(score order by {_NEWEST_FIRST}) filter (loaded) as online_score
from (select *, epoch_us(written_at) <= (epoch_us(created_at) + 299999999) // 300000000 * 300000000 as loaded
      from post_archive)
group by id having not first(loaded order by {_NEWEST_FIRST})"""
