"""DuckDB SQL equivalents of the queries in ``ingestion``."""

from threadtone.plans import shared_sql as sql
from threadtone.plans.messages_sql import ACCEPTED_MESSAGES
from threadtone.plans.shared_sql import (
    POST_COLUMNS,
    SCORING_TEXT,
    json_integer,
    is_json_field_missing,
    json_string,
)

_PARSED_ITEMS = rf"""
select fetch_id, item_id, fetched_at, body, {json_integer("id")} as id, {json_integer("time")} as seconds,
       coalesce({json_string("title")}, '') as title, {json_string("text")} as text, {json_string("url")} as url,
       coalesce({json_string("by")}, '') as author, coalesce({json_integer("score")}, 0) as score,
       coalesce({json_integer("descendants")}, 0) as num_comments,
       case when http_status is distinct from 200 then 'http_error'
            when regexp_full_match(body, '\s*null\s*') then 'not_found'
            when doc is null then 'malformed'
            when {is_json_field_missing("id")} then 'missing:id'
            when {is_json_field_missing("time")} then 'missing:time'
            when id is null then 'invalid:id'
            when seconds is null or seconds not between 0 and 253402300799 then 'invalid:time'
            when json_type(doc, '$.title') <> 'VARCHAR' then 'invalid:title'
            when json_type(doc, '$.text') not in ('VARCHAR', 'NULL') then 'invalid:text'
            when json_type(doc, '$.url') not in ('VARCHAR', 'NULL') then 'invalid:url'
            when json_type(doc, '$.by') <> 'VARCHAR' then 'invalid:by'
            when json_exists(doc, '$.score') and {json_integer("score")} is null then 'invalid:score'
            when json_exists(doc, '$.descendants') and {json_integer("descendants")} is null
                then 'invalid:descendants'
       end as reason
from (select *, {sql.json_object("body")} as doc from item_fetches)"""

ACCEPTED_ITEMS = f"select *, to_timestamp(seconds) as created_at from ({_PARSED_ITEMS}) where reason is null"

_LISTINGS = """
select * from (select poll_id, feed_id, polled_at, unnest(ids) as item_id, generate_subscripts(ids, 1) - 1 as place
               from story_polls)
where item_id is not null"""

ITEM_POSTS = f"select fetch_id, {POST_COLUMNS} from ({ACCEPTED_ITEMS})"

REJECTED_ITEMS = f"select fetch_id, item_id, reason, body from ({_PARSED_ITEMS}) where reason is not null"

POLL_SIGHTINGS = f"""
select feed_id, item_id, first(poll_id order by polled_at, poll_id) as first_poll_id, min(polled_at) as first_seen_at,
       first(place order by polled_at, poll_id, place)::int as first_position, max(polled_at) as last_seen_at,
       count(distinct poll_id) as polls
from ({_LISTINGS}) group by feed_id, item_id"""

POLL_BACKLOG = """
with recursive polls as materialized (
    select poll_id, feed_id, row_number() over (partition by feed_id order by polled_at, poll_id) as n,
           coalesce(list_filter(ids, lambda item, i: item is not null and list_position(ids, item) = i), []) as items
    from story_polls),
walk (feed_id, n, fresh, taken_before) as (
    select distinct feed_id, 0::bigint, []::bigint[], []::bigint[] from polls
    union all
    select polls.feed_id, polls.n, list_filter(items, lambda item: not list_contains(taken, item)), taken
    from (select feed_id, n, taken_before || fresh[1:50] as taken from walk) earlier
    join polls on polls.feed_id = earlier.feed_id and polls.n = earlier.n + 1)
select poll_id, feed_id, len(items)::int as listed, len(fresh)::int as unseen, fresh[1:50] as taken_ids,
       greatest(len(fresh) - 50, 0)::int as left_over
from walk join polls using (feed_id, n)"""

PUBLISHED_POSTS = f"""
with taken as materialized (select feed_id, poll_id, unnest(taken_ids) as item_id from ({POLL_BACKLOG})),
earliest as materialized (
    select * from ({ACCEPTED_ITEMS})
    qualify row_number() over (partition by item_id order by fetched_at, fetch_id) = 1)
select feed_id, item_id, poll_id, id::varchar as msg_key, {POST_COLUMNS} from taken join earliest using (item_id)"""

DAILY_SENTIMENT = f"""
select {sql.day("fetched_at")} as day, sentiment_label, count(*) as messages, count(distinct id) as posts,
       avg(sentiment_score) as avg_confidence, avg(score) as avg_post_score
from ({sql.score_with_lexicon(f"select *, {SCORING_TEXT} as input from ({PUBLISHED_POSTS})")}) group by all"""

UNARCHIVED_IDS = f"""
select item_id, first_listed_at, feeds, count(fetch_id) as attempts,
       count(fetch_id) filter (http_status is distinct from 200) as failed_attempts, max(fetched_at) as last_attempt_at
from (select item_id, min(polled_at) as first_listed_at, count(distinct feed_id) as feeds
      from ({_LISTINGS}) where item_id not in (select id from post_archive) group by item_id)
left join item_fetches using (item_id)
group by all"""

DEDUPLICATED_FETCHES = """
with recursive sightings as materialized (
    select fetch_id, item_id, fetched_at, row_number() over (partition by item_id order by fetched_at, fetch_id) as n,
           count(*) over (partition by item_id order by epoch_us(fetched_at)
                          range between unbounded preceding and 259200000000 following) as last_suppressed
    from item_fetches),
emitted as (
    select *, 1 as emit_no from sightings where n = 1
    union all
    select sightings.*, emit_no + 1
    from emitted join sightings on sightings.item_id = emitted.item_id and sightings.n = emitted.last_suppressed + 1)
select fetch_id, item_id, fetched_at, emit_no, last_suppressed - n as suppressed from emitted"""

POST_STAGES = f"""
select *, case when listed = 0 then 'listed' when fetched = 0 then 'fetched' when published = 0 then 'published'
               when archived = 0 then 'archived' end as first_gap
from (select post_id, coalesce(listed, 0) as listed, coalesce(fetched, 0) as fetched,
             coalesce(published, 0) as published, coalesce(archived, 0) as archived
      from (select item_id as post_id, count(distinct poll_id) as listed from ({_LISTINGS}) group by all)
      full join (select item_id as post_id, count(*) as fetched from item_fetches where http_status = 200 group by all)
          using (post_id)
      full join (select id as post_id, count(*) as published from ({ACCEPTED_MESSAGES}) group by all) using (post_id)
      full join (select id as post_id, count(*) as archived from post_archive group by all) using (post_id))"""

RETRIED_IDS = f"""
with recursive posts as materialized ({ACCEPTED_ITEMS}),
fetched as materialized (
    select poll_id, list(distinct item_id) as available
    from ({_LISTINGS}) join (select item_id, min(fetched_at) as since from posts group by item_id) using (item_id)
    where since < polled_at + interval 30 second group by poll_id),
polls as materialized (
    select poll_id, feed_id, polled_at, row_number() over (partition by feed_id order by polled_at, poll_id) as n,
           coalesce(list_filter(ids, lambda item, i: item is not null and list_position(ids, item) = i), []) as items,
           coalesce(available, []) as available
    from story_polls left join fetched using (poll_id)),
walk (feed_id, n, tried, available, sent_before) as (
    select distinct feed_id, 0::bigint, []::bigint[], []::bigint[], []::bigint[] from polls
    union all
    select polls.feed_id, polls.n, list_filter(items, lambda item: not list_contains(sent, item))[1:50], available, sent
    from (select feed_id, n, sent_before || list_intersect(tried, available) as sent from walk) earlier
    join polls on polls.feed_id = earlier.feed_id and polls.n = earlier.n + 1),
tries as materialized (
    select feed_id, item_id, count(*) as tries, arg_min(poll_id, n) as first_poll_id,
           arg_max(poll_id, n) as last_poll_id, max(polled_at) + interval 30 second as deadline
    from (select feed_id, n, poll_id, polled_at, unnest(tried) as item_id from walk join polls using (feed_id, n))
    group by feed_id, item_id)
select feed_id, tries.item_id, tries, first_poll_id, last_poll_id, fetch_id is not null as published, fetch_id,
       id::varchar as msg_key, {POST_COLUMNS}
from tries left join posts on posts.item_id = tries.item_id and fetched_at < deadline
qualify row_number() over (partition by feed_id, tries.item_id order by fetched_at desc, fetch_id desc) = 1"""
