"""DuckDB reference queries for the ``serving`` plans."""

from threadtone.plans import shared_sql as sql
from threadtone.plans.cache_sql import STATS_HISTORY
from threadtone.plans.messages_sql import ACCEPTED_MESSAGES, MICROBATCHES
from threadtone.plans.shared_sql import IS_POST_PATH, POST_LOOKUP_REQUESTS, POST_TYPE

_POST_REQUESTS = (
    f"select *, {sql.json_object('body')} as doc from api_calls where method = 'POST'"
)

_SCORED_SINGLE_TEXTS = sql.score_with_lexicon(
    f"select call_id, received_at, {sql.json_string('text')} as input from ({_POST_REQUESTS}) where path = '/api/v1/predict'"
)

_BATCH_REQUESTS = f"""
select call_id, received_at,
       case when json_type(doc, '$.texts') = 'ARRAY' and list_has_all(['VARCHAR'], json_type(doc, '$.texts[*]'))
            then doc ->> '$.texts[*]' end as texts
from ({_POST_REQUESTS}) where path = '/api/v1/batch_predict'"""

_SCORED_BATCH_TEXTS = sql.score_with_lexicon(
    f"""select call_id, received_at, generate_subscripts(texts, 1) as place, unnest(texts) as input
    from ({_BATCH_REQUESTS}) where len(texts) <= 100"""
)

SINGLE_PREDICTIONS = f"""
select call_id, case when input is null then 422 else 200 end as status_code, input as text,
       case when input is not null then sentiment_label end as sentiment_label,
       case when input is not null then sentiment_score end as sentiment_score,
       case when input is not null then received_at end as answered_at
from ({_SCORED_SINGLE_TEXTS})"""

BATCH_PREDICTIONS = f"""
select call_id, case when texts is null then 422 when len(texts) > 100 then 400 else 200 end as status_code,
       len(texts)::int as text_count, case when status_code = 200 then coalesce(scored, []) end as results,
       case when status_code = 200 then received_at end as answered_at
from ({_BATCH_REQUESTS})
left join (select call_id, list(struct_pack(text := input, sentiment_label, sentiment_score) order by place) as scored
           from ({_SCORED_BATCH_TEXTS}) group by call_id) using (call_id)"""

PREDICTION_COUNTS = f"""
select {sql.floor_timestamp("received_at")} as hour_start, sentiment_label, 'lexicon' as model_name, count(*) as predictions,
       count(distinct call_id) as calls,
       (sum(count(*)) over (partition by sentiment_label order by hour_start))::bigint as running_total
from (select * from ({_SCORED_SINGLE_TEXTS}) union all by name select * from ({_SCORED_BATCH_TEXTS}))
where input is not null group by hour_start, sentiment_label"""

POST_ANSWERS = f"""
with answers as (
    select call_id, post_id, entry.title, entry.author, {sql.parse_integer("entry.score")} as score,
           {sql.parse_integer("entry.num_comments")} as num_comments, entry.post_type, entry.created_at,
           case when post_id is null then 422 when entry is null or expires_at <= received_at then 404
                when entry.title || entry.author || score || num_comments || entry.post_type || entry.created_at is null
                    then 500
                else 200 end as status_code
    from ({POST_LOOKUP_REQUESTS}) left join cache_entries on cache_key = 'hn:post:' || post_id)
select * from (select call_id, post_id, status_code from answers)
left join (select * exclude (post_id, status_code) from answers where status_code = 200) using (call_id)"""

STATS_ANSWERS = f"""
select call_id, case when batch_id is null then 404 else 200 end as status_code, last_batch_size, last_batch_time,
       avg_score, total_posts_cached
from (select * from api_calls where method = 'GET' and path = '/api/v1/stats')
left join ({STATS_HISTORY}) on last_batch_time <= received_at
qualify row_number() over (partition by call_id order by last_batch_time desc, batch_id desc) = 1"""

# Excludes the response column because its formatting is unspecified.
ROUTED_CALLS = f"""
select call_id, route,
       case when route is null then 404
            when method <> case when route like '%predict' then 'POST' else 'GET' end then 405
            else coalesce(answer, 200) end as status_code,
       case when answer = 200 then texts else 0 end as predictions
from (select *, case when {IS_POST_PATH} then 'post'
                     when path in ('/api/v1/predict', '/api/v1/batch_predict', '/api/v1/stats', '/metrics', '/docs')
                         then split_part(path, '/', -1) end as route
      from api_calls)
left join (select call_id, status_code as answer, 1 as texts from ({SINGLE_PREDICTIONS})
           union all select call_id, status_code, text_count from ({BATCH_PREDICTIONS})
           union all select call_id, status_code, 0 from ({POST_ANSWERS})
           union all select call_id, status_code, 0 from ({STATS_ANSWERS})) using (call_id)"""

ANSWERS_FROM_TOPIC = f"""
with batches as materialized ({MICROBATCHES}),
writes as materialized (
    select *, max(sent_at) over (partition by partition_id, batch_no) as written_at
    from ({ACCEPTED_MESSAGES}) join batches using (partition_id) where msg_offset between first_offset and last_offset),
records as materialized (
    select *, (select count(distinct id) from writes
               where written_at <= last_batch_time and written_at + interval 24 hour > last_batch_time)
                  as total_posts_cached
    from (select partition_id, batch_no, count(*) as last_batch_size, max(written_at) as last_batch_time,
                 {sql.rounded_ratio("sum(score)", "count(*)", 2)} as avg_score
          from writes group by partition_id, batch_no))
(select call_id, 'post' as route,
        case when post_id is null then 422 when id is null then 404 else 200 end as status_code,
        post_id, title, author, score, num_comments, case when id is not null then {POST_TYPE} end as post_type,
        {sql.format_timestamp("created_at", " ")} as created_at
 from ({POST_LOOKUP_REQUESTS})
 left join writes on id = post_id and written_at <= received_at and written_at + interval 24 hour > received_at
 qualify row_number() over (partition by call_id order by written_at desc, partition_id desc, msg_offset desc) = 1)
union all by name
(select call_id, 'stats' as route, if(batch_no is null, 404, 200) as status_code, last_batch_size, last_batch_time,
        avg_score, total_posts_cached
 from api_calls left join records on last_batch_time <= received_at
 where method = 'GET' and path = '/api/v1/stats'
 qualify row_number() over (
     partition by call_id order by last_batch_time desc, partition_id desc, batch_no desc) = 1)"""
