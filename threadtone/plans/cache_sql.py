"""DuckDB SQL equivalents of the queries in ``cache``."""

from threadtone.plans import shared_sql as sql
from threadtone.plans.messages_sql import ACCEPTED_MESSAGES
from threadtone.plans.shared_sql import POST_LOOKUP_REQUESTS, POST_TYPE
from threadtone.schemas import CACHE_FIELDS

_ENTRY_COLUMNS = f"""'hn:post:' || id as cache_key, title, author, score::varchar as score,
    num_comments::varchar as num_comments, {POST_TYPE} as post_type, {sql.format_timestamp("created_at", " ")} as created_at"""

_LATEST_ENTRIES = f"""
select {_ENTRY_COLUMNS}, written_at + interval 24 hour as expires_at
from post_archive qualify row_number() over (partition by id order by written_at desc, row_id desc) = 1"""

_CACHE_ENTRIES = "select cache_key, entry.*, expires_at from cache_entries"

_DIFFERING_FIELDS = ", ".join(
    f"case when cached.{name} is distinct from written.{name} then '{name}' end"
    for name in sorted(CACHE_FIELDS)
)

MERGED_CACHE = f"""
with applied as (
    select written.*, case when cached.cache_key is null then 'inserted' else 'updated' end as outcome
    from ({_LATEST_ENTRIES}) written left join cache_entries cached on cached.cache_key = written.cache_key
    where cached.expires_at is null or cached.expires_at <= written.expires_at)
select * from applied
union all select *, 'kept' from ({_CACHE_ENTRIES}) where cache_key not in (select cache_key from applied)"""

SWEPT_CACHE = """
select cache_key, entry, expires_at, remaining // 1000000 as ttl_seconds
from (select *, epoch_us(expires_at) - epoch_us(max(expires_at) over () - interval 24 hour) as remaining
      from cache_entries)
where remaining is null or remaining > 0"""

STATS_HISTORY = f"""
select *,
       (select count(distinct id) from post_archive
        where written_at <= last_batch_time and written_at > last_batch_time - interval 24 hour) as total_posts_cached,
       row_number() over (order by last_batch_time desc, batch_id desc) = 1 as is_latest
from (select batch_id, count(*) as last_batch_size, max(written_at) as last_batch_time,
             {sql.rounded_ratio("sum(score)", "count(*)", 2)} as avg_score
      from post_archive group by batch_id)"""

HIT_RATIO = f"""
select {sql.day("received_at")} as day, count(*) as lookups,
       count(*) filter (received_at < last_write + interval 24 hour) as hits,
       count(*) filter (received_at >= last_write + interval 24 hour) as expired,
       count(*) filter (last_write is null and writes > 0) as too_early,
       count(*) filter (writes = 0) as never_written, hits / lookups as hit_ratio
from (select call_id, received_at, count(id) as writes, max(written_at) filter (written_at <= received_at) as last_write
      from ({POST_LOOKUP_REQUESTS}) left join post_archive on id = post_id where post_id is not null group by all)
group by 1"""

INCONSISTENCIES = f"""
select cache_key, problem, case when problem = 'differs' then differing else [] end as fields
from (select cache_key, list_filter([{_DIFFERING_FIELDS}], lambda name: name is not null) as differing,
             case when cached.cache_key is null then 'not_cached' when written.cache_key is null then 'not_archived'
                  when len(differing) > 0 then 'differs' end as problem
      from (select * from ({_CACHE_ENTRIES}) where starts_with(cache_key, 'hn:post:')) cached
      full join ({_LATEST_ENTRIES}) written using (cache_key))
where problem is not null"""

RETAINED_ENTRIES = f"""
select {_ENTRY_COLUMNS}, sent_at + interval 24 hour as expires_at, partition_id, msg_offset from ({ACCEPTED_MESSAGES})
qualify row_number() over (partition by id order by sent_at desc, partition_id desc, msg_offset desc) = 1
    and expires_at > max(sent_at) over ()"""

REPLAYED_MESSAGES = f"""
select row_id, id::varchar as msg_key, row_number() over (partition by id order by written_at, row_id) as key_position,
       case when key_position = count(*) over (partition by id) then struct_pack({", ".join(CACHE_FIELDS)})
       end as cached
from (select row_id, id, written_at, {_ENTRY_COLUMNS} from post_archive)"""
