"""DuckDB reference SQL for the queries in ``archive``."""

from threadtone.plans.ingestion_sql import ACCEPTED_ITEMS, UNARCHIVED_IDS
from threadtone.plans.scoring_sql import SUBWORD_SCORES
from threadtone.plans.shared_sql import (
    POST_COLUMNS,
    SCORING_TEXT,
    day,
    score_with_subwords,
)

_ARCHIVE_WITH_DATE = f"select *, {day('written_at')} as written_on from post_archive"

FOLDER_SUMMARY = f"""
select strftime(written_on, 'raw/year=%Y/month=%m/day=%d') as folder, strftime(written_on, '%Y') as year,
       strftime(written_on, '%m') as month, strftime(written_on, '%d') as day, count(*) as row_count,
       count(distinct id) as posts, count(*) - count(text) as null_texts, min(written_at) as first_written_at,
       max(written_at) as last_written_at
from ({_ARCHIVE_WITH_DATE}) group by written_on"""

COMPACTED_ROWS = f"""
select row_id, id, fetched_at, score, sentiment_label, written_on as day,
       count(*) over (partition by {POST_COLUMNS}) as copies
from ({_ARCHIVE_WITH_DATE})
qualify row_number() over (partition by {POST_COLUMNS} order by written_at, row_id) = 1"""

RESCORED_ARCHIVE = f"""
select row_id, kept.id, written_on as day,
       case when rescored then fresh.sentiment_label else kept.sentiment_label end as sentiment_label,
       case when rescored then fresh.sentiment_score else kept.sentiment_score end as sentiment_score, rescored
from (select *, written_on > max(written_on) over () - 7 as rescored from ({_ARCHIVE_WITH_DATE})) kept
join ({SUBWORD_SCORES}) fresh using (row_id)"""

REPLAYED_BATCHES = """
with homed as (
    select batch_id, nullif(min(batch_id) over (partition by id, fetched_at), batch_id) as home from post_archive),
sources as (
    select batch_id, home as source_batch_id from homed where home is not null group by batch_id, home
    qualify row_number() over (partition by batch_id order by count(*) desc, home) = 1)
select batch_id, count(*) as row_count, count(home) as repeated_rows, count(home) = count(*) as is_replay,
       source_batch_id
from homed left join sources using (batch_id) group by batch_id, source_batch_id"""

FRESHNESS = f"""
select written_on as day, count(*) as posts,
       quantile_cont(fetch_lag, 0.5) as fetch_lag_p50, quantile_cont(fetch_lag, 0.95) as fetch_lag_p95,
       quantile_cont(write_lag, 0.5) as write_lag_p50, quantile_cont(write_lag, 0.95) as write_lag_p95,
       count(*) filter ({day("created_at")} < written_on) as late_posts
from (select *, (epoch_us(fetched_at) - epoch_us(created_at)) / 1e6 as fetch_lag,
             (epoch_us(written_at) - epoch_us(fetched_at)) / 1e6 as write_lag
      from ({_ARCHIVE_WITH_DATE}) qualify row_number() over (partition by id order by written_at, row_id) = 1)
group by written_on"""

_RECOVERABLE = f"""
select *, {SCORING_TEXT} as input from ({ACCEPTED_ITEMS}) where id = item_id
qualify row_number() over (partition by item_id order by fetched_at desc, fetch_id desc) = 1"""

REPAIRED_IDS = f"""
select item_id, case when fetch_id is not null then 'recovered' when attempts = 0 then 'not_fetched' else 'failed' end
           as outcome,
       fetch_id, {POST_COLUMNS}, sentiment_label, sentiment_score
from ({UNARCHIVED_IDS}) left join ({score_with_subwords(_RECOVERABLE)}) using (item_id)"""
