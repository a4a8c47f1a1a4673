"""DuckDB reference queries for the ``reports`` plans."""

import string

from threadtone.plans.shared_sql import (
    LABEL_COUNTS,
    LATEST_SNAPSHOTS,
    day,
    floor_timestamp,
)

SENTIMENT_OVER_TIME = f"""
select hour_start, label as sentiment_label, posts, posts / all_posts as share, avg_confidence,
       sum(posts) over last_day / sum(all_posts) over last_day as share_24h
from (select hour_start, label, count(*) as all_posts, count(*) filter (sentiment_label = label) as posts,
             avg(sentiment_score) filter (sentiment_label = label) as avg_confidence
      from (select *, {floor_timestamp("created_at")} as hour_start, unnest(['POSITIVE', 'NEGATIVE', 'NEUTRAL']) as label
            from ({LATEST_SNAPSHOTS}))
      group by all)
window last_day as (partition by label order by hour_start range between interval 23 hour preceding and current row)"""

AUTHOR_SENTIMENT = f"""
select author, count(*) as posts, {LABEL_COUNTS}, (positive - negative) / posts as net_sentiment,
       avg(sentiment_score) as avg_confidence, sum(score)::bigint as total_score,
       sum(num_comments)::bigint as total_comments, max(created_at) as last_post_at
from ({LATEST_SNAPSHOTS}) where author <> '' group by author"""

SITE_SENTIMENT = rf"""
select site, count(*) as posts, count(distinct nullif(author, '')) as authors,
       avg((sentiment_label = 'POSITIVE')::int) as positive_share,
       avg((sentiment_label = 'NEGATIVE')::int) as negative_share, avg(score) as avg_post_score
from (select *, regexp_extract(url, '^[hH][tT][tT][pP][sS]?://([^/?#]*)', 1) as authority,
             translate(split_part(split_part(authority, '@', -1), ':', 1),
                       '{string.ascii_uppercase}', '{string.ascii_lowercase}') as host,
             regexp_replace(host, '^www\.', '') as site
      from ({LATEST_SNAPSHOTS}))
where site <> '' group by site"""

TOP_POSTS = f"""
select {day("created_at")} as day, sentiment_label,
       (row_number() over (partition by day, sentiment_label order by score desc, sentiment_score desc, id))::int
           as place,
       id, title, score, sentiment_score
from ({LATEST_SNAPSHOTS}) where sentiment_label <> 'NEUTRAL' qualify place <= 10"""

TRENDING_TERMS = f"""
with counts as materialized (
    select day, term, count(*) as posts, {LABEL_COUNTS}
    from (select distinct id, {day("created_at")} as day, sentiment_label,
                 lower(unnest(regexp_extract_all(concat_ws(' ', title, text), '[A-Za-z]{{3,}}'))) as term
          from ({LATEST_SNAPSHOTS}))
    group by day, term),
compared as (
    select today.*, coalesce(sum(earlier.posts), 0)::bigint as prior_posts
    from counts today left join counts earlier on earlier.term = today.term and today.day - earlier.day between 1 and 7
    where today.posts >= 5 group by all)
select day, row_number() over (partition by day order by growth desc, posts desc, term)::int as place, term, posts,
       prior_posts, growth, positive, negative, (positive - negative) / posts as net_sentiment
from (select *, 7 * posts / (prior_posts + 7) as growth from compared) qualify place <= 20"""
