"""DuckDB reference queries for the ``monitoring`` plans."""

from threadtone.models.scorer import PRETRAINED_MODEL
from threadtone.plans.drift_sql import BATCH_VERDICTS
from threadtone.plans.serving_sql import PREDICTION_COUNTS
from threadtone.plans.shared_sql import (
    LABEL_COUNTS,
    MEASURED_REQUESTS,
    day,
    floor_timestamp,
    format_timestamp,
)


def _counter_increases_sql(metric: str) -> str:
    return f"""
    select *, {floor_timestamp("scraped_at", 300)} as window_start,
           case when reading < previous then reading else reading - previous end as increase
    from (select *, lag(reading) over (partition by series_id order by scraped_at) as previous
          from (select distinct * from metric_samples where metric = '{metric}' and reading is not null))
    where previous is not null"""


DASHBOARD = f"""
with last_checks as (
    select *, {floor_timestamp("checked_at")} as hour_start from ({BATCH_VERDICTS})
    qualify row_number() over (partition by hour_start order by checked_at desc, batch_id desc, run_id desc) = 1)
select hour_start, coalesce(requests, 0) as requests, coalesce(requests, 0) / 3600 as request_rate, p95_seconds,
       coalesce(positive, 0) as positive, coalesce(negative, 0) as negative, coalesce(neutral, 0) as neutral,
       drift_share, drift_alert, drifted_features
from (select {floor_timestamp("logged_at")} as hour_start, count(*) as requests, quantile_cont(duration_s, 0.95) as p95_seconds
      from ({MEASURED_REQUESTS}) group by all)
full join (select {floor_timestamp("written_at")} as hour_start, {LABEL_COUNTS} from post_archive group by all) using (hour_start)
left join last_checks using (hour_start)"""

BATCH_RUNS = f"""
with batches as (
    select batch_id, {format_timestamp("max(written_at)", "T")} as stamp, count(*) as size, avg(score) as points,
           avg(sentiment_score) as mean, min(sentiment_score) as lowest
    from post_archive group by batch_id),
entries as (
    select batch_id, 'metric' as kind, 'count_' || lower(sentiment_label) as name, count(*)::double as metric_value,
           null::varchar as param_value
    from post_archive group by batch_id, sentiment_label
    union all
    select batch_id, 'metric', unnest(['batch_size', 'avg_confidence', 'min_confidence', 'avg_post_score']),
           unnest([size, mean, lowest, points]), null
    from batches
    union all
    select batch_id, 'param', unnest(['timestamp', 'model_name']), null, unnest([stamp, '{PRETRAINED_MODEL}'])
    from batches)
select batch_id, 'batch_' || stamp as run_name, kind, name, metric_value, param_value
from entries join batches using (batch_id)"""

TRACKING_ROLLUP = f"""
select ['run_day', 'run', 'day', 'all'][grouping(run_id, day) + 1] as level, run_id, day,
       count(distinct batch_id) as batches, count(*) as row_count, count(distinct id) as posts, {LABEL_COUNTS},
       avg(sentiment_score) as avg_confidence, min(sentiment_score) as min_confidence, avg(score) as avg_post_score
from (select *, {day("written_at")} as day from post_archive) group by cube (run_id, day)"""

REQUEST_COUNTS = f"""
select path as endpoint, method, status_code, count(*) as requests, route,
       (sum(count(*)) over (partition by route, method, status_code))::bigint as route_requests
from ({MEASURED_REQUESTS}) group by path, method, status_code, route"""

LATENCY_HISTOGRAM = f"""
select path as endpoint, method, le,
       count(*) filter (le = '+Inf' or duration_s <= try_cast(le as double)) as bucket_count,
       count(*) as total_count, sum(duration_s) as total_seconds
from (select *, unnest(['0.005', '0.01', '0.025', '0.05', '0.075', '0.1', '0.25', '0.5', '0.75', '1.0', '2.5', '5.0',
                        '7.5', '10.0', '+Inf']) as le
      from ({MEASURED_REQUESTS}) where duration_s is not null)
group by all"""

HOURLY_LATENCY = f"""
select {floor_timestamp("logged_at")} as hour_start, route, method, count(*) as requests,
       avg((status_code >= 500)::int) as error_share, quantile_cont(duration_s, 0.5) as p50_seconds,
       quantile_cont(duration_s, 0.95) as p95_seconds, max(duration_s) as max_seconds
from ({MEASURED_REQUESTS}) group by all"""

SCRAPED_RATES = f"""
select window_start, endpoint, method, sum(increase)::bigint as requests,
       coalesce(sum(increase) filter (status_code >= 400), 0)::bigint as failed,
       count(*) filter (reading < previous) as resets, sum(increase) / 300 as request_rate
from ({_counter_increases_sql("api_request_count_total")}) group by all"""

SCRAPED_P95 = rf"""
with counts as (
    select window_start, endpoint, method, bound,
           max(sum(increase)) over (partition by window_start, endpoint, method order by bound) as upto
    from (select *, case when le = '+Inf' then 'infinity'::double
                         when regexp_full_match(le, '\d+(\.\d+)?') then le::double end as bound
          from ({_counter_increases_sql("api_request_latency_seconds_bucket")}))
    where bound is not null group by window_start, endpoint, method, bound),
buckets as (
    select *, lag(bound, 1, 0) over ascending as lower_bound, lag(upto, 1, 0) over ascending as below,
           max(upto) filter (isinf(bound)) over panel as requests, min(bound) over panel as lowest
    from counts window panel as (partition by window_start, endpoint, method), ascending as (panel order by bound))
select window_start, endpoint, method, requests::bigint as requests,
       case when isinf(bound) then lower_bound
            else lower_bound + (bound - lower_bound) * (requests * 95 / 100 - below) / (upto - below) end as p95_seconds
from buckets where requests > 0 and isfinite(lowest) and upto * 100 >= requests * 95
qualify row_number() over (partition by window_start, endpoint, method order by bound) = 1"""

_ESCAPED_ENDPOINT = (
    r"""replace(replace(replace(endpoint, '\', '\\'), '"', '\"'), chr(10), '\n')"""
)

METRIC_SAMPLES = f"""
with histogram as ({LATENCY_HISTOGRAM}),
last_check as (select * from ({BATCH_VERDICTS}) order by checked_at desc, batch_id desc, run_id desc limit 1)
select 'api_request_count_total' as metric,
       printf('endpoint="%s",method="%s",status_code="%d"', {_ESCAPED_ENDPOINT}, method, status_code) as labels,
       requests::double as value
from ({REQUEST_COUNTS})
union all
select 'api_request_latency_seconds_bucket', printf('endpoint="%s",le="%s",method="%s"', {_ESCAPED_ENDPOINT}, le, method),
       bucket_count
from histogram
union all
select unnest(['api_request_latency_seconds_count', 'api_request_latency_seconds_sum']),
       printf('endpoint="%s",method="%s"', {_ESCAPED_ENDPOINT}, method), unnest([total_count, total_seconds])
from histogram where le = '+Inf'
union all
select 'model_prediction_count_total', printf('label="%s",model_name="%s"', sentiment_label, model_name),
       sum(predictions)
from ({PREDICTION_COUNTS}) group by all
union all
select 'data_drift_score', '', drift_share from last_check
union all
select 'feature_drift_detected', printf('feature_name="%s"', name), list_contains(drifted_features, name)::int
from (select *, unnest(['score', 'num_comments', 'sentiment_score']) as name from last_check)"""
