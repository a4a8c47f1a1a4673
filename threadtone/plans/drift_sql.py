"""DuckDB SQL equivalents of the queries in ``drift``."""

from threadtone.plans.messages_sql import ACCEPTED_MESSAGES
from threadtone.plans.shared_sql import POST_TYPE, day, floor_timestamp

FEATURE_VALUES = f"""
select run_id, batch_id, written_at, {day("written_at")} as day,
       unnest(['score', 'num_comments', 'sentiment_score']) as feature_name,
       unnest([score::double, num_comments::double, sentiment_score]) as value
from post_archive"""

_CATEGORY_VALUES = f"""
select {day("written_at")} as day, unnest(['sentiment_label', 'author', 'post_type']) as feature_name,
       unnest([sentiment_label, author, {POST_TYPE}]) as value
from post_archive"""

FIRST_DAY = f"(select min({day('written_at')}) from post_archive)"


def paired_counts(
    baseline: str, current: str, group_by: str, shared: str = "feature_name"
) -> str:
    """Build SQL that aligns baseline and current counts for each sample and pooled value.

    ``b`` and ``c`` are the baseline and current counts, ``m`` and ``n`` are the respective sample sizes, and
    ``gap`` is the absolute difference between the empirical CDFs.
    """
    return f"""
    with expected as ({baseline}), observed as ({current})
    select *, sum(b) over sample_rows as m, sum(c) over sample_rows as n,
           abs(sum(b) over upto / m - sum(c) over upto / n) as gap, lead(value) over upto as next_value
    from (select {group_by}, feature_name, value, sum(b) as b, sum(c) as c
          from (select {group_by}, feature_name, value, 0 as b, 1 as c from observed
                union all
                select samples.*, value, 1, 0
                from (select distinct {group_by}, feature_name from observed) samples join expected using ({shared}))
          group by all)
    window sample_rows as (partition by {group_by}, feature_name), upto as (sample_rows order by value)"""


def ks_tests(counts_sql: str, group_by: str) -> str:
    """Build SQL that runs the KS test on each sample from ``paired_counts`` and adds its share of drifted features."""
    return f"""
    select *, p_value < 0.05 as drifted, avg((p_value < 0.05)::int) over (partition by {group_by}) as drift_share
    from (select *, case when scaled < 0.2 then 1 when series < 1e-12 then 0 else series end as p_value
          from (select *, 2 * list_sum([(-1) ** (k - 1) * exp(-2 * k * k * scaled * scaled) for k in range(1, 101)])
                              as series
                from (select {group_by}, feature_name, m::bigint as baseline_rows, n::bigint as current_rows,
                             max(gap) as statistic,
                             (sqrt(m * n / (m + n)) + 0.12 + 0.11 / sqrt(m * n / (m + n))) * max(gap) as scaled
                      from ({counts_sql}) where m > 0 group by {group_by}, feature_name, m, n)))"""


def _pair_with_first_day(values_sql: str) -> str:
    subqueries = (
        f"select * from ({values_sql}) where day {operator} {FIRST_DAY}"
        for operator in ("=", ">")
    )
    return paired_counts(*subqueries, "day")


_IS_FIRST_BATCH = "batch_id = min(batch_id) over (partition by run_id)"
_BATCH_PAIRS = paired_counts(
    f"select * from ({FEATURE_VALUES}) qualify {_IS_FIRST_BATCH}",
    f"select * from ({FEATURE_VALUES}) qualify not {_IS_FIRST_BATCH}",
    "run_id, batch_id",
    shared="run_id, feature_name",
)

_TOPIC_PAIRS = paired_counts(
    f"""select unnest(['score', 'num_comments']) as feature_name, unnest([score, num_comments])::double as value
    from ({ACCEPTED_MESSAGES})""",
    FEATURE_VALUES,
    "day",
)

DAILY_KS = f"""
select day, feature_name, baseline_rows, current_rows, statistic, p_value, drifted
from ({ks_tests(_pair_with_first_day(FEATURE_VALUES), "day")})"""

DAILY_WASSERSTEIN = f"""
select day, feature_name, coalesce(sum((next_value - value) * gap), 0) as distance,
       distance / greatest(deviation, 0.001) as drift_score, drift_score >= 0.1 as drifted
from ({_pair_with_first_day(FEATURE_VALUES)})
join (select feature_name, stddev_pop(value) as deviation from ({FEATURE_VALUES}) where day = {FIRST_DAY} group by all)
    using (feature_name)
group by day, feature_name, deviation"""

DAILY_PSI = f"""
with cuts as (
    select feature_name, [ordered[(k * len(ordered) + 9) // 10] for k in range(1, 10)] as cuts
    from (select feature_name, list(value order by value) as ordered
          from ({FEATURE_VALUES}) where day = {FIRST_DAY} group by all)),
binned as (
    select day, feature_name, len(bins) as size, [len([b for b in bins if b = k]) for k in range(10)] as bin_counts
    from (select day, feature_name, list(len([cut for cut in cuts if cut < value])) as bins
          from ({FEATURE_VALUES}) join cuts using (feature_name) group by all)),
shares as (select *, [(n + 0.5)::double / (size + 5) for n in bin_counts] as share from binned)
select c.day, feature_name, c.bin_counts,
       list_sum([(c.share[k] - b.share[k]) * ln(c.share[k] / b.share[k]) for k in range(1, 11)]) as psi,
       psi >= 0.1 as drifted
from shares c join shares b using (feature_name) where b.day = {FIRST_DAY} and c.day > b.day"""

DAILY_JENSEN_SHANNON = f"""
select day, feature_name,
       sqrt(greatest(sum(case when b > 0 then b / m * ln(2 * (b / m) / (b / m + c / n)) else 0 end
                         + case when c > 0 then c / n * ln(2 * (c / n) / (b / m + c / n)) else 0 end), 0) / 2)
           as drift_score,
       drift_score >= 0.1 as drifted, count(*) filter (b = 0) as new_values
from ({_pair_with_first_day(_CATEGORY_VALUES)}) group by day, feature_name"""

DAYS_AGAINST_TOPIC = f"""
select day, feature_name, statistic, p_value as drift_score, drifted, drift_share, drift_share > 0.5 as drift_alert
from ({ks_tests(_TOPIC_PAIRS, "day")})"""

BATCH_REPORT = f"""
select run_id, batch_id, feature_name, baseline_rows, current_rows as batch_rows, statistic, p_value as drift_score,
       drifted, drift_share, drift_share > 0.5 as drift_alert
from ({ks_tests(_BATCH_PAIRS, "run_id, batch_id")})"""

BATCH_RECORDS = f"""
select run_id, batch_id, drift_alert, drift_share,
       list(struct_pack(feature_name, drifted, drift_score) order by feature_name) as details
from ({BATCH_REPORT}) group by all"""

_TIMED_CHECKS = f"""
select * from ({BATCH_REPORT})
join (select run_id, batch_id, max(written_at) as checked_at from post_archive group by all) using (run_id, batch_id)"""

BATCH_VERDICTS = f"""
select run_id, batch_id, checked_at, drift_share, drift_alert,
       coalesce(list(feature_name order by feature_name) filter (drifted), []) as drifted_features
from ({_TIMED_CHECKS}) group by all"""

ALERT_EPISODES = f"""
select run_id, min(batch_id) as first_batch_id, max(batch_id) as last_batch_id, count(*) as batches,
       first(checked_at order by batch_id) as started_at, last(next_at order by batch_id) as resolved_at,
       max(drift_share) as peak_share, list_sort(list_distinct(flatten(list(drifted_features)))) as features
from (select *, sum((not drift_alert)::int) over run as calm_so_far, lead(checked_at) over run as next_at
      from ({BATCH_VERDICTS}) window run as (partition by run_id order by batch_id))
where drift_alert group by run_id, calm_so_far"""

FEATURE_STATUS = f"""
with checks as materialized (select *, {floor_timestamp("checked_at")} as checked_hour from ({_TIMED_CHECKS})),
hours as (select unnest(generate_series(min(checked_hour), max(checked_hour), interval 1 hour)) as hour_start
          from checks)
select hour_start, feature_name, count(*) filter (checked_hour = hour_start) as checks,
       count(*) filter (checked_hour = hour_start and drifted) as drifted_checks,
       last(drifted order by checked_at, batch_id, run_id)::int as gauge
from hours join checks on checked_hour <= hour_start group by hour_start, feature_name"""
