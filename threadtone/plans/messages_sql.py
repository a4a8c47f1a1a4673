"""DuckDB reference queries for the ``messages`` plans."""

from threadtone.plans import shared_sql as sql
from threadtone.plans.shared_sql import POST_COLUMNS, SCORING_TEXT


def _time(member: str) -> str:
    text_expr = f"({sql.json_string(member)})"
    naive_iso_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return rf"""try_cast(case when regexp_full_match({text_expr}, '{naive_iso_pattern}') then {text_expr} || 'Z'
        when regexp_full_match({text_expr}, '{naive_iso_pattern}(Z|[+-]\d\d:\d\d)') then {text_expr} end as timestamptz)"""


_FIELDS = {
    "id": sql.json_integer,
    "title": sql.json_string,
    "text": sql.json_string,
    "url": sql.json_string,
    "author": sql.json_string,
    "score": sql.json_integer,
    "num_comments": sql.json_integer,
    "created_at": _time,
    "fetched_at": _time,
}


def _field_validation_sql(field: str) -> str:
    invalid_clause = f"when not {sql.is_json_field_missing(field)} and {field} is null then 'invalid:{field}'"
    return (
        invalid_clause
        if field in ("text", "url")
        else f"when {sql.is_json_field_missing(field)} then 'missing:{field}' {invalid_clause}"
    )


PARSED_MESSAGES = f"""
select *, case when doc is null then 'malformed' {" ".join(map(_field_validation_sql, _FIELDS))} end as reason
from (select *, {", ".join(f"{parser(field)} as {field}" for field, parser in _FIELDS.items())}
      from (select *, {sql.json_object("decoded")} as doc
            from (select distinct *, try(decode(msg_value)) as decoded from post_messages)))"""

ACCEPTED_MESSAGES = f"""
select partition_id, msg_offset, sent_at, {POST_COLUMNS} from ({PARSED_MESSAGES}) where reason is null"""

SCORED_MESSAGES = sql.score_with_lexicon(
    f"select *, {SCORING_TEXT} as input from ({ACCEPTED_MESSAGES})"
)

DECODED_POSTS = f"select * exclude (sent_at) from ({ACCEPTED_MESSAGES})"

REJECTED_MESSAGES = f"""
select partition_id, msg_offset, reason, msg_value from ({PARSED_MESSAGES}) where reason is not null"""

MICROBATCHES = f"""
with recursive numbered as materialized (
    select partition_id, msg_offset, sent_at, row_number() over (partition by partition_id order by msg_offset) as n
    from ({ACCEPTED_MESSAGES})),
candidates as materialized (
    select opener.partition_id, opener.n, opener.sent_at, opener.msg_offset,
           coalesce(min(later.n) filter (later.sent_at >= opener.sent_at + interval 5 second), max(later.n) + 1)
               - opener.n as size
    from numbered opener
    join numbered later on later.partition_id = opener.partition_id and later.n between opener.n and opener.n + 99
    group by opener.partition_id, opener.n, opener.sent_at, opener.msg_offset),
batches as (
    select *, 1::bigint as batch_no from candidates where n = 1
    union all
    select candidates.*, batch_no + 1
    from batches join candidates
        on candidates.partition_id = batches.partition_id and candidates.n = batches.n + batches.size)
select batches.partition_id, batch_no, batches.sent_at as opened_at, batches.msg_offset as first_offset,
       closer.msg_offset as last_offset, size::int as batch_size,
       case when size = 100 then 'size' else 'timeout' end as closed_by
from batches join numbered closer on closer.partition_id = batches.partition_id and closer.n = batches.n + size - 1"""

PARTITION_PROGRESS = f"""
select partition_id, deliveries, count(*) as messages, deliveries - count(*) as redelivered,
       min(msg_offset) as first_offset, max(msg_offset) + 1 as next_offset,
       max(msg_offset) + 1 - min(msg_offset) - count(*) as missing_offsets,
       count(*) filter (sent_at < newest) as late, count(reason) as rejected
from (select *, max(sent_at) over (partition by partition_id order by msg_offset) as newest from ({PARSED_MESSAGES}))
join (select partition_id, count(*) as deliveries from post_messages group by all) using (partition_id)
group by partition_id, deliveries"""

CONSUMER_TOTALS = f"""
with scored as materialized ({SCORED_MESSAGES})
select 'archive_rows' as measure, count(*) as total from scored
union all select 'logged_rows', count(*) from scored
union all select 'quarantine_rows', count(*) from ({REJECTED_MESSAGES})
union all select 'cached_posts', count(distinct id) from scored
union all select 'positive_rows', count(*) from scored where sentiment_label = 'POSITIVE'"""

# Excludes batch_id because it depends on how the messages arrive.
CONSUMED_ARCHIVE = f"""
select * exclude (sent_at, input), strftime({sql.day("sent_at")}, '%Y') as year,
       strftime({sql.day("sent_at")}, '%m') as month, strftime({sql.day("sent_at")}, '%d') as day
from ({SCORED_MESSAGES})"""

# Excludes msg_value because its JSON whitespace and escaping are unspecified.
REPUBLISHED_POSTS = (
    f"select row_id, id::varchar as msg_key, {POST_COLUMNS} from post_archive"
)
