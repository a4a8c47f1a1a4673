"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

WHITESPACE_CHARS = r"\t-\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
SCORING_TEXT = "case when text <> '' then text else title end"
POST_TYPE = "case when text <> '' then 'self' else 'link' end"
POST_COLUMNS = (
    "id, title, text, url, author, score, num_comments, created_at, fetched_at"
)
IS_POST_PATH = "regexp_full_match(path, '/api/v1/posts/[^/]+')"
LABEL_COUNTS = """
    count(*) filter (sentiment_label = 'POSITIVE') as positive,
    count(*) filter (sentiment_label = 'NEGATIVE') as negative,
    count(*) filter (sentiment_label = 'NEUTRAL') as neutral"""


def day(timestamp_expr: str) -> str:
    """Return SQL that extracts the UTC date from a timestamp."""
    return f"make_timestamp(epoch_us({timestamp_expr}))::date"


def floor_timestamp(timestamp_expr: str, seconds: int = 3600) -> str:
    """Return SQL that rounds a timestamp down to a multiple of ``seconds``."""
    return (
        f"to_timestamp(epoch_us({timestamp_expr}) // {seconds * 1_000_000} * {seconds})"
    )


def format_timestamp(timestamp_expr: str, separator: str) -> str:
    """Return SQL that formats a timestamp as a UTC string, omitting fractional seconds when they are zero."""
    formatted = f"strftime(make_timestamp(epoch_us({timestamp_expr})), '%Y-%m-%d{separator}%H:%M:%S.%f+00:00')"
    return f"replace({formatted}, '.000000', '')"


def parse_integer(text_expr: str) -> str:
    """Return SQL that parses a base-10 integer string as a bigint, yielding null if it is invalid."""
    return f"case when regexp_full_match({text_expr}, '-?[0-9]+') then try_cast({text_expr} as bigint) end"


def rounded_ratio(numerator: str, denominator: str, digits: int) -> str:
    """Return SQL that divides two integers with exact half-even rounding to ``digits`` decimal places."""
    scaled = f"(abs({numerator}) * {10**digits})"
    quotient = f"({scaled} // ({denominator}))"
    twice_remainder = f"(2 * ({scaled} % ({denominator})))"
    rounds_up = f"({twice_remainder} > {denominator} or ({twice_remainder} = {denominator} and {quotient} % 2 = 1))"
    return (
        f"(sign({numerator}) * ({quotient} + {rounds_up}::int))::double / {10**digits}"
    )


def json_object(text_expr: str) -> str:
    """Return SQL that yields ``text_expr`` if it is a valid JSON object, otherwise null."""
    return f"case when json_valid({text_expr}) then case when json_type({text_expr}) = 'OBJECT' then {text_expr} end end"


def json_string(member: str) -> str:
    """Return SQL that extracts a JSON field from the ``doc`` column if it is a string, otherwise null."""
    return f"case when json_type(doc, '$.{member}') = 'VARCHAR' then doc ->> '$.{member}' end"


def json_integer(member: str) -> str:
    """Return SQL that extracts a JSON field from the ``doc`` column if it is a 64-bit integer, otherwise null."""
    value = f"try_cast(doc ->> '$.{member}' as bigint)"
    return f"case when json_type(doc, '$.{member}') in ('BIGINT', 'UBIGINT') then {value} end"


def is_json_field_missing(member: str) -> str:
    """Return SQL that checks whether a JSON field in the ``doc`` column is missing or null."""
    return f"coalesce(json_type(doc, '$.{member}'), 'NULL') = 'NULL'"


def score_with_lexicon(source_query: str) -> str:
    """Return SQL that adds lexicon sentiment to ``source_query`` by scoring its ``input`` column."""
    return f"""
    with inputs as materialized ({source_query}),
    tallies as (
        select input, sum(greatest(polarity, 0)) as plus, sum(greatest(-polarity, 0)) as minus
        from (select input, lower(unnest(regexp_extract_all(input, '[A-Za-z]+')[1:512])) as word
              from (select distinct input from inputs))
        join sentiment_lexicon using (word)
        group by input)
    select inputs.*,
           case when plus > minus then 'POSITIVE' when plus < minus then 'NEGATIVE' else 'NEUTRAL' end
               as sentiment_label,
           case when plus <> minus then {rounded_ratio("greatest(plus, minus)", "plus + minus", 4)} else 0 end
               as sentiment_score
    from inputs left join tallies using (input)"""


def tokenize_subwords(source_query: str) -> str:
    """Return SQL that tokenizes the query's ``input`` column, adding ``all_pieces`` and the model's log-odds ``z``."""
    return f"""
    with recursive inputs as materialized ({source_query}),
    words as (
        select input, generate_subscripts(found, 1) as word_no,
               unnest(list_transform(found, lambda w: case when strlen(w) = length(w) then lower(w) else w end)) as word
        from (select distinct input, regexp_extract_all(input, '[A-Za-z0-9]+|[^{WHITESPACE_CHARS}]') as found
              from inputs)),
    longest as (
        select word, start, arg_max(piece, size) as piece, max(size) as size
        from (select word, start, unnest(range(1, length(word) - start + 2)) as size
              from (select word, unnest(range(1, length(word) + 1)) as start
                    from (select distinct word from words where length(word) <= 100)))
        join model_pieces on piece = case when start > 1 then '##' else '' end || substr(word, start, size)
        group by word, start),
    walk (word, start, pieces) as (
        select distinct word, 1::bigint, []::varchar[] from words
        union all
        select word, start + size, list_append(pieces, piece) from walk join longest using (word, start)),
    split as (
        select input, flatten(list(coalesce(pieces, ['[UNK]']) order by word_no)) as all_pieces
        from words left join (select * from walk where start = length(word) + 1) using (word)
        group by input),
    odds as (
        select input, sum(coalesce(weight, 0)) / sqrt(count(*)) as z
        from (select input, unnest(all_pieces[1:510]) as piece from split) left join model_pieces using (piece)
        group by input)
    select inputs.*, coalesce(all_pieces, []) as all_pieces, z
    from inputs left join split using (input) left join odds using (input)"""


def score_with_subwords(source_query: str) -> str:
    """Return SQL that adds subword model sentiment to ``source_query`` by scoring its ``input`` column."""
    return f"""
    select * exclude (all_pieces, z),
           case when z >= 0 then 'POSITIVE' when z < 0 then 'NEGATIVE' else 'NEUTRAL' end as sentiment_label,
           coalesce(round(1 / (1 + exp(-abs(z))), 4), 0) as sentiment_score
    from ({tokenize_subwords(source_query)})"""


LATEST_SNAPSHOTS = """
select * from post_archive qualify row_number() over (partition by id order by fetched_at desc, row_id desc) = 1"""

MEASURED_REQUESTS = f"""
select distinct *, case when {IS_POST_PATH} then '/api/v1/posts/{{id}}' else path end as route
from request_log where path <> '/metrics'"""

POST_LOOKUP_REQUESTS = f"""
select call_id, received_at, {parse_integer("substr(path, 15)")} as post_id
from api_calls where method = 'GET' and {IS_POST_PATH}"""
