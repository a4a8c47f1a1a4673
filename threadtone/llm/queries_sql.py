"""Straightforward DuckDB reference queries for the implementation-independent results of ``queries``."""

import string

_WORDS_SQL = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}'), '[^\x20\x09-\x0D]+')"""

# DuckDB has no built-in CRC-32, so this query requires a registered crc32(text) -> integer function.
UNIGRAM_SCORES = f"""
with tokens as materialized (
    select doc_id, held_out, unnest(list_append({_WORDS_SQL}, '')) as token
    from (select *, crc32(doc_id::varchar) % 7 = 2 as held_out from documents)),
counts as materialized (select token, count(*) as n from tokens where not held_out group by token)
select doc_id, held_out, count(*) as n_tokens, count(n) as n_known, total as train_tokens,
       sum(log10((coalesce(n, 0) + 1) / (total + kinds + 1))) as base_score
from tokens left join counts using (token), (select coalesce(sum(n), 0)::bigint as total, count(*) as kinds from counts)
group by doc_id, held_out, total"""

NEAR_DUPLICATE_CLASSES = f"""
with recursive shingles as materialized (
    select distinct doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 1) + 1), lambda i: array_to_string(words[i:i + 3], ' '))) as shingle
    from (select doc_id, {_WORDS_SQL} as words from documents) where len(words) > 0),
sizes as materialized (
    select doc_id, count(shingle) as n from documents left join shingles using (doc_id) group by all),
links as materialized (
    select one, other
    from (select a.doc_id as one, b.doc_id as other, count(*) as common
          from shingles a join shingles b using (shingle) group by all)
    join sizes a on a.doc_id = one join sizes b on b.doc_id = other
    where 100 * common >= 80 * (a.n + b.n - common)),
reach (doc_id, reached) as (
    select doc_id, doc_id from documents union select doc_id, other from reach join links on one = reached)
select doc_id, n as n_shingles, min(reached) as component_id, min(reached) = doc_id as kept
from reach join sizes using (doc_id) group by doc_id, n"""

EXACT_NEIGHBOURS = """
with usable as materialized (
    select vec_id, embedding::double[] as vector from embeddings
    where len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      and len(list_filter(embedding, lambda x: x <> 0)) > 0)
select query_id, row_number() over (partition by query_id order by score desc, vec_id)::int as rank, vec_id, score
from (select query.vec_id as query_id, other.vec_id, list_cosine_similarity(query.vector, other.vector) as score
      from usable query join usable other on query.vec_id % 50 = 0 and other.vec_id <> query.vec_id)
qualify rank <= 5"""
