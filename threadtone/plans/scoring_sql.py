"""DuckDB reference queries for the ``scoring`` plans."""

from threadtone.plans import shared_sql as sql
from threadtone.plans.shared_sql import LATEST_SNAPSHOTS, SCORING_TEXT, WHITESPACE_CHARS

_INPUTS = f"select row_id, id, {SCORING_TEXT} as input from post_archive"
_LATEST_INPUTS = f"""
select sentiment_label as stored_label, sentiment_score as stored_score, {SCORING_TEXT} as input
from ({LATEST_SNAPSHOTS})"""

MODEL_INPUTS = f"""
select row_id, case when text <> '' then 'text' else 'title' end as source, len(words)::int as word_count,
       len(words) = 0 as blank, len(words) > 512 as truncated,
       coalesce(array_to_string(words[1:512], ' '), '') as input_text
from (select *, regexp_extract_all({SCORING_TEXT}, '[^{WHITESPACE_CHARS}]+') as words from post_archive)"""

LEXICON_SCORES = f"select * exclude (input) from ({sql.score_with_lexicon(_INPUTS)})"

SUBWORD_PIECES = f"""
select row_id, len(all_pieces)::int as piece_count,
       len(list_filter(all_pieces, lambda piece: piece = '[UNK]'))::int as unknown_count,
       all_pieces[1:510] as pieces, len(all_pieces) > 510 as truncated
from ({sql.tokenize_subwords(_INPUTS)})"""

SUBWORD_SCORES = f"select * exclude (input) from ({sql.score_with_subwords(_INPUTS)})"

SCORER_AGREEMENT = f"""
select scorer, stored_label, sentiment_label as new_label, count(*) as posts,
       count(*) / sum(count(*)) over (partition by scorer, stored_label) as share,
       avg(stored_score) as avg_stored_score, avg(sentiment_score) as avg_new_score
from (select 'lexicon' as scorer, * from ({sql.score_with_lexicon(_LATEST_INPUTS)})
      union all select 'subword', * from ({sql.score_with_subwords(_LATEST_INPUTS)}))
group by scorer, stored_label, sentiment_label"""

_LABELED_INPUTS = "select label, coalesce(text, '') as input from labeled_texts where label in ('POSITIVE', 'NEGATIVE')"

SCORER_EVALUATION = f"""
with judged as materialized (
    select *, (sentiment_label = label)::int as hit,
           if(sentiment_label = 'NEGATIVE', -sentiment_score, sentiment_score) as leaning
    from (select 'lexicon' as scorer, * from ({sql.score_with_lexicon(_LABELED_INPUTS)})
          union all select 'subword', * from ({sql.score_with_subwords(_LABELED_INPUTS)})))
select scorer, label, texts, neutral, label_recall, label_precision, accuracy, auc, calibration_error
from (select scorer, label, count(*) as texts, count(*) filter (sentiment_label = 'NEUTRAL') as neutral,
             avg(hit) as label_recall
      from judged group by all)
left join (select scorer, sentiment_label as label, avg(hit) as label_precision from judged group by all)
    using (scorer, label)
join (select scorer, avg(hit) as accuracy from judged group by all) using (scorer)
left join (select scorer, avg((sign(good.leaning - bad.leaning) + 1) / 2) as auc
           from judged good join judged bad using (scorer)
           where good.label = 'POSITIVE' and bad.label = 'NEGATIVE' group by all) using (scorer)
left join (select scorer, sum(size * gap) / sum(size) as calibration_error
           from (select scorer, least(round(sentiment_score * 10000)::int // 1000, 9), count(*) as size,
                        abs(avg(hit) - avg(sentiment_score)) as gap
                 from judged where sentiment_label <> 'NEUTRAL' group by all)
           group by all) using (scorer)"""
