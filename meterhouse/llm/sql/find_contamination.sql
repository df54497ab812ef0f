with texts as (
    select doc_id, null as item_id, text from documents
    union all
    select null, item_id::varchar, text from benchmark
),
split as (
    select doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as words
    from texts
),
sizes as (select distinct least(len(words), 13) as size from split where doc_id is null and len(words) > 0),
windows as (
    select doc_id, item_id, size,
        unnest(range(1, len(words) - size + 2)) as first_word,
        unnest([array_to_string(words[i:i + size - 1], ' ') for i in range(1, len(words) - size + 2)]) as phrase
    from split join sizes on doc_id is not null or size = least(len(words), 13)
),
hit_words as (
    select document.doc_id, item.item_id, unnest(range(document.first_word, document.first_word + item.size)) as word
    from windows as document join windows as item using (phrase)
    where document.doc_id is not null and item.doc_id is null
),
hits as (
    select doc_id, count(distinct word) as n_hit, count(distinct item_id) as n_items,
        string_agg(distinct item_id, ',' order by item_id) as items
    from hit_words group by doc_id
)
select doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit, coalesce(n_items, 0) as n_items,
    sha256(coalesce(items, '')) as items_sha256, coalesce(20 * n_hit >= len(words), false) as contaminated
from split left join hits using (doc_id)
where doc_id is not null
