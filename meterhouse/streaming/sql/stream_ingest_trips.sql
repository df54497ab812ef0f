select source_filename,
    case when not is_accepted then 'rejected' when is_suspect_row then 'suspect' else 'clean' end as outcome,
    count(*) as row_count, sum(total_amount_usd)::decimal(18, 2) as total_amount_usd
from judged
where origin != 'archive'
group by all
