select column_name, bad_value, count(*) as row_count
from landed_raw, lateral (
    values ('vendorid', vendorid::text, vendorid in (1, 2, 6, 7)),
        ('ratecodeid', ratecodeid::text, ratecodeid in (1, 2, 3, 4, 5, 6, 99)),
        ('payment_type', payment_type::text, payment_type between 0 and 6),
        ('store_and_fwd_flag', store_and_fwd_flag, store_and_fwd_flag in ('Y', 'N'))
) listed (column_name, bad_value, is_accepted)
where not is_accepted
group by all
