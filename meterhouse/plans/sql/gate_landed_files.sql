select filename as source_filename, count(*) as row_count,
    count(*) filter (
        vendorid is null or tpep_pickup_datetime is null or tpep_dropoff_datetime is null or dolocationid is null
        or locationid is null or vendorid not in (1, 2, 6, 7) or ratecodeid not in (1, 2, 3, 4, 5, 6, 99)
        or payment_type not between 0 and 6 or store_and_fwd_flag not in ('Y', 'N')
    ) as error_rows,
    count(*) filter (
        least(tpep_pickup_datetime, tpep_dropoff_datetime) < '2026-01-01'
        or greatest(tpep_pickup_datetime, tpep_dropoff_datetime) > '2026-04-01'
    ) as warn_rows,
    case when error_rows > 0 then 'error' when warn_rows > 0 then 'warn' else 'pass' end as status,
    if(error_rows > 0, 0, row_count) as published_rows
from landed_raw
left join taxi_zones on locationid = pulocationid
group by filename
