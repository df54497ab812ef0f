select vendor_id, payment_type, count(*) as row_count, count(*) - count(gap) as missing_total_rows,
    count(*) filter (gap > 0) as over_rows, count(*) filter (gap < 0) as under_rows,
    coalesce(sum(gap), 0)::decimal(18, 2) as net_gap_usd, coalesce(sum(abs(gap)), 0)::decimal(18, 2) as absolute_gap_usd
from (
    select *, total_amount_usd - list_sum([
        0, fare_amount_usd, extra_usd, mta_tax_usd, tip_amount_usd, tolls_amount_usd, improvement_surcharge_usd,
        congestion_surcharge_usd, airport_fee_usd, cbd_congestion_fee_usd
    ]) as gap
    from staged
    where origin = 'regular'
)
group by all
