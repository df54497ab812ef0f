select vendor_id, date_trunc('month', pickup_datetime)::date as pickup_month,
    replace(charge, '_usd', '') as charge_name,
    count(*) filter (amount != 0) as charged_trips, count(*) - count(amount) as missing_trips,
    coalesce(sum(amount), 0)::decimal(18, 2) as amount_usd
from fact
unpivot include nulls (amount for charge in (
    fare_amount_usd, extra_usd, mta_tax_usd, tip_amount_usd, tolls_amount_usd, improvement_surcharge_usd,
    congestion_surcharge_usd, airport_fee_usd, cbd_congestion_fee_usd
))
group by all
