select relation_name, row_count, revenue::decimal(18, 2) as total_revenue_usd
from (
    select 'staged', count(*), sum(total_amount_usd) from staged where origin = 'regular'
    union all select 'cleansed', count(*), sum(total_amount_usd) from cleansed where origin = 'regular'
    union all select 'deduped', count(*), sum(total_amount_usd) from deduped
    union all select 'enriched', count(*), sum(total_amount_usd) from enriched
    union all select 'trip_fact', count(*), sum(total_amount_usd) from fact
    union all select 'dim_zone', count(*), null from taxi_zones
    union all select 'dim_date', date '2026-04-01' - date '2026-01-01', null
    union all select 'trips_by_time', count(*), sum(total_revenue_usd) from hourly_mart
    union all select 'revenue_by_pickup_zone', count(*), sum(total_revenue_usd) from zone_mart
    union all select 'payment_type_behavior', count(*), sum(total_revenue_usd) from payment_mart
    union all select 'tip_rate_by_time', count(*), null from tip_mart
) sizes (relation_name, row_count, revenue)
