with percents as (
    select date_trunc('week', pickup_datetime)::date as week_start, payment_type,
        100 * tip_amount_usd::double / fare_amount_usd::double as tip_pct
    from fact
    where fare_amount_usd > 0 and tip_amount_usd is not null
),
compared as (
    select *, avg(tip_pct) over (partition by payment_type) as usual, avg(tip_pct) over () as overall from percents
)
select week_start, count(*) as trip_count, avg(tip_pct) as mean_tip_pct, avg(usual - overall) as mix_effect,
    avg(tip_pct - usual) as behaviour_effect
from compared
group by all
