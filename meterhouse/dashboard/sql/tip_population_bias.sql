select pickup_borough, population, count(*) as trip_count, avg((tip_amount_usd > 0)::int) as tipped_share,
    avg(100 * tip_amount_usd::double / fare_amount_usd::double) as mean_tip_pct,
    100 * sum(tip_amount_usd)::double / sum(fare_amount_usd)::double as pooled_tip_pct
from fact, (values ('all'), ('observed'), ('card'), ('app'), ('tippers')) populations (population)
where fare_amount_usd > 0 and tip_amount_usd is not null
    and case population
        when 'observed' then not is_cash_tip_unobservable
        when 'card' then payment_type = 1
        when 'app' then payment_type = 0
        when 'tippers' then tip_amount_usd > 0
        else true
    end
group by all
