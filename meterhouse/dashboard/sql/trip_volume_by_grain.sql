select grain, bucket, count(*) as trip_count
from (
    select strftime(pickup_datetime, '%Y-%m-%d') as day, strftime(pickup_datetime, '%V') as week,
        strftime(pickup_datetime, '%H') as hour
    from fact
)
unpivot (bucket for grain in (day, week, hour))
group by all
