select * exclude (origin, is_accepted, is_suspect_row),
    concat_ws(',',
        if(pickup_datetime is null or dropoff_datetime is null, 'missing_time', null),
        if(least(pickup_datetime, dropoff_datetime) < '2026-01-01'
            or greatest(pickup_datetime, dropoff_datetime) >= '2026-04-01', 'outside_period', null),
        if(pickup_datetime >= dropoff_datetime, 'time_order', null),
        if(trip_distance_miles >= 0, null, 'bad_distance'),
        if(fare_amount_usd >= -10, null, 'bad_fare')
    ) as reasons
from judged
where origin != 'archive' and not is_accepted
