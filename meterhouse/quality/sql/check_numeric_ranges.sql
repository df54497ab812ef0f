select column_name, measure::decimal(18, 2) as bad_value,
    vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, source_filename
from staged, lateral (
    values ('trip_distance', trip_distance_miles, 100), ('fare_amount', fare_amount_usd, 1000),
        ('passenger_count', passenger_count, 8)
) ranges (column_name, measure, highest)
where origin = 'regular' and measure not between 0 and highest
