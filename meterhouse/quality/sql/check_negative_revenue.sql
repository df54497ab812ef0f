select vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
    payment_type, fare_amount_usd, tip_amount_usd, tolls_amount_usd, total_amount_usd
from fact
where payment_type not in (3, 4, 6) and total_amount_usd < 0
