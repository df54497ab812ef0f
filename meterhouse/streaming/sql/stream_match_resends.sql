select vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
    original.source_filename as original_filename, resend.source_filename as resend_filename,
    (resend.tip_amount_usd - original.tip_amount_usd)::decimal(18, 2) as tip_change_usd,
    (resend.total_amount_usd - original.total_amount_usd)::decimal(18, 2) as total_change_usd
from staged original
join staged resend using (vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id)
where original.origin = 'regular' and resend.origin = 'late'
    and pickup_datetime >= '2026-01-01' and pickup_datetime < '2026-04-01'
