select vendor_id, pickup_datetime::date as pickup_date, count(*) as card_records,
    count(*) filter (round(tip_amount_usd * 100) = 0) as zero_tip_records,
    100 * zero_tip_records > 15 * card_records as is_alert
from timed
where payment_type = 1
group by vendor_id, pickup_date
