select count(*) as total_cc_trips, count(*) filter (tip_amount_usd = 0) as zero_tip_cc_trips,
    if(100 * zero_tip_cc_trips > 15 * total_cc_trips, 'warn', 'pass') as status
from fact
where payment_type = 1
