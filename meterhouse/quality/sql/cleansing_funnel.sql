with classed as (
    select source_filename,
        case
            when pickup_datetime is null or dropoff_datetime is null
                or least(pickup_datetime, dropoff_datetime) < '2026-01-01'
                or greatest(pickup_datetime, dropoff_datetime) >= '2026-04-01' then 'outside'
            when not is_accepted then 'invalid'
            when row_number() over (
                partition by is_accepted,
                    vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id
                order by source_filename desc, is_suspect_row
            ) > 1 then 'superseded'
            when is_suspect_row then 'suspect'
            else 'fact'
        end as fate
    from judged
    where origin != 'archive'
)
select source_filename, count(*) as raw_rows, count(*) filter (fate = 'outside') as outside_period,
    count(*) filter (fate = 'invalid') as invalid_rows, count(*) filter (fate = 'superseded') as superseded_rows,
    count(*) filter (fate = 'suspect') as suspect_rows, count(*) filter (fate = 'fact') as fact_rows,
    20 * (outside_period + invalid_rows) > raw_rows as drops_too_much
from classed
group by source_filename
