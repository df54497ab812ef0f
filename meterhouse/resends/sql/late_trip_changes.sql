with sides as (
    select vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
        any_value(content) filter (scope = 'regular') as old, any_value(content) filter (scope = 'landed') as new,
        max(total_amount_usd) filter (scope = 'regular') as old_total_usd,
        max(total_amount_usd) filter (scope = 'landed') as new_total_usd,
        max(source_filename) filter (scope = 'regular') as old_filename,
        max(source_filename) filter (scope = 'landed') as new_filename
    from (select *, struct_pack(*columns(* exclude (scope, source_filename))) as content from trusted)
    where scope in ('regular', 'landed')
    group by all
)
select * exclude (old, new),
    case when old_filename is null then 'insert' when new_filename is null then 'delete' else 'update' end
        as change_type,
    (coalesce(new_total_usd, 0) - coalesce(old_total_usd, 0))::decimal(18, 2) as revenue_change_usd
from sides
where old is distinct from new
