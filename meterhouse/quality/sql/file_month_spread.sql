with months as (
    select source_filename, date_trunc('month', pickup_datetime)::date as pickup_month, count(*) as record_count,
        count(distinct pickup_datetime::date) as days_touched
    from renamed
    where origin != 'archive'
    group by all
),
files as (
    select source_filename, sum(record_count) as file_records,
        first(pickup_month order by pickup_month is null, record_count desc, pickup_month desc) as main_month
    from months
    group by all
)
select months.*, record_count / file_records as file_share, date_diff('month', main_month, pickup_month) as months_off
from months
join files using (source_filename)
