select *
from (
    select population, days.day_of_week, day_position, hour_of_day,
        if(population = 'card', cc_avg_tip_pct, avg_tip_pct) as cell
    from (select dayname(date '2026-01-04' + n::int) as day_of_week, n as day_position from range(1, 8) week (n)) days
    cross join (values ('observed'), ('card')) populations (population)
    left join tip_mart on tip_mart.day_of_week = days.day_of_week
)
pivot (any_value(cell) for hour_of_day in (
    0 as h00, 1 as h01, 2 as h02, 3 as h03, 4 as h04, 5 as h05, 6 as h06, 7 as h07,
    8 as h08, 9 as h09, 10 as h10, 11 as h11, 12 as h12, 13 as h13, 14 as h14, 15 as h15,
    16 as h16, 17 as h17, 18 as h18, 19 as h19, 20 as h20, 21 as h21, 22 as h22, 23 as h23
))
