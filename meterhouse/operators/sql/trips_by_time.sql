select * from hourly_mart
