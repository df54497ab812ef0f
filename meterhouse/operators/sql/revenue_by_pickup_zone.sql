select * from zone_mart
