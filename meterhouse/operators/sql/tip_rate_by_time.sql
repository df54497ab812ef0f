select * from tip_mart
