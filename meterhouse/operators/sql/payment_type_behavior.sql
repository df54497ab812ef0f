select * from payment_mart
