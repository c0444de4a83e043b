SELECT * FROM bus_position WHERE datetime BETWEEN '2017-12-13 00:00:00' AND '2017-12-13 23:59:59'
