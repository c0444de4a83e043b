SELECT DISTINCT * FROM bus_position_match WHERE interp = 0
