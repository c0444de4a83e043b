lambda v: printf('%.6f,%.6f', v.lon, v.lat)
