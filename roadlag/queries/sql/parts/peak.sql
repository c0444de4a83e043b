CASE
    WHEN datetime::TIME BETWEEN '06:30:00' AND '10:00:00' THEN 'am'
    WHEN datetime::TIME BETWEEN '15:30:00' AND '19:30:00' THEN 'pm'
END
