PIVOT (
    SELECT pickup_weekday, printf('h%02d', pickup_hour) AS hour_name
    FROM (SELECT unnest(range(1, 8))::INT AS pickup_weekday) LEFT JOIN valid_trips USING (pickup_weekday)
)
ON hour_name IN (
    'h00', 'h01', 'h02', 'h03', 'h04', 'h05', 'h06', 'h07', 'h08', 'h09', 'h10', 'h11',
    'h12', 'h13', 'h14', 'h15', 'h16', 'h17', 'h18', 'h19', 'h20', 'h21', 'h22', 'h23'
)
USING count(*)
GROUP BY pickup_weekday
