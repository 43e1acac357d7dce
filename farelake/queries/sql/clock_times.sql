-- Each time in a leg that is a real yyyy-MM-dd HH:mm, with its minutes since 1970.
SELECT written, (epoch(try_strptime(written, '%Y-%m-%d %H:%M')) / 60)::BIGINT AS minutes
FROM (SELECT departure_time AS written FROM flight_legs UNION SELECT arrival_time FROM flight_legs)
WHERE strftime(try_strptime(written, '%Y-%m-%d %H:%M'), '%Y-%m-%d %H:%M') = written
