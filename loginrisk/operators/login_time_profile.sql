-- Login-hour mean, spread and parts of the day per user (DuckDB dialect).
SELECT user_id, avg(hour_of_timestamp) AS mean_hour, stddev_samp(hour_of_timestamp) AS std_hour,
       count(*) FILTER (WHERE hour_of_timestamp BETWEEN 5 AND 11) AS morning,
       count(*) FILTER (WHERE hour_of_timestamp BETWEEN 12 AND 16) AS afternoon,
       count(*) FILTER (WHERE hour_of_timestamp BETWEEN 17 AND 20) AS evening,
       count(*) FILTER (WHERE hour_of_timestamp NOT BETWEEN 5 AND 20) AS night
FROM sessions WHERE user_id IS NOT NULL GROUP BY user_id
