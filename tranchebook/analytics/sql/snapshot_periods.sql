-- Each snapshot date with the next one, if any.
SELECT as_of_date AS period_start, lead(as_of_date) OVER (ORDER BY as_of_date) AS period_end
FROM (SELECT DISTINCT as_of_date FROM feed_positions)
