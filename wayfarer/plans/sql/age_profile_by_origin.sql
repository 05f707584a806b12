SELECT i94cit,
       CASE WHEN i94bir IS NULL OR i94bir < 0 THEN 'unknown' WHEN i94bir <= 17 THEN '0-17' WHEN i94bir <= 34 THEN '18-34'
            WHEN i94bir <= 54 THEN '35-54' WHEN i94bir <= 74 THEN '55-74' ELSE '75+' END AS age_band,
       count(*) AS arrivals
FROM fact GROUP BY 1, 2
