SELECT * FROM mart ORDER BY business_date
