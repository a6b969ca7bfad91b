SELECT * FROM agg_city_daily WHERE parameter = 'pm25'
